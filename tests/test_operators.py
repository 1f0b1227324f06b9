"""Test operators against brute-force results on skewed data (one key has about 1/3 of the rows)."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nightmart.operators.aggregates import aggregate_with_latest, first_per_key
from nightmart.operators.graphs import connected_components, page_rank
from nightmart.operators.joins import (
    interval_join,
    lookup_join,
    prefilter_by_keys,
    build_asof_lookup,
)
from nightmart.operators.ordering import (
    ascending,
    add_global_row_number,
    rank_descending,
)
from nightmart.operators.rows import exclude_day, filter_by_day
from nightmart.operators.similarity import (
    compute_hub_degree_threshold,
    find_most_similar_sets,
)
from nightmart.operators.timelines import (
    find_daily_streaks,
    merge_intervals,
    pair_consecutive_events,
)
from tests.comparison import assert_tables_equal, sorted_rows
from tests.tables import at, create_df

HALF_HOUR = timedelta(minutes=30)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def generate_timed_events(seed: int, count: int = 300) -> list[tuple]:
    """Generate distinct (key, time, value) rows with gaps often at or just over 30 minutes."""
    rng = random.Random(seed)

    def random_timestamp():
        offset = timedelta(
            minutes=10 * rng.randrange(200), microseconds=rng.randrange(2)
        )
        return at("2023-03-11 20:00:00") + offset

    keys = rng.choices(range(5), [4, 2, 2, 2, 2], k=count)
    return sorted({(key, random_timestamp(), rng.randrange(3)) for key in keys})


def test_filter_by_day_and_exclude_day_are_complementary(spark):
    inside = [at("2024-01-15"), at("2024-01-15 23:59:59.999999")]
    outside = [at("2024-01-14 23:59:59.999999"), at("2024-01-16"), None]
    df = create_df(spark, "time timestamp_ntz", [(time,) for time in inside + outside])
    assert sorted_rows(filter_by_day(df, "time", date(2024, 1, 15))) == [
        (time,) for time in inside
    ]
    assert sorted_rows(exclude_day(df, "time", date(2024, 1, 15))) == [
        (time,) for time in outside
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(
            st.none() | st.integers(0, 3),
            st.none() | st.integers(0, 2),
            st.integers(0, 9),
        ),
        min_size=10,
    ),
    cut=st.integers(0, 10),
)
def test_aggregate_with_latest_supports_partial_aggregation(spark, rows, cut):
    rows = [
        (key, time, amount, row_id) for row_id, (key, time, amount) in enumerate(rows)
    ]
    expected = []
    for key in sorted({row[0] for row in rows} - {None}):
        group_rows = [row for row in rows if row[0] == key]
        latest_row = max(
            group_rows, key=lambda row: (row[1] is None, row[1] or 0, row[3])
        )
        expected.append(
            (key, latest_row[1], sum(row[2] for row in group_rows), latest_row[3])
        )

    def aggregate(df):
        return aggregate_with_latest(df, ["key"], {"amount": F.sum("amount")})

    ddl = "key int, updated_at int, amount bigint, id int"
    head_df = create_df(spark, ddl, rows[:cut])
    tail_df = create_df(spark, ddl, rows[cut:])
    assert sorted_rows(aggregate(aggregate(tail_df).union(head_df))) == expected


def test_first_per_key_preserves_full_rows_and_null_keys(spark):
    rows = [
        (1, None, 0),
        (1, 5, None),
        (1, 5, 9),
        (1, 6, 1),
        (None, None, 2),
        (None, None, 2),
    ]
    result_df = first_per_key(
        create_df(spark, "key int, a int, b int", rows), ["key"], ["a", "b"]
    )
    assert sorted_rows(result_df) == [(1, 5, 9, 4), (None, None, 2, 2)]


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_lookup_join_fans_out_on_duplicates_and_is_optionally_null_safe(
    spark, key_type
):
    df = create_df(spark, "key bigint", [(1,), (2,), (None,)])
    lookup_df = create_df(
        spark, f"key {key_type}, label string", [(1, "a"), (1, "a"), (None, "none")]
    )
    assert sorted_rows(lookup_join(df, lookup_df, ["key"])) == [
        (1, "a"),
        (1, "a"),
        (2, None),
        (None, None),
    ]
    assert sorted_rows(lookup_join(df, lookup_df, ["key"], "anti")) == [(2,), (None,)]
    assert sorted_rows(
        lookup_join(df, lookup_df, ["key"], "anti", match_nulls=True)
    ) == [(2,)]


def test_lookup_join_avoids_temporary_column_name_collisions(spark):
    df = create_df(spark, "key bigint, _KEY_0 string", [(1, "own")])
    lookup_df = create_df(spark, "key bigint, _key_0_ string", [(1, "found")])
    assert sorted_rows(lookup_join(df, lookup_df, ["key"])) == [(1, "own", "found")]


def test_prefilter_keeps_all_matches_and_is_skipped_above_broadcast_limit(
    spark, monkeypatch
):
    df = create_df(spark, "key bigint", [(1,), (2,), (None,)])
    keys_df = create_df(spark, "other bigint", [(1,), (1,), (None,)])
    assert sorted_rows(prefilter_by_keys(df, ["key"], keys_df)) == [(1,), (None,)]
    assert (1,) in sorted_rows(
        prefilter_by_keys(df, ["key"], create_df(spark, "other int", [(1,)]))
    )
    monkeypatch.setattr("nightmart.operators.joins.MOST_BROADCAST_KEYS", 2)
    assert prefilter_by_keys(df, ["key"], keys_df) is df


@pytest.mark.parametrize(("side", "step"), [("before", -1), ("after", 1)])
def test_asof_lookup_matches_linear_search(spark, side, step):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in (0, 1, 2, 5, 9, 20)]
    entries_df = create_df(
        spark, "key int, day date, own_day date", [(1, day, day) for day in days]
    )
    expected = []
    for day in (date(2023, 12, 20) + timedelta(offset) for offset in range(50)):
        candidate_days = [day + timedelta(step * distance) for distance in (1, 2, 3)]
        expected += [
            (1, day, candidate) for candidate in candidate_days if candidate in days
        ][:1]
    assert sorted_rows(build_asof_lookup(entries_df, "key", "day", side, 3)) == expected


def test_interval_join_matches_nested_loop_join(spark):
    start_events, end_events = (
        [row[:2] for row in generate_timed_events(seed)] for seed in (1, 2)
    )
    expected = [
        (key, start, end)
        for key, start in start_events
        for other_key, end in end_events
        if key == other_key and start <= end <= start + HALF_HOUR
    ]
    starts_df = create_df(spark, "key int, start timestamp_ntz", start_events)
    ends_df = create_df(spark, "key int, end timestamp_ntz", end_events)
    joined_df = interval_join(starts_df, ends_df, ["key"], "start", "end", HALF_HOUR)
    assert sorted_rows(joined_df) == sorted(expected)


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    values = [*range(600), *[250] * 300, *[None] * 40]
    random.Random(1).shuffle(values)
    df = create_df(spark, "value int", [(value,) for value in values])
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    assert sorted_rows(add_global_row_number(df, ascending("value"), "n")) == list(
        enumerate(sorted_values, start=1)
    )


def test_rank_descending_counts_greater_values_within_group(spark, many_partitions):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "a", "b", None]), rng.randrange(30)) for _ in range(400)]
    expected = [
        (*row, 1 + sum(k == row[0] and v > row[1] for k, v in rows)) for row in rows
    ]
    ranked_df = rank_descending(
        create_df(spark, "key string, value int", rows), ["key"], "value", "rank"
    )
    assert_tables_equal(
        ranked_df, create_df(spark, "key string, value int, rank bigint", expected)
    )


def test_merge_intervals_matches_sequential_scan_regardless_of_batching(spark):
    events, expected = generate_timed_events(3), []
    for key, time, _ in events:
        if expected and expected[-1][0] == key and time - expected[-1][2] <= HALF_HOUR:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))

    def merge(intervals_df):
        return merge_intervals(
            intervals_df, "key", "start", "end", ["events"], HALF_HOUR
        )

    def to_intervals(rows):
        ddl = "key int, start timestamp_ntz, end timestamp_ntz, events bigint"
        return create_df(spark, ddl, [(key, time, time, 1) for key, time, _ in rows])

    assert sorted_rows(merge(to_intervals(events))) == expected
    assert (
        sorted_rows(
            merge(
                merge(to_intervals(events[::2])).union(
                    merge(to_intervals(events[1::2]))
                )
            )
        )
        == expected
    )


def test_pair_consecutive_events_matches_sequential_scan(spark):
    events = generate_timed_events(4)
    expected = [
        (key, previous_value, value)
        for (previous_key, previous_time, previous_value), (
            key,
            time,
            value,
        ) in pairwise(events)
        if key == previous_key and time - previous_time <= HALF_HOUR
    ]
    df = create_df(spark, "key int, time timestamp_ntz, value int", events)
    assert sorted_rows(
        pair_consecutive_events(df, "key", "time", ["value"], HALF_HOUR)
    ) == sorted(expected)


def test_daily_streaks_cross_year_boundary_and_ignore_duplicates(spark):
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 1), date(2024, 1, 3)]
    streaks_df = find_daily_streaks(
        create_df(spark, "key int, day date", [(1, day) for day in days]), "key", "day"
    )
    assert sorted_rows(streaks_df) == [
        (1, days[0], days[1], 2),
        (1, days[3], days[3], 1),
    ]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    shuffled = random.Random(5).sample(range(1000, 1200), 200)
    groups = [list(range(-100, 100)), shuffled, [5000, *range(2000, 2200)]]
    edges = [
        *pairwise(groups[0]),
        *pairwise(shuffled),
        *((5000, n) for n in groups[2]),
        (7, 7),
    ]
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges + edges[:9])
    )
    assert sorted_rows(components_df) == sorted(
        (node, min(group)) for group in groups for node in group
    )


def test_page_rank_matches_power_iteration(spark):
    rng, num_nodes = random.Random(6), 12
    edges = {
        (rng.randrange(8), rng.choice([0, 0, *range(11)])): n + 1 for n in range(30)
    }
    weights = np.zeros((num_nodes, num_nodes))
    for (src, dst), weight in edges.items():
        weights[src, dst] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(4):
        scores = 0.15 / num_nodes + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranked_df = page_rank(
        create_df(spark, "node int", [(node,) for node in range(num_nodes)]),
        create_df(
            spark,
            "origin int, node int, weight int",
            [(*k, w) for k, w in edges.items()],
        ),
        iterations=4,
    )
    assert [score for _, score in sorted_rows(ranked_df)] == pytest.approx(
        scores, rel=1e-12
    )


@pytest.mark.parametrize(
    ("hub_degree", "tile"), [(None, 256), (None, 3), (1000, 8), (4, 4)]
)
def test_jaccard_top_k_is_exact_for_any_hub_threshold(spark, hub_degree, tile):
    rng, sets = random.Random(7), defaultdict(set)
    for family in "ab":
        for member, degree in enumerate(
            [60, 55, 30, 25, *rng.choices(range(1, 8), k=40)]
        ):
            for set_id in rng.sample(range(60), degree):
                sets[family, set_id].add(member)
    candidates = defaultdict(list)
    for (set_key, members), (other_key, other_members) in permutations(sets.items(), 2):
        overlap = len(members & other_members)
        if set_key[0] == other_key[0] and overlap >= 2:
            candidates[set_key].append(
                (-overlap / len(members | other_members), other_key[1], overlap)
            )
    expected = [
        (*set_key, rank, other_id, overlap, -neg_similarity)
        for set_key, neighbors in sorted(candidates.items())
        for rank, (neg_similarity, other_id, overlap) in enumerate(
            sorted(neighbors)[:3], start=1
        )
    ]

    rows = [(*key, member) for key, members in sets.items() for member in members]
    memberships_df = create_df(
        spark, "family string, set_id bigint, member bigint", rows
    )
    assert (
        sorted_rows(find_most_similar_sets(memberships_df, 3, 2, hub_degree, tile))
        == expected
    )


def test_similarity_counts_members_shared_by_all_sets_without_join_explosion(spark):
    num_sets = 200_000
    memberships_df = spark.range(2 * num_sets).selectExpr(
        "'a' family", "id div 2 set_id", "id % 2 member"
    )
    grouped_neighbors = find_most_similar_sets(memberships_df, 1, 2).groupBy(
        "other_id", "shared", "similarity"
    )
    assert sorted_rows(grouped_neighbors.count()) == [
        (0, 2, 1.0, num_sets - 1),
        (1, 2, 1.0, 1),
    ]


def test_many_moderate_degree_members_are_treated_as_hubs(spark):
    # 1,000 members belong to 400 sets each, which would generate 80 million pairs from 500,000 rows.
    memberships_df = spark.range(500_000).selectExpr(
        "if(id < 400000, 400, 1 + id % 20) AS degree"
    )
    assert compute_hub_degree_threshold(memberships_df) == 20
    assert compute_hub_degree_threshold(memberships_df.filter("id >= 399600")) == 400
