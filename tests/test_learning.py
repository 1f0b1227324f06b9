"""Test model accuracy on held-out data and output validity on edge-case data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from nightmart.learning import recommendations
from nightmart.learning.complaints import route_complaints
from nightmart.learning.recommendations import recommend_content
from nightmart.learning.segments import segment_users
from nightmart.learning.settlement import predict_settlement
from nightmart.learning.topics import forum_post_topics, merge_clusters
from nightmart.operators.rows import stack
from tests.comparison import sorted_rows, run_sql
from tests.tables import at, create_source

OLD = at("2024-01-08 23:59:59.999999")
RECENT = at("2024-01-09")
IS_RECENT_SQL = "(created_at IS NULL OR created_at >= TIMESTAMP '2024-01-09')"


def get_content_per_user(source, comparison_op):
    query = f"""
        SELECT user_id, e.kind, content_id
        FROM engagements e SEMI JOIN publications p ON p.kind = e.kind AND p.id = e.content_id
        WHERE user_id IS NOT NULL AND e.updated_at {comparison_op} TIMESTAMP '2024-01-09'
    """
    items_by_user = defaultdict(set)
    for user, *item in sorted_rows(run_sql(query, source)):
        items_by_user[user].add(tuple(item))
    return items_by_user


def run_and_check_recommendations(spark, source):
    seen = get_content_per_user(source, "<")
    catalogue = set().union(*seen.values())
    rankings = {user: [] for user in seen}
    for user, rank, kind, content_id, score in sorted_rows(
        recommend_content(spark, source)
    ):
        assert rank == len(rankings[user]) + 1
        assert 0 < score <= (rankings[user][-1][1] if rankings[user] else 10)
        rankings[user].append(((kind, content_id), score))
    recommended = {
        user: {item for item, _ in entries} for user, entries in rankings.items()
    }
    for user, items in recommended.items():
        assert items <= catalogue - seen[user]
        assert len(items) == len(rankings[user]) == min(5, len(catalogue - seen[user]))
    return seen, recommended


def test_recommendations_beat_popularity_baseline(spark, sample):
    seen, recommended = run_and_check_recommendations(spark, sample)
    popularity = Counter(item for items in seen.values() for item in sorted(items))
    baseline = {
        user: set(
            [item for item, _ in popularity.most_common() if item not in items][:5]
        )
        for user, items in seen.items()
    }
    held_out = get_content_per_user(sample, ">=")

    def count_hits(items_by_user):
        return sum(bool(items_by_user[user] & held_out[user]) for user in seen)

    assert count_hits(recommended) > count_hits(baseline)
    assert sum(recommended[user] != baseline[user] for user in seen) > len(seen) / 2


def test_recommendations_are_complete_for_heavy_and_new_users(spark, tmp_path):
    def make_views(user, ids):
        view = {"kind": "music", "activity": "view", "user_id": user, "updated_at": OLD}
        return [{**view, "content_id": n} for n in ids]

    engagements = (
        make_views(1, range(9000))
        + make_views(2, range(8998))
        + make_views(3, [0])
        + make_views(None, [1])
    )
    publications = [{"id": n, "kind": "music"} for n in range(9000)]
    source = create_source(tmp_path, publications=publications, engagements=engagements)
    _, recommended = run_and_check_recommendations(spark, source)
    assert [len(recommended[user]) for user in (1, 2, 3)] == [0, 2, 5]


def test_highly_similar_items_rank_above_popular_items(spark, tmp_path):
    histories = [(0, 1 + user % 5) for user in range(100)] + [(9,)] * 21 + [(0,)]
    view = {"kind": "music", "activity": "view", "updated_at": OLD}
    source = create_source(
        tmp_path,
        publications=[{"id": n, "kind": "music"} for n in range(10)],
        engagements=[
            {**view, "user_id": user, "content_id": n}
            for user, history in enumerate(histories)
            for n in history
        ],
    )
    assert run_and_check_recommendations(spark, source)[1][121] == {
        ("music", n) for n in range(1, 6)
    }


def test_popular_item_candidates_are_spread_across_partitions(
    spark, tmp_path, monkeypatch
):
    view = {"kind": "music", "activity": "view", "content_id": 0, "updated_at": OLD}
    source = create_source(
        tmp_path,
        publications=[{"id": 0, "kind": "music"}],
        engagements=[{**view, "user_id": user} for user in range(3000)],
    )
    captured_dfs = []
    monkeypatch.setattr(
        recommendations, "stack", lambda dfs: captured_dfs.extend(dfs) or stack(dfs)
    )
    recommend_content(spark, source, size=999)
    _, popular_df, _ = captured_dfs
    partition_sizes = [
        count
        for _, count in sorted_rows(popular_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3_000_000 and max(partition_sizes) <= 1_000_000


def test_recommendations_handle_edge_case_rows(spark, awkward):
    run_and_check_recommendations(spark, awkward)


def run_and_check_routes(spark, source):
    labels_sql = f"""
        SELECT DISTINCT id, (
            SELECT arg_min(d.specialist, c.id)
            FROM consultations c JOIN doctors d ON d.id = c.doctor_id
            WHERE c.complaint_id = f.id AND d.specialist IS NOT NULL
        )
        FROM complaints f WHERE {{}} {IS_RECENT_SQL}
    """
    routes = sorted_rows(route_complaints(spark, source))
    assert [route[:2] for route in routes] == sorted_rows(
        run_sql(labels_sql.format(""), source)
    )
    training_labels = {
        label for _, label in sorted_rows(run_sql(labels_sql.format("NOT"), source))
    } - {None}
    assert {predicted for _, _, predicted in routes} <= (training_labels or {None})
    return routes


def test_routing_beats_majority_class_baseline(spark, sample):
    labelled = [
        route[1:]
        for route in run_and_check_routes(spark, sample)
        if route[1] is not None
    ]
    majority_count = max(Counter(label for label, _ in labelled).values())
    correct_count = sum(label == predicted for label, predicted in labelled)
    assert (correct_count - majority_count) / len(labelled) > 0.4


def number_to_word(number):
    """Encode a number as a synthetic word by mapping each digit to a letter."""
    return str(number).translate(str.maketrans("0123456789", "abcdefghij"))


def test_routing_supports_many_classes(spark, tmp_path):
    ids = range(400)
    source = create_source(
        tmp_path,
        complaints=[
            {
                "id": n,
                "message": f"i feel {number_to_word(n // 2)}x",
                "created_at": (OLD, RECENT)[n % 2],
            }
            for n in ids
        ],
        consultations=[{"id": n, "complaint_id": n, "doctor_id": n // 2} for n in ids],
        doctors=[{"id": n, "specialist": number_to_word(n)} for n in ids],
    )
    routes = run_and_check_routes(spark, source)
    assert [predicted for *_, predicted in routes] == [
        number_to_word(n) for n in range(200)
    ]


def test_routing_handles_edge_case_rows(spark, awkward):
    run_and_check_routes(spark, awkward)


@pytest.mark.parametrize("field", ["Sleep", None])
def test_routing_handles_fewer_than_two_classes(spark, tmp_path, field):
    source = create_source(
        tmp_path,
        complaints=[{"id": 1, "created_at": OLD}, {"id": 2, "created_at": RECENT}],
        consultations=[{"id": 1, "complaint_id": 1, "doctor_id": 1}],
        doctors=[{"id": 1, "specialist": field}],
    )
    assert run_and_check_routes(spark, source) == [(2, None, field)]


def run_and_check_probabilities(spark, source):
    outcomes_sql = f"""
        SELECT DISTINCT id, payment_status IS NOT DISTINCT FROM 'settlement'
        FROM consultations WHERE {IS_RECENT_SQL}
    """
    rows = sorted_rows(predict_settlement(spark, source))
    assert [row[:2] for row in rows] == sorted_rows(run_sql(outcomes_sql, source))
    assert all(0 <= probability <= 1 for _, _, probability in rows)
    return np.array([row[1] for row in rows]), np.array([row[2] for row in rows])


def test_settlement_model_meets_auc_and_calibration_thresholds(spark, sample):
    settled, probabilities = run_and_check_probabilities(spark, sample)
    auc = np.mean(probabilities[settled][:, None] > probabilities[~settled])
    assert auc > 0.72
    assert probabilities.mean() == pytest.approx(settled.mean(), abs=0.03)


def test_settlement_model_handles_edge_case_rows(spark, awkward):
    run_and_check_probabilities(spark, awkward)


@pytest.mark.parametrize(
    ("history", "chance"), [([], 0.5), (["settlement"], 1.0), (["pending", None], 0.0)]
)
def test_settlement_model_handles_fewer_than_two_classes(
    spark, tmp_path, history, chance
):
    training_rows = [
        {"id": n, "payment_status": s, "created_at": OLD} for n, s in enumerate(history)
    ]
    source = create_source(tmp_path, consultations=[*training_rows, {"id": 9}])
    assert run_and_check_probabilities(spark, source)[1].tolist() == [chance]


def run_and_check_segments(spark, source):
    counts_sql = """
        SELECT DISTINCT id,
               (SELECT count(*) FROM engagements WHERE user_id = u.id AND activity = 'like'),
               (SELECT count(*) FROM engagements WHERE user_id = u.id AND activity = 'view'),
               (SELECT count(DISTINCT id) FROM posts WHERE user_id = u.id),
               (SELECT count(DISTINCT id) FROM moods WHERE user_id = u.id),
               (SELECT count(DISTINCT id) FROM consultations WHERE user_id = u.id)
        FROM users u
    """
    rows = sorted_rows(segment_users(spark, source))
    assert [row[:6] for row in rows] == sorted_rows(run_sql(counts_sql, source))
    assert {row[6] for row in rows} <= set(range(5))
    return np.log1p([row[1:6] for row in rows]), np.array([row[6] for row in rows])


def test_segments_are_compact_and_ordered_by_activity(spark, sample):
    points, segments = run_and_check_segments(spark, sample)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == segments) > 0.98
    assert ((points - centroids[segments]) ** 2).sum() < 0.25 * points.var(
        axis=0
    ).sum() * len(points)
    assert centroids.sum(axis=1).tolist() == sorted(centroids.sum(axis=1))


def test_segmentation_handles_edge_case_rows(spark, awkward):
    run_and_check_segments(spark, awkward)


def test_identical_users_share_a_segment(spark, tmp_path):
    source = create_source(tmp_path, users=[{"id": n} for n in range(3)])
    assert run_and_check_segments(spark, source)[1].tolist() == [0, 0, 0]


def test_recovers_synthetic_topics(spark, tmp_path):
    # Forum n's topic consists of synthetic words that start with the nth letter.
    rng, letters = random.Random(1), "abcdef"

    def make_post(post_id):
        forum = post_id % len(letters)
        topic_words = [
            letters[forum] + suffix for suffix in rng.sample("klmnopqrstuv", 5)
        ]
        noise = [
            "z" + rng.choice("klmnopqrstuv"),
            "the",
            "<b>",
            "https://x.example/page",
        ]
        return {
            "id": post_id,
            "forum_id": forum,
            "content": " ".join(topic_words + noise),
        }

    posts = [make_post(post_id) for post_id in range(600)]
    edge_cases = [
        *posts[:20],
        {"id": -1, "forum_id": 6},
        {**posts[0], "id": -2, "forum_id": 99},
    ]
    source = create_source(
        tmp_path, posts=posts + edge_cases, forums=[{"id": n} for n in range(7)]
    )
    topic_rows = sorted_rows(forum_post_topics(spark, source, themes=len(letters)))
    assert topic_rows.pop() == (6, None, None, None, 1, 1.0)
    assert [(row[0], *row[4:]) for row in topic_rows] == [
        (n, 100, 1.0) for n in range(len(letters))
    ]
    for forum, _, _, top_words, _, _ in topic_rows:
        assert {word[0] for word in top_words.split()} == {letters[forum]}


def test_assigns_topic_to_every_post_with_large_vocabulary(spark, tmp_path):
    texts = [
        " ".join(number_to_word(25 * (n // 2) + k) for k in range(25))
        for n in range(2000)
    ]
    posts = [
        {"id": n, "forum_id": 1, "content": text}
        for n, text in enumerate(texts + ["z" * 99] * 2)
    ]
    topic_rows = sorted_rows(
        forum_post_topics(
            spark, create_source(tmp_path, posts=posts, forums=[{"id": 1}]), 2
        )
    )
    assert sum(
        count for _, _, topic, _, count, _ in topic_rows if topic is not None
    ) == len(posts)


@pytest.mark.parametrize("source", ["small_sample", "awkward"])
def test_topic_shares_sum_to_one_per_forum(spark, request, source):
    shares = Counter()
    for forum, *_, share in sorted_rows(
        forum_post_topics(spark, request.getfixturevalue(source))
    ):
        shares[forum] += share
    assert shares
    assert list(shares.values()) == pytest.approx([1] * len(shares))


def test_merges_most_similar_clusters():
    weights = np.array([[9.0, 1, 0, 0], [0, 0, 30, 30], [8, 2, 0, 0], [0, 0, 1, 0]])
    assert [sorted(group) for group in merge_clusters(weights, 2)] == [[1, 3], [0, 2]]


@pytest.mark.parametrize(
    "job",
    [
        recommend_content,
        route_complaints,
        predict_settlement,
        segment_users,
        forum_post_topics,
    ],
)
def test_empty_source_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()
