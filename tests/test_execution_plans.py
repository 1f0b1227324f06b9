"""Check Spark physical plans for scalability problems that correctness tests would miss."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from nightmart.model.dimensions import DIMENSIONS
from nightmart.model.facts import FACTS
from nightmart.model.star import build_table
from nightmart.operators.joins import lookup_join, prefilter_by_keys, repeated_lookup
from nightmart.reports import content, moods, practice, users
from nightmart.sources import open_tables
from tests.comparison import assert_tables_equal
from tests.tables import SAMPLE_RUN_TIME


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def tables(spark, small_sample):
    return open_tables(spark, small_sample)


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("name", DIMENSIONS)
def test_dimensions_need_no_shuffle(plan_of, tables, name):
    assert count_shuffles(plan_of(build_table(name, tables, SAMPLE_RUN_TIME))) == 0


@pytest.mark.parametrize("name", FACTS)
def test_facts_aggregate_before_every_shuffle(plan_of, tables, name):
    plan = plan_of(build_table(name, tables, SAMPLE_RUN_TIME))
    expected = 2 if name == "fact_transaction_fix" else 1
    assert (
        count_shuffles(plan)
        == len(re.findall(r"Exchange .*\n.*partial_", plan))
        == expected
    )


def test_snapshot_pushes_down_date_filter_and_prunes_columns(plan_of, tables):
    plan = plan_of(build_table("fact_article_fix", tables, SAMPLE_RUN_TIME))
    assert "GreaterThanOrEqual(updated_at,2024-01-15T00:00)" in plan
    assert (
        "struct<content_id:bigint,kind:string,activity:string,updated_at:timestamp_ntz>"
        in plan
    )
    assert "ReadSchema: struct<id:bigint,kind:string>" in plan


def test_consultation_filters_are_pushed_down(plan_of, tables):
    plan = plan_of(build_table("fact_consultation_user_fix", tables, SAMPLE_RUN_TIME))
    assert "LessThan(updated_at,2024-01-16T00:00)" in plan
    assert "In(status, [active,done,incoming])" in plan


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_lookup_join_uses_skew_join_between_aggregations(
    spark, plan_of, configure, key_type
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        f"{key_type}(if(id % 3 = 0, 0, id)) key", "id"
    )
    totals_df = skewed_df.groupBy("key").agg(F.sum("id").alias("total"))

    def uses_skew_join(joined_df):
        shares_df = joined_df.groupBy("key").agg(F.max(col("id") / col("total")))
        shares_df.toArrow()
        return "SortMergeJoin(skew=true)" in plan_of(shares_df)

    assert uses_skew_join(lookup_join(skewed_df, totals_df, ["key"]))
    assert not uses_skew_join(skewed_df.join(totals_df, "key", "left"))


def test_repeated_lookup_salts_hot_key_and_shuffles_only_lookup_table(
    spark, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_df = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(9000).selectExpr("id AS key", "2 * id AS twice")
    with repeated_lookup(skewed_df, "key", rows_per_salt=500) as join:
        joined_df = join(lookup_df)
        assert_tables_equal(joined_df, skewed_df.join(lookup_df, "key"))
        assert (
            max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
            < 2000
        )
        assert (
            count_shuffles(plan_of(join(lookup_df)).partition("InMemoryTableScan")[0])
            == 0
        )


def test_small_batch_key_range_is_pushed_down(spark, plan_of, tables):
    filtered_df = prefilter_by_keys(tables["consultations"], ["id"], spark.range(5, 8))
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,7)" in plan_of(filtered_df)


def test_top_n_limit_is_applied_before_shuffle(spark, plan_of, tables):
    plan = plan_of(content.top_content_daily(spark, tables))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "report",
    [
        content.author_engagement,
        content.co_liked_content,
        content.forum_activity,
        moods.mood_around_consultations,
        practice.doctor_scorecard,
        practice.revenue_rollup,
        users.user_activity_profile,
        users.weekly_retention,
    ],
)
def test_reports_use_only_equi_joins_and_no_python_udfs(spark, plan_of, tables, report):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", plan_of(report(spark, tables))
    )
