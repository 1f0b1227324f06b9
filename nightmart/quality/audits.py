"""Source audits for column completeness, referential integrity and text cleaning."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
)

from nightmart.functions.numbers import fill_zero
from nightmart.model.content import MUSIC, union_content, get_content_by_kind
from nightmart.model.dimensions import (
    DOCTOR_CLEANING_RULES,
    MUSIC_CLEANING_RULES,
    USER_CLEANING_RULES,
)
from nightmart.operators.rows import create_literal_df, stack
from nightmart.parallel import for_each_table
from nightmart.sources import Source, Tables, open_tables
from nightmart.sources.schemas import SCHEMAS, validate_schemas

# Placeholder for an engagement's polymorphic parent, which is resolved from the row's kind.
_CONTENT = "content"

# Foreign keys as (child table, child column, parent table). Each references the parent's id.
FOREIGN_KEYS = (
    ("publications", "doctor_id", "doctors"),
    ("forums", "doctor_id", "doctors"),
    ("posts", "user_id", "users"),
    ("posts", "forum_id", "forums"),
    ("moods", "user_id", "users"),
    ("moods", "mood_type_id", "mood_types"),
    ("consultations", "user_id", "users"),
    ("consultations", "doctor_id", "doctors"),
    ("consultations", "complaint_id", "complaints"),
    ("payments", "consultation_id", "consultations"),
    ("ratings", "user_id", "users"),
    ("ratings", "doctor_id", "doctors"),
    ("engagements", "user_id", "users"),
    ("engagements", "content_id", _CONTENT),
)


def validate_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Validate source schemas, then count the nulls and empty strings in each column.

    A single error lists every missing table, missing column and incompatible type. Extra columns
    are allowed and not reported.
    """
    tables = open_tables(spark, source)
    for_each_table(spark, SCHEMAS, tables.get)
    validate_schemas(tables)

    def profile_completeness(name: str) -> DataFrame:
        string_cols = {
            column for column, data_type in tables[name].dtypes if data_type == "string"
        }
        metric_exprs = (f"""struct(
                '{name}' AS table_name,
                '{column}' AS column_name,
                count(*) AS row_count,
                count(*) - count({column}) AS null_count,
                {f"count_if({column} = '')" if column in string_cols else "0L"} AS empty_count
            )""" for column in SCHEMAS[name].names)
        return _aggregate_to_rows(tables[name], map(expr, metric_exprs))

    return stack(map(profile_completeness, SCHEMAS))


def audit_scrubbing(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values changed, values emptied and characters removed in each cleaned column."""
    tables = open_tables(spark, source)
    audited_tables = (
        ("users", tables["users"], USER_CLEANING_RULES),
        ("doctors", tables["doctors"], DOCTOR_CLEANING_RULES),
        ("publications", get_content_by_kind(tables, MUSIC), MUSIC_CLEANING_RULES),
    )
    return stack(
        _aggregate_to_rows(
            df,
            (
                _cleaning_loss_metrics(name, column, clean(column))
                for column, clean in rules.items()
            ),
        )
        for name, df, rules in audited_tables
    )


def audit_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count each foreign key's rows, nulls, orphans and references to soft-deleted parents.

    Each child table is scanned once and pre-aggregated by key value before a single join to all
    parents, so hot keys and nulls contribute one row each and cannot skew the join.
    """
    tables = open_tables(spark, source)
    references_df = (
        _get_foreign_key_values(tables)
        .groupBy("key_no", "parent", "id")
        .agg(count("*").alias("rows"))
    )
    is_null = col("id").isNull()
    is_deleted = col("is_deleted")
    checks = {
        "row_count": lit(True),
        "null_rows": is_null,
        "orphan_rows": ~is_null & is_deleted.isNull(),
        "deleted_parent_rows": is_deleted,
    }
    counts_df = (
        references_df.join(_get_parent_keys(tables), ["parent", "id"], "left")
        .groupBy("key_no")
        .agg(
            *(
                F.sum(when(check, col("rows"))).alias(name)
                for name, check in checks.items()
            )
        )
    )
    labels = [
        {"key_no": key_index, "child_table": table, "child_column": column}
        for key_index, (table, column, _) in enumerate(FOREIGN_KEYS)
    ]
    return (
        create_literal_df(spark, labels)
        .join(counts_df, "key_no", "left")
        .select(
            "child_table",
            "child_column",
            *(fill_zero(name).alias(name) for name in checks),
        )
    )


def _aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, computed in a single pass over ``df``."""
    return df.agg(array(*agg_structs).alias("summaries")).select(inline("summaries"))


def _cleaning_loss_metrics(table: str, column: str, cleaned: Column) -> Column:
    raw_length = length(column)
    cleaned_length = length(cleaned)
    return struct(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        count(column).alias("value_count"),
        count_if(cleaned_length < raw_length).alias("changed_count"),
        count_if((cleaned_length == 0) & (raw_length > 0)).alias("emptied_count"),
        fill_zero(F.sum(raw_length - cleaned_length)).alias("removed_chars"),
    )


def _get_foreign_key_values(tables: Tables) -> DataFrame:
    keys_by_child: dict[str, list[Column]] = {}
    for key_index, (child, column, parent) in enumerate(FOREIGN_KEYS):
        key_struct = struct(
            lit(key_index).alias("key_no"),
            (col("kind") if parent == _CONTENT else lit(parent)).alias("parent"),
            col(column).cast("bigint").alias("id"),
        )
        keys_by_child.setdefault(child, []).append(key_struct)
    return stack(
        tables[child].select(inline(array(*keys)))
        for child, keys in keys_by_child.items()
    )


def _get_parent_keys(tables: Tables) -> DataFrame:
    parent_names = sorted({parent for _, _, parent in FOREIGN_KEYS} - {_CONTENT})
    parent_dfs = [tables[name].withColumn("parent", lit(name)) for name in parent_names]
    parent_dfs.append(union_content(tables).withColumn("parent", col("kind")))
    return (
        stack(df.select("parent", "id", "deleted_at") for df in parent_dfs)
        .groupBy("parent", "id")
        .agg(bool_or(col("deleted_at").isNotNull()).alias("is_deleted"))
    )
