"""Compare two warehouses row by row, e.g. after a migration or a resumed run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, when

from nightmart.functions.numbers import fill_zero
from nightmart.operators.rows import stack
from nightmart.parallel import for_each_table
from nightmart.sinks.folder import FolderWarehouse
from nightmart.sources import Source, Tables


def compare_warehouses(spark: SparkSession, source: Source, other: Source) -> DataFrame:
    """For each table, count the rows present in both warehouses and those present in only one.

    Rows are compared by column name with null-safe equality. A duplicated row matches as many
    times as it occurs on both sides. Tables with different column names have no matching rows.
    """
    warehouses = {True: _open(spark, source), False: _open(spark, other)}

    def compare_table(name: str) -> DataFrame:
        sides = {
            is_left: tables[name]
            for is_left, tables in warehouses.items()
            if name in tables
        }
        is_equal = (col("only_left") == 0) & (col("only_right") == 0)
        status = when(is_equal, "equal").otherwise("different")
        return (
            _count_rows(sides)
            .select(lit(name).alias("table_name"), "*")
            .withColumn("only_left", col("left_rows") - col("shared_rows"))
            .withColumn("only_right", col("right_rows") - col("shared_rows"))
            .withColumn("status", status if len(sides) == 2 else lit("missing"))
        )

    if not (
        table_names := sorted(
            {name for tables in warehouses.values() for name in tables}
        )
    ):
        raise ValueError("Neither warehouse holds a table")
    return stack(for_each_table(spark, table_names, compare_table).values())


def _open(spark: SparkSession, warehouse: Source) -> Tables:
    return (
        warehouse
        if isinstance(warehouse, Mapping)
        else FolderWarehouse(spark, warehouse)
    )


def _count_rows(sides: dict[bool, DataFrame]) -> DataFrame:
    """Count both sides in one aggregation, which combines duplicates before the shuffle."""
    columns, *other_columns = (sorted(df.columns) for df in sides.values())
    columns_match = other_columns == [columns]
    labelled_dfs = (
        df.select(*(columns if columns_match else []), lit(is_left).alias("_is_left"))
        for is_left, df in sides.items()
    )
    is_left = col("_is_left")
    counts = {
        "left_rows": "_left",
        "right_rows": "_right",
        "shared_rows": least("_left", "_right"),
    }
    return (
        stack(labelled_dfs)
        .groupBy(*(columns if columns_match else [is_left]))
        .agg(count_if(is_left).alias("_left"), count_if(~is_left).alias("_right"))
        .agg(
            *(
                fill_zero(F.sum(count_col)).alias(name)
                for name, count_col in counts.items()
            )
        )
    )
