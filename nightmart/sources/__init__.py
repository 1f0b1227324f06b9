"""Data sources: Parquet folders, JDBC databases and Spark catalogs.

A source is a mapping from table name to a lazy DataFrame, so a plain dict is also a valid source.
"""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from nightmart.sources.layout import OPERATIONAL_TABLES, to_stacked_layout
from nightmart.sources.parquet import ParquetFolder
from nightmart.sources.schemas import SCHEMAS

Tables = Mapping[str, DataFrame]
Source = Tables | str | os.PathLike


def open_source(spark: SparkSession, source: Source) -> Tables:
    """Return a source's tables unchanged. A path is read as a Parquet folder of app tables."""
    if isinstance(source, Mapping):
        return source
    stacked_tables = ParquetFolder(spark, source, include=SCHEMAS)
    if "engagements" in stacked_tables:
        return stacked_tables
    return ParquetFolder(spark, source, include={*SCHEMAS, *OPERATIONAL_TABLES})


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return a source's tables in the stacked (unioned) layout that the jobs expect."""
    return to_stacked_layout(open_source(spark, source))
