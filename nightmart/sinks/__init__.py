"""Table sinks: warehouse folders, Spark catalogs and JDBC databases."""

from pyspark.sql import SparkSession

from nightmart.sinks.base import Warehouse
from nightmart.sinks.folder import Target, open_warehouse

AnyTarget = Target | Warehouse


def open_target(spark: SparkSession, target: AnyTarget) -> Warehouse:
    """Return ``target`` if it is already a warehouse; otherwise open it as a folder warehouse."""
    return target if isinstance(target, Warehouse) else open_warehouse(spark, target)
