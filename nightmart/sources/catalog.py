"""Source backed by a Spark catalog namespace."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from nightmart.sources.base import Database


class CatalogDatabase(Database):
    """The tables and permanent views of one namespace."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        include: Collection[str] | None = None,
    ):
        super().__init__(include)
        self._spark = spark
        self._namespace = namespace

    def _discover(self) -> Collection[str]:
        tables = self._spark.catalog.listTables(self._namespace)
        return [table.name for table in tables if not table.isTemporary]

    def _open(self, name: str) -> DataFrame:
        return self._spark.table(f"{self._namespace}.`{name}`")
