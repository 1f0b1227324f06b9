"""Base class for sources with table discovery."""

from abc import abstractmethod
from collections.abc import Collection, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame


class Database(Mapping[str, DataFrame]):
    """A mapping of tables that are discovered lazily and opened at most once each.

    If ``include`` is given, only the tables it lists are exposed.
    """

    def __init__(self, include: Collection[str] | None):
        self._include = include
        self._opened: dict[str, DataFrame] = {}

    @abstractmethod
    def _discover(self) -> Collection[str]:
        """Return the names of all available tables."""

    @abstractmethod
    def _open(self, name: str) -> DataFrame:
        """Open a table with the schema provided by the source."""

    @cached_property
    def _names(self) -> list[str]:
        return sorted(
            n for n in self._discover() if self._include is None or n in self._include
        )

    def _require(self, name: str) -> None:
        if name not in self._names:
            raise KeyError(f"The source has no table named {name}")

    def __getitem__(self, name: str) -> DataFrame:
        self._require(name)
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
