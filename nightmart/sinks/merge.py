"""Incremental loads: aggregate merges, appends with compaction, and upserts."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from nightmart.operators.rows import deduplicate_by_id, stack
from nightmart.sinks.base import CommitMetadata
from nightmart.sinks.folder import FolderTable
from nightmart.workspace import materialize

Combine = Callable[[DataFrame], DataFrame]

LOADS_PER_COMPACTION = 8


def collect_distinct_days(df: DataFrame, day_column: str) -> set[date | None]:
    """Collect the distinct days to the driver. The result is small: one value per calendar day."""
    return {day for (day,) in df.select(day_column).distinct().collect()}


def merge_totals(
    table: FolderTable,
    totals: DataFrame,
    combine: Combine,
    metadata: CommitMetadata | None = None,
) -> None:
    """Merge new totals into the stored totals, rewriting the whole table.

    ``combine`` reduces totals to one row per key.
    """
    table.replace(
        combine(stack([table.read(), totals])) if table.exists else totals, metadata
    )


def append_and_compact(
    table: FolderTable,
    df: DataFrame,
    metadata: CommitMetadata | None = None,
    combine: Combine | None = None,
    order: Sequence[str] = (),
) -> None:
    """Append a small load, then compact to keep the load count logarithmic in the table's size.

    Compaction is size-tiered: eight loads of similar size are rewritten as one, using ``combine``
    if the rows are partial aggregates. An append thus writes only its own rows, and write
    amplification stays low. Files of a table partitioned by day are sorted by ``order``.
    """

    def write_load(
        old_folders: list[str],
        load_df: DataFrame,
        load_metadata: CommitMetadata | None = None,
    ) -> None:
        if order:
            load_df = load_df.repartitionByRange(table.day_column, *order)
            load_df = load_df.sortWithinPartitions(table.day_column, *order)
        table.swap(old_folders, load_df, load_metadata, arranged=bool(order))

    write_load([], df, metadata)
    while folders_to_compact := _find_folders_to_compact(table):
        compacted_df = table.read_folders(folders_to_compact)
        if combine is not None:
            compacted_df = combine(compacted_df)
        elif table.day_column is None:
            compacted_df = compacted_df.hint("rebalance")
        write_load(folders_to_compact, compacted_df)


def upsert(table: FolderTable, changes: DataFrame) -> None:
    """Upsert by ``id``, replacing matched rows in full and inserting the rest.

    Every row gets an ``outcome``: inserted, updated or kept. The changes are materialized first, so
    that Spark knows their size and can avoid shuffling the target table when they are small.
    """
    changes = materialize(deduplicate_by_id(changes))
    existing_df = table.read().drop("outcome") if table.exists else changes.limit(0)
    existing_ids = existing_df.select("id", lit("updated").alias("outcome")).distinct()
    upserted_df = changes.join(existing_ids, "id", "left").fillna(
        {"outcome": "inserted"}
    )
    unchanged_df = existing_df.join(changes, "id", "anti").withColumn(
        "outcome", lit("kept")
    )
    table.replace(unchanged_df.unionByName(upserted_df))


def _find_folders_to_compact(table: FolderTable) -> list[str]:
    """Return the folders of the smallest size tier that is due for compaction, if any."""
    size_tiers = defaultdict(list)
    for size_bytes, folders in table.folders_by_load():
        size_tiers[int(math.log(size_bytes + 1, LOADS_PER_COMPACTION))].append(folders)
    full_tiers = (
        loads
        for _, loads in sorted(size_tiers.items())
        if len(loads) >= LOADS_PER_COMPACTION
    )
    return [folder for folders in next(full_tiers, []) for folder in folders]
