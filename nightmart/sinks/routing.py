"""Load a set of tables, choosing replace or append mode based on the table name."""

import logging
from collections.abc import Mapping
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame

from nightmart.functions.dates import date_literal
from nightmart.parallel import for_each_table
from nightmart.sinks.base import RUN_DATE, CommitMetadata, Table, Warehouse
from nightmart.sinks.repair import append_to_repaired_fact, is_repaired

logger = logging.getLogger(__name__)

# Tables whose name starts with this prefix (case-sensitive) retain their history.
FACT_PREFIX = "fact_"


def get_load_mode(name: str) -> Literal["append", "replace"]:
    """Return "append" for fact tables and "replace" for dimensions and all other tables."""
    return "append" if name.startswith(FACT_PREFIX) else "replace"


def load_tables(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    run_day: date | None = None,
    by_run_date: bool = False,
    run_id: str | None = None,
) -> dict[str, Table]:
    """Load tables in parallel, each in its own load mode, and return once all are committed.

    With ``by_run_date``, fact tables gain a run date partition column, and reloading the same
    ``run_day`` overwrites that partition instead of appending to it. A failed load doesn't block
    the others; its error is raised at the end. If ``run_id`` is given, a retry skips the tables
    that this run has already committed.
    """
    targets = {name: open_target_table(warehouse, name, by_run_date) for name in tables}
    commit_metadata = None if run_id is None else {"run": run_id}

    def load_if_needed(name: str) -> None:
        if run_id is None or targets[name].marks.get("run") != run_id:
            load_table(
                targets[name], name, tables[name], run_day, by_run_date, commit_metadata
            )

    for_each_table(warehouse.spark, tables, load_if_needed, keep_going=True)
    return targets


def open_target_table(warehouse: Warehouse, name: str, by_run_date: bool) -> Table:
    """Open a table with the partitioning that `load_table` expects."""
    return warehouse.table(
        name, RUN_DATE if by_run_date and get_load_mode(name) == "append" else None
    )


def load_table(
    target: Table,
    name: str,
    df: DataFrame,
    run_day: date | None,
    by_run_date: bool = False,
    commit_metadata: CommitMetadata | None = None,
) -> None:
    """Load one table using the load mode for its name, preserving any fact table repairs."""
    if get_load_mode(name) == "replace":
        target.replace(df, commit_metadata)
    elif is_repaired(target):
        append_to_repaired_fact(
            target, df, [run_day] if by_run_date else [], commit_metadata
        )
    elif by_run_date:
        target.replace_days(
            df.withColumn(RUN_DATE, date_literal(run_day)), [run_day], commit_metadata
        )
    else:
        target.append(df, commit_metadata, run_day)
    logger.info("Loaded %s", name)
