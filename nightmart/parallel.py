"""Submit independent Spark jobs concurrently, so small tables don't queue behind large ones."""

from collections.abc import Callable, Iterable
from concurrent.futures import ALL_COMPLETED, FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def for_each_table(
    spark: SparkSession,
    table_names: Iterable[str],
    action: Callable[[str], Result],
    keep_going: bool = False,
) -> dict[str, Result]:
    """Run ``action`` concurrently for each table and return the results by table name.

    A failure cancels pending actions unless ``keep_going`` is set. Once running actions finish,
    the first error is raised, with notes naming its table and any other tables that failed.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        with_session = inheritable_thread_target(spark)
        futures = {
            name: pool.submit(with_session(action), name) for name in table_names
        }
        wait(
            futures.values(),
            return_when=ALL_COMPLETED if keep_going else FIRST_EXCEPTION,
        )
        pool.shutdown(cancel_futures=True)
    finished = {
        name: future for name, future in futures.items() if not future.cancelled()
    }
    errors = [
        (name, future.exception())
        for name, future in finished.items()
        if future.exception()
    ]
    if errors:
        (name, first_error), *other_errors = errors
        first_error.add_note(f"While working on table {name}")
        for name, error in other_errors:
            first_error.add_note(f"Table {name} failed too: {error}")
        raise first_error
    return {name: future.result() for name, future in finished.items()}
