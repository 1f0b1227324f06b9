"""Time-based train/holdout split that prevents evaluation data from leaking into training."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from nightmart.functions.dates import timestamp_literal

HOLDOUT_PERIOD = timedelta(days=7)


def get_training_cutoff(run_time: datetime) -> datetime:
    """Return the midnight cutoff that holds out the seven full days before a run."""
    return datetime.combine(run_time.date() - HOLDOUT_PERIOD, time.min)


def is_training_row(timestamp_col: str, run_time: datetime) -> Column:
    """Return whether a row precedes the training cutoff. Null timestamps give false, never null."""
    event_time = col(timestamp_col)
    return event_time.isNotNull() & (
        event_time < timestamp_literal(get_training_cutoff(run_time))
    )
