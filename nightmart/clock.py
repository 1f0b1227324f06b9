"""Job run time and the reporting dates derived from it.

A job resolves its run time once, so a run that crosses midnight still reports on one day, and any
past run can be reproduced by passing its run time. All times are timezone-naive local times.
"""

import os
from datetime import date, datetime, timedelta

# A scheduler can set this to an ISO timestamp so that all jobs in a run share the same run time.
RUN_TIME_VARIABLE = "NIGHTMART_RUN_TIME"

ONE_DAY = timedelta(days=1)


def current_run_time() -> datetime:
    """Return the default run time: the environment variable if set, otherwise the current time."""
    scheduled_time = os.environ.get(RUN_TIME_VARIABLE)
    return datetime.fromisoformat(scheduled_time) if scheduled_time else datetime.now()


def report_day(run_time: datetime) -> date:
    """Return the reporting date for daily facts, which is the last full day before the run."""
    return run_time.date() - ONE_DAY


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The last day, {end_date}, lies before the first, {start_date}"
        )
    return [
        start_date + offset * ONE_DAY
        for offset in range((end_date - start_date).days + 1)
    ]
