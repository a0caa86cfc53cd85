"""Run time helpers. The time is read once per job so that all audit columns of a run agree."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit


def in_utc(run_time: datetime | None = None) -> datetime:
    """Return `run_time` (default: now) as a naive UTC datetime. Naive input is treated as UTC."""
    timestamp = run_time or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(run_time: datetime | None = None) -> Column:
    """Return the run time as a `timestamp_ntz` literal, independent of the session time zone."""
    return lit(in_utc(run_time).isoformat(sep=" ")).cast("timestamp_ntz")
