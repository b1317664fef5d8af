"""Column expressions on times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_time(at: Column) -> Column:
    """A timestamp as UTC wall time, whatever the session's time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), at.cast("timestamp_ntz"))
