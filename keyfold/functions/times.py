"""Column expressions for times without time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: str, end: str) -> Column:
    """Seconds from one TIMESTAMP_NTZ column to another as an exact decimal, negative if `end` is earlier.

    Taken from the parts of the interval, so the session time zone plays no role.
    """
    gap = F.col(end) - F.col(start)
    parts = [F.extract(F.lit(unit), gap).cast("decimal(20,6)") * length
             for unit, length in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))]
    return (parts[0] + parts[1] + parts[2] + parts[3]).cast("decimal(20,6)")
