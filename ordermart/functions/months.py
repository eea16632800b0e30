"""Calendar buckets of UTC instants in a reporting zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_REPORT_TZ = "Asia/Kolkata"
STORED_REPORT_OFFSET = "+05:30"


def year_month(ts: Column, tz: str = DEFAULT_REPORT_TZ) -> Column:
    """``yyyy-MM`` of the instant's wall-clock time in ``tz`` (an IANA zone or an offset).

    Needs a UTC session zone, which every job sets.
    """
    return F.date_format(F.from_utc_timestamp(ts, tz), "yyyy-MM")


def months_between_ym(start_ym: Column, end_ym: Column) -> Column:
    """Whole calendar months from one ``yyyy-MM`` text to another."""

    def index(ym: Column) -> Column:
        return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int")

    return (index(end_ym) - index(start_ym)).cast("int")
