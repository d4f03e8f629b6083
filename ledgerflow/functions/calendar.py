"""Date-time text to calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_time(text: Column) -> Column:
    """ISO date-time text (blank or ``T`` separator, optional fraction) as timestamp_ntz."""
    return text.try_cast("timestamp_ntz")


def to_whole_second(ts: Column) -> Column:
    """Cut a timestamp_ntz to whole seconds (no time zone involved)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.minute(ts), F.second(ts))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Parts stored by the calendar dimension for one timestamp."""
    return {
        "year": F.year(ts).cast("smallint"),
        "month": F.month(ts).cast("smallint"),
        "day": F.dayofmonth(ts).cast("smallint"),
        "time": F.date_format(ts, "HH:mm:ss"),
        "date": F.to_date(ts),
    }


def order_month(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp: the storage partition of rows keyed by an order."""
    return F.date_format(ts, "yyyy-MM")
