"""Timestamp parsing and calendar parts.

The feed writes times day first, ``dd-mm-yyyy hh:mm:ss``, sometimes without
zero padding (``5-3-2024 9:00:00``), and without a zone.  Parsing goes through
``try_make_timestamp_ntz`` on the matched fields, so the result never depends
on the session time zone (no daylight-saving gaps) and impossible dates such as
31 February give NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first feed time: day, month, four-digit year, hour, minute, second.
DAY_FIRST_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"


def parse_day_first_timestamp(text: Column) -> Column:
    """Parse ``d-m-yyyy H:m:s`` text into ``timestamp_ntz``; NULL when invalid."""
    part = [F.regexp_extract(text, DAY_FIRST_PATTERN, i).try_cast("int") for i in range(1, 7)]
    day, month, year, hour, minute, second = part
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(
        text.rlike(DAY_FIRST_PATTERN),
        F.when(in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute, second)),
    )


def calendar_parts(ts: Column, one_based_hour: bool = False) -> list[Column]:
    """Year, month, quarter, day and hour of a timestamp, as bigint columns.

    The wide table uses hours 0 to 23; the date dimension uses ``hour + 1``
    (1 to 24) without rolling the day over.
    """
    hour = F.hour(ts) + 1 if one_based_hour else F.hour(ts)
    return [
        F.year(ts).cast("bigint").alias("aqi_year"),
        F.month(ts).cast("bigint").alias("aqi_month"),
        F.quarter(ts).cast("bigint").alias("aqi_quarter"),
        F.dayofmonth(ts).cast("bigint").alias("aqi_day"),
        hour.cast("bigint").alias("aqi_hour"),
    ]


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, independent of the session zone."""
    seconds = F.unix_date(F.to_date(ts)).cast("bigint") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def hour_start(ts: Column) -> Column:
    """The full hour of a ``timestamp_ntz``, also where the session zone skips or repeats that hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
