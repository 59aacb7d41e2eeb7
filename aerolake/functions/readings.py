"""Reading text and its cleanup.

Readings arrive as text: a number, the marker ``NA``, JSON null, or an absent
key.  Scoring needs whole numbers, so the feed's rule is: NULL or ``NA`` gives
0, anything else is the decimal number it spells rounded half away from zero.
Other text (``abc``, an empty string) is an error, as in the original load: it
fails the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the feed uses for "no measurement".
MISSING_MARKER = "NA"

# Feed pollutant ids (matched exactly, case-sensitive) and the pivoted column
# each one fills, in the order the scoring functions take them.
POLLUTANT_COLUMNS = (
    ("PM2.5", "pm25_avg"),
    ("PM10", "pm10_avg"),
    ("SO2", "so2_avg"),
    ("NO2", "no2_avg"),
    ("NH3", "nh3_avg"),
    ("CO", "co_avg"),
    ("OZONE", "o3_avg"),
)

KNOWN_POLLUTANT_IDS = tuple(pid for pid, _ in POLLUTANT_COLUMNS)

_READING_DECIMAL = "decimal(38,10)"
#: Digits that the decimal type has no room for.  They are cut off, since the cast would round and then round again.
EXCESS_DIGITS = r"^([^.]*[.]\d{10})\d+$"


def is_missing(text: Column) -> Column:
    """True when a reading is NULL or exactly the missing marker."""
    return text.isNull() | (text == F.lit(MISSING_MARKER))


def reading_to_int(text: Column) -> Column:
    """Text reading to bigint: NULL or ``NA`` gives 0, else round half away from zero."""
    short = F.when(F.length(text) > 11, F.regexp_replace(text, EXCESS_DIGITS, "$1")).otherwise(text)
    number = F.coalesce(F.round(short.try_cast(_READING_DECIMAL), 0).cast("bigint"),
                        F.raise_error(F.concat(F.lit("not a reading: "), text)).cast("bigint"))
    return F.when(is_missing(text), F.lit(0).cast("bigint")).otherwise(number)


def reading_to_double(text: Column) -> Column:
    """Text reading to double for statistics; NULL when missing."""
    return F.when(~is_missing(text), text.cast(_READING_DECIMAL).cast("double"))
