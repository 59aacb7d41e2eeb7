"""Surrogate keys for the star schema.

Keys are computed from the row itself, not looked up, so the fact table and
the dimensions agree without a join.  Each key is the first 60 bits of the MD5
of a canonical text: timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, decimals as
their text, NULL as ``<null>``, fields joined by ``|``.  The canonical form
keeps ``(1, NULL)`` and ``(NULL, 1)`` apart, which ``hash``/``xxhash64`` over
the raw values do not, and it gives the same value in any SQL engine with MD5.
With 60 bits, collisions stay below one in a few hundred at 10^8 keys, so never
deduplicate on a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "<null>"
SEPARATOR = "|"
#: Length of ``yyyy-MM-dd HH:mm:ss`` without and with six more digits.
SECONDS_LENGTH, MICROS_LENGTH = 19, 26
KEY_HEX_DIGITS = 15


def _text(col: Column, kind: str) -> Column:
    if kind == "timestamp":
        # The cast shows a time without a zone as it is; formatting would pass it through the session zone.
        text = col.cast("timestamp_ntz").cast("string")
        text = F.rpad(F.when(F.length(text) == SECONDS_LENGTH, F.concat(text, F.lit("."))).otherwise(text), MICROS_LENGTH, "0")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL_TOKEN))


def stable_id(*parts: tuple[Column, str]) -> Column:
    """60-bit bigint hash of a canonical text of ``(column, kind)`` pairs."""
    canonical = F.concat_ws(SEPARATOR, *[_text(c, k) for c, k in parts])
    return F.conv(F.substring(F.md5(canonical), 1, KEY_HEX_DIGITS), 16, 10).cast("bigint")


def date_key(ts: Column) -> Column:
    """Key of a snapshot timestamp."""
    return stable_id((ts, "timestamp"))


def location_key(latitude: Column, longitude: Column) -> Column:
    """Key of a coordinate pair; names are deliberately not part of it."""
    return stable_id((latitude, "decimal"), (longitude, "decimal"))


def reading_key(ts: Column, latitude: Column, longitude: Column) -> Column:
    """Key of a station-hour: timestamp and coordinates."""
    return stable_id((ts, "timestamp"), (latitude, "decimal"), (longitude, "decimal"))
