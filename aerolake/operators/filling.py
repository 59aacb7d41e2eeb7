"""Missing readings replaced by values between a station's nearest known ones.

The feed's plain rule writes 0 for a missing reading, which looks like clean air.  Here a missing reading lies on
the straight line in time between the nearest earlier and the nearest later known reading of its
station and pollutant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.readings import POLLUTANT_COLUMNS, is_missing, reading_to_int
from aerolake.functions.scoring import score_columns
from aerolake.functions.timestamps import epoch_micros
from aerolake.operators import sqltext as _S
from aerolake.operators.pivot import greatest_texts
from aerolake.operators.readings import READINGS_LATEST_FILE_CTE
from aerolake.operators.wide import PUBLISHED_READINGS

STATION = ["station", "latitude", "longitude"]
FILLED_COLUMNS = (*STATION, "index_record_ts", *PUBLISHED_READINGS, "prominent_pollutant", "aqi", "filled")
#: Known readings count with six decimals on the line, which leaves room for exact products with microseconds.
_VALUE, _SPAN = "decimal(20,6)", "decimal(17,0)"


def _between(before: Column, after: Column, at: Column) -> Column:
    """The value at time ``at`` on the line from ``before`` to ``after``, rounded half away from zero.

    Both are structs of a time and a value.  Computed as a whole-number quotient, so nothing is rounded earlier.
    """
    earlier, later = (at - before["at"]).cast(_SPAN), (after["at"] - at).cast(_SPAN)
    weighed = before["value"] * later + after["value"] * earlier
    span = earlier + later
    size = F.call_function("div", F.abs(weighed) * 2 + span, span * 2)
    return F.when(weighed < 0, -size).otherwise(size)


def filled_readings(winning: DataFrame) -> DataFrame:
    """One scored row per station and hour, with the pollutants whose value came from other hours in ``filled``.

    With a known reading on one side only, that one is taken; without any, 0.  Windows hold one row per
    hour of a station, so they are bounded by the calendar.
    """
    hours = winning.groupBy(*STATION, "index_record_ts").agg(*greatest_texts())
    hours = hours.withColumn("at", epoch_micros(F.col("index_record_ts")))
    earlier = Window.partitionBy(*STATION).orderBy("index_record_ts").rowsBetween(Window.unboundedPreceding, -1)
    # Later hours are the earlier ones of the reversed order.  A frame that ends at the last row would be read anew per row.
    later = Window.partitionBy(*STATION).orderBy(F.desc("index_record_ts")).rowsBetween(Window.unboundedPreceding, -1)
    columns = [c for _, c in POLLUTANT_COLUMNS]
    known = {c: F.when(~is_missing(F.col(c)), F.struct("at", F.col(c).cast(_VALUE).alias("value"))) for c in columns}
    before = {f"{c}_before": F.last(known[c], ignorenulls=True).over(earlier) for c in columns}
    after = {f"{c}_after": F.last(known[c], ignorenulls=True).over(later) for c in columns}
    around = hours.select("*", *(column.alias(name) for name, column in (before | after).items()))

    def value(c: str) -> Column:
        left, right = F.col(f"{c}_before"), F.col(f"{c}_after")
        only = F.coalesce(left, right)["value"]
        return (F.when(~is_missing(F.col(c)), reading_to_int(F.col(c)))
                .when(left.isNotNull() & right.isNotNull(), _between(left, right, F.col("at")))
                .otherwise(F.coalesce(F.round(only, 0).cast("bigint"), F.lit(0).cast("bigint"))))

    filled = F.array(*(F.when(is_missing(F.col(c)) & F.coalesce(f"{c}_before", f"{c}_after").isNotNull(), p)
                       for p, c in sorted(POLLUTANT_COLUMNS)))
    found = around.select(*STATION, "index_record_ts", F.array_compact(filled).alias("filled"),
                          *(value(c).alias(c) for c in columns))
    return found.select("*", *score_columns()).select(*FILLED_COLUMNS)


# --- the same rows as SQL (embedded engine, DuckDB dialect) ------------------------------------

_COLUMNS = [c for _, c in POLLUTANT_COLUMNS]


def _known_sql(c: str) -> str:
    """Reading in millionths, and its time, as one value; null where missing."""
    return (f"CASE WHEN {c} <> 'NA' THEN {{'at': epoch_us(index_record_ts), "
            f"'value': CAST(CAST({c} AS DECIMAL(20,6)) * 1000000 AS HUGEINT)}} END AS {c}_known")


def _filled_sql(c: str) -> str:
    line = (f"({c}_before.value * ({c}_after.at - epoch_us(index_record_ts)) "
            f"+ {c}_after.value * (epoch_us(index_record_ts) - {c}_before.at))")
    span = f"(({c}_after.at - {c}_before.at)::HUGEINT * 1000000)"
    only = f"coalesce({c}_before.value, {c}_after.value, 0)"
    return (f"CASE WHEN {c}_known IS NOT NULL THEN {_S.reading_int(c)} "
            f"WHEN {c}_before IS NOT NULL AND {c}_after IS NOT NULL "
            f"THEN CAST(sign({line}) * ((2 * abs({line}) + {span}) // (2 * {span})) AS BIGINT) "
            f"ELSE CAST(sign({only}) * ((2 * abs({only}) + 1000000) // 2000000) AS BIGINT) END AS {c}")


FILLED_READINGS_SQL = f"""WITH {READINGS_LATEST_FILE_CTE},
hours AS (
  SELECT station, latitude, longitude, index_record_ts, {_S.pivot_max_text()}
  FROM readings_latest_file GROUP BY station, latitude, longitude, index_record_ts),
known AS (SELECT *, {", ".join(map(_known_sql, _COLUMNS))} FROM hours),
around AS (
  SELECT *, {", ".join(f"last_value({c}_known IGNORE NULLS) OVER before AS {c}_before" for c in _COLUMNS)},
         {", ".join(f"first_value({c}_known IGNORE NULLS) OVER after AS {c}_after" for c in _COLUMNS)}
  FROM known
  WINDOW before AS (PARTITION BY station, latitude, longitude ORDER BY index_record_ts
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         after AS (PARTITION BY station, latitude, longitude ORDER BY index_record_ts
                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
filled AS (
  SELECT station, latitude, longitude, index_record_ts, {", ".join(map(_filled_sql, _COLUMNS))},
         list_filter([{", ".join(
             f"CASE WHEN {c}_known IS NULL AND ({c}_before IS NOT NULL OR {c}_after IS NOT NULL) THEN '{p}' END"
             for p, c in sorted(POLLUTANT_COLUMNS))}], lambda x: x IS NOT NULL) AS filled
  FROM around)
SELECT station, latitude, longitude, index_record_ts, {_S.PUBLISHED_READINGS_TEXT},
       {_S.prominent()} AS prominent_pollutant, {_S.aqi()} AS aqi, filled
FROM filled
"""
