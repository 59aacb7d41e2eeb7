"""AQI scoring rules as native column expressions.

The original rules were row-at-a-time Python functions; here they are plain
Catalyst expressions, so they run inside whole-stage codegen over whole tables.

* prominent pollutant: the label of the largest of the seven readings (NULL
  counted as 0), taken in the order PM25, PM10, SO2, NO2, NH3, CO, O3; the first
  maximum wins, so all zeros give PM25.
* criteria: 1 if PM2.5 or PM10 is above 0, plus the number of gases (SO2, NO2,
  NH3, CO, O3) that are not 0, capped at 2.  Negative gas readings count,
  negative particulates do not.
* AQI: the greatest reading when criteria is 3, else 0 ("not enough data").
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading columns in the order the scoring rules take them.
SCORING_ORDER = ("pm25_avg", "pm10_avg", "so2_avg", "no2_avg", "nh3_avg", "co_avg", "o3_avg")

# Label returned for each reading, in the same order.
PROMINENT_LABELS = ("PM25", "PM10", "SO2", "NO2", "NH3", "CO", "O3")

# Minimum criteria for a station-hour to be scored.
REQUIRED_CRITERIA = 3


def _cols(readings) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in readings]
    if len(cols) != len(SCORING_ORDER):
        raise ValueError(f"expected {len(SCORING_ORDER)} readings, got {len(cols)}")
    return cols


def prominent_pollutant(*readings) -> Column:
    """Label of the largest reading; readings in SCORING_ORDER, NULL counted as 0."""
    values = [F.coalesce(c, F.lit(0)) for c in _cols(readings)]
    top = F.greatest(*values)
    expr = F.when(values[0] == top, F.lit(PROMINENT_LABELS[0]))
    for value, label in zip(values[1:], PROMINENT_LABELS[1:]):
        expr = expr.when(value == top, F.lit(label))
    return expr


def particulate_ok(pm25: Column, pm10: Column) -> Column:
    """1 when either particulate reading is above 0, else 0 (NULL never counts)."""
    return F.when((pm25 > 0) | (pm10 > 0), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def gas_count(*gases: Column) -> Column:
    """How many gas readings are present and not 0 (negative values count)."""
    total = F.lit(0)
    for gas in gases:
        total = total + F.when(gas != 0, F.lit(1)).otherwise(F.lit(0))
    return total.cast("bigint")


def sub_index_criteria(*readings) -> Column:
    """0 to 3: particulate condition plus the gas count capped at 2."""
    pm25, pm10, so2, no2, nh3, co, o3 = _cols(readings)
    return (particulate_ok(pm25, pm10) + F.least(gas_count(so2, no2, nh3, co, o3), F.lit(2))).cast("bigint")


def aqi_score(*readings) -> Column:
    """Greatest reading when all three data conditions hold, else 0."""
    cols = _cols(readings)
    return (
        F.when(sub_index_criteria(*cols) >= REQUIRED_CRITERIA, F.greatest(*cols))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def score_columns() -> list[Column]:
    """``prominent_pollutant`` and ``aqi`` over the standard reading columns."""
    cols = [F.col(c) for c in SCORING_ORDER]
    return [prominent_pollutant(*cols).alias("prominent_pollutant"), aqi_score(*cols).alias("aqi")]
