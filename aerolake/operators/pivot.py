"""Long reading rows to one row per hour and place.

The pivot takes the greatest *text* per pollutant (code-point order, so '9'
beats '100' and 'NA' beats any number), exactly as the original query did with
``MAX(CASE ...)`` over text; casting first would change results.  Cleaning
comes after grouping: missing readings become 0, numbers are rounded half away
from zero, and '_' in state becomes a space, so two spellings of one state stay
two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.readings import POLLUTANT_COLUMNS, reading_to_int
from aerolake.operators import sqltext as _S
from aerolake.operators.snapshots import SILVER_LONG_CTE, SITE_COLUMNS, WINNING_DOCUMENTS_CTE

PIVOT_KEYS = ("index_record_ts",) + SITE_COLUMNS
READING_COLUMNS = tuple(col for _, col in POLLUTANT_COLUMNS)


def greatest_texts() -> list[F.Column]:
    """Aggregates: the greatest ``pollutant_avg`` text of each known pollutant id, matched exactly."""
    pid = F.col("pollutant_id")
    return [F.max(F.when(pid == F.lit(p), F.col("pollutant_avg"))).alias(c) for p, c in POLLUTANT_COLUMNS]


def pivot_pollutants(lines: DataFrame) -> DataFrame:
    """Greatest ``pollutant_avg`` text per exact pollutant id; other ids still make a row."""
    return lines.groupBy(*PIVOT_KEYS).agg(*greatest_texts())


def normalize_state(state) -> F.Column:
    """Every '_' in a state name becomes a space."""
    return F.replace(state, F.lit("_"), F.lit(" "))


def clean_pivot(pivoted_text: DataFrame) -> DataFrame:
    """Whole-number readings and normalised state, in the silver column order."""
    return pivoted_text.select(
        "index_record_ts", "country", normalize_state(F.col("state")).alias("state"), "city", "station",
        "latitude", "longitude",
        *[reading_to_int(F.col(c)).alias(c) for c in READING_COLUMNS],
    )


def silver_pivoted(long_rows: DataFrame) -> DataFrame:
    """Pivot and clean long silver rows."""
    return clean_pivot(pivot_pollutants(long_rows))


# --- the same rows as SQL (embedded engine, DuckDB dialect) ------------------------------------

SILVER_PIVOTED_CTE = f"""silver_pivoted AS (
  SELECT index_record_ts, country, replace(state, '_', ' ') AS state, city, station, latitude, longitude,
         {_S.cleaned_readings()}
  FROM (
    SELECT index_record_ts, country, state, city, station, latitude, longitude, {_S.pivot_max_text()}
    FROM silver_long GROUP BY ALL))"""

SILVER_PIVOTED_WITH = f"WITH {WINNING_DOCUMENTS_CTE},\n{SILVER_LONG_CTE},\n{SILVER_PIVOTED_CTE}\n"

SILVER_PIVOTED_SQL = SILVER_PIVOTED_WITH + "SELECT * FROM silver_pivoted"

PIVOT_POLLUTANTS_SQL = f"""
SELECT index_record_ts, country, state, city, station, latitude, longitude, {_S.pivot_max_text()}
FROM station_readings GROUP BY ALL
"""
