"""Pipeline health as named counts.

Each check is a global count (partial aggregation, one small final merge),
over bronze and the tables built from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.snapshots import latest_snapshot, winning_documents
from aerolake.functions.arrays import array_length
from aerolake.operators import audits
from aerolake.operators.star import STAR_WITH

CHECKS = (
    "bronze_rows", "bronze_null_ts", "winning_documents", "silver_long_rows", "silver_pivoted_rows",
    "date_dim_rows", "location_dim_rows", "fact_rows", "duplicate_location_ids", "duplicate_aqi_ids",
    "orphan_facts", "total_mismatch",
)


def _count(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(
        F.lit(name).alias("check"), "value")


def quality_report(bronze: DataFrame, silver_long: DataFrame, silver_pivoted: DataFrame, dates: DataFrame,
                   locations: DataFrame, fact: DataFrame) -> DataFrame:
    """Twelve named counts describing the pipeline's state."""
    dup_locations = locations.groupBy("location_id").count().where(F.col("count") > 1)
    dup_facts = fact.groupBy("aqi_id").count().where(F.col("count") > 1)
    date_ids = dates.select("date_id").distinct().withColumn("has_date", F.lit(True))
    location_ids = locations.select("location_id").distinct().withColumn("has_location", F.lit(True))
    orphan = (fact.join(date_ids, "date_id", "left").join(location_ids, "location_id", "left")
              .where(F.col("has_date").isNull() | F.col("has_location").isNull()))
    winners = winning_documents(bronze).select(
        "record_count", array_length(audits.station_records()).alias("n_records"))
    mismatch = winners.where(~F.col("record_count").eqNullSafe(F.col("n_records")))
    parts = [
        _count("bronze_rows", bronze),
        _count("bronze_null_ts", bronze.where(F.col("index_record_ts").isNull())),
        _count("winning_documents", latest_snapshot(bronze)),
        _count("silver_long_rows", silver_long),
        _count("silver_pivoted_rows", silver_pivoted),
        _count("date_dim_rows", dates),
        _count("location_dim_rows", locations),
        _count("fact_rows", fact),
        _count("duplicate_location_ids", dup_locations),
        _count("duplicate_aqi_ids", dup_facts),
        _count("orphan_facts", orphan),
        _count("total_mismatch", mismatch),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- the same rows as SQL (embedded engine, DuckDB dialect) ------------------------------------

_CHECK_SQL = {
    "bronze_rows": "SELECT count(*) FROM raw_snapshots",
    "bronze_null_ts": "SELECT count(*) FROM raw_snapshots WHERE index_record_ts IS NULL",
    "winning_documents": "SELECT count(*) FROM winning_documents",
    "silver_long_rows": "SELECT count(*) FROM silver_long",
    "silver_pivoted_rows": "SELECT count(*) FROM silver_pivoted",
    "date_dim_rows": "SELECT count(*) FROM date_dim",
    "location_dim_rows": "SELECT count(*) FROM location_dim",
    "fact_rows": "SELECT count(*) FROM air_quality_fact",
    "duplicate_location_ids": "SELECT count(*) FROM (SELECT location_id FROM location_dim GROUP BY 1 HAVING count(*) > 1)",
    "duplicate_aqi_ids": "SELECT count(*) FROM (SELECT aqi_id FROM air_quality_fact GROUP BY 1 HAVING count(*) > 1)",
    "orphan_facts": ("SELECT count(*) FROM air_quality_fact WHERE date_id NOT IN (SELECT date_id FROM date_dim) "
                     "OR location_id NOT IN (SELECT location_id FROM location_dim)"),
    "total_mismatch": ("SELECT count(*) FROM winning_documents "
                       "WHERE record_count IS DISTINCT FROM json_array_length(json_data, '$.records')"),
}

QUALITY_REPORT_SQL = STAR_WITH + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"check\", CAST(({_CHECK_SQL[name]}) AS BIGINT) AS value" for name in CHECKS)
