"""Bronze documents to the long silver table.

A bronze row is one JSON document holding every reading of one hour.  For each
hour the newest delivery wins and replaces the others whole (a station missing
from the newer file disappears for that hour).  Ranking happens on the narrow
audit columns only: a partial aggregate picks the winner per hour without
moving any document text, and the documents are then semi-joined to the
winners, so the large ``json_data`` column is never shuffled for the choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.operators import sqltext as _S
from aerolake.operators.joins import join_small

# Fields of one record element, read as text exactly as written; coordinates
# are cast to decimal afterwards.  An unquoted number becomes its JSON text.
RECORD_TEXT_FIELDS = (
    "country", "state", "city", "station", "latitude", "longitude",
    "pollutant_id", "pollutant_min", "pollutant_max", "pollutant_avg",
)
RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_TEXT_FIELDS])
DOCUMENT_RECORDS_SCHEMA = T.StructType([T.StructField("records", T.ArrayType(RECORD_SCHEMA))])

COORDINATE_TYPE = "decimal(12,7)"
PLACE_COLUMNS = ("country", "state", "city", "station")
SITE_COLUMNS = PLACE_COLUMNS + ("latitude", "longitude")
AUDIT_COLUMNS = ("_stg_file_name", "_stg_file_load_ts", "_stg_file_md5", "_copy_data_ts")

SILVER_LONG_COLUMNS = (
    ("index_record_ts",) + SITE_COLUMNS
    + ("pollutant_id", "pollutant_max", "pollutant_min", "pollutant_avg") + AUDIT_COLUMNS
)


def winner_order(load_ts: str, file_name: str, md5: str, row_id: str | None = None) -> F.Column:
    """Struct whose maximum is the winning delivery.

    Greatest modified time, then greatest file name, then greatest MD5 with
    NULL lowest (struct comparison puts NULL first), then the smallest id.
    """
    fields = [F.col(load_ts).alias("load_ts"), F.col(file_name).alias("file_name"), F.col(md5).alias("md5")]
    if row_id is not None:
        fields.append((-F.col(row_id)).alias("neg_id"))
    return F.struct(*fields)


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """One row per snapshot hour: the winning document and how many competed."""
    winners = (
        raw.where(F.col("index_record_ts").isNotNull())
        .groupBy("index_record_ts")
        .agg(
            F.max(winner_order("_stg_file_load_ts", "_stg_file_name", "_stg_file_md5", "id")).alias("w"),
            F.count(F.lit(1)).alias("candidates"),
        )
    )
    return winners.select(
        "index_record_ts",
        (-F.col("w.neg_id")).alias("id"),
        F.col("w.file_name").alias("_stg_file_name"),
        F.col("w.load_ts").alias("_stg_file_load_ts"),
        F.col("candidates").cast("bigint").alias("candidates"),
    )


def winning_documents(raw: DataFrame) -> DataFrame:
    """Bronze rows that win their hour, all columns kept."""
    winners = latest_snapshot(raw).select("id", "index_record_ts")
    return join_small(raw, winners, ["id", "index_record_ts"], "left_semi")


#: An unquoted number after a reading's key.
UNQUOTED_READING = r'("pollutant_(?:min|max|avg)"\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def explode_records(docs: DataFrame, keep: list[str], with_position: bool = False) -> DataFrame:
    """One row per element of ``json_data.records``; an empty or missing array gives none.

    Readings given as numbers keep the text they have in the document, such as ``12.50``.
    """
    quoted = F.regexp_replace("json_data", UNQUOTED_READING, '$1"$2"')
    records = F.from_json(quoted, DOCUMENT_RECORDS_SCHEMA).getField("records")
    if with_position:
        exploded = docs.select(*keep, F.posexplode(records).alias("pos", "rec"))
    else:
        exploded = docs.select(*keep, F.explode(records).alias("rec"))
    fields = []
    for name in RECORD_TEXT_FIELDS:
        value = F.col("rec").getField(name)
        if name in ("latitude", "longitude"):
            value = value.try_cast(COORDINATE_TYPE)
        fields.append(value.alias(name))
    extra = ["pos"] if with_position else []
    return exploded.select(*keep, *extra, *fields)


def flatten_records(raw: DataFrame) -> DataFrame:
    """Every bronze document flattened, without choosing winners."""
    flat = explode_records(raw, ["id", "index_record_ts"], with_position=True)
    return flat.select(
        "id", F.col("pos").cast("bigint").alias("pos"), "index_record_ts", *SITE_COLUMNS,
        "pollutant_id", "pollutant_min", "pollutant_max", "pollutant_avg",
    )


def silver_long(raw: DataFrame) -> DataFrame:
    """Winning documents flattened into typed rows with their file's audit columns."""
    flat = explode_records(winning_documents(raw), ["index_record_ts", *AUDIT_COLUMNS])
    return flat.select(*SILVER_LONG_COLUMNS)


# --- the same rows as SQL (embedded engine, DuckDB dialect) ------------------------------------

LATEST_SNAPSHOT_SQL = f"""
SELECT index_record_ts, id, _stg_file_name, _stg_file_load_ts, CAST(candidates AS BIGINT) AS candidates
FROM (
  SELECT index_record_ts, id, _stg_file_name, _stg_file_load_ts,
         {_S.winner_rank('index_record_ts')} AS rn,
         count(*) OVER (PARTITION BY index_record_ts) AS candidates
  FROM raw_snapshots WHERE index_record_ts IS NOT NULL)
WHERE rn = 1
"""

def winning_documents_cte(source: str) -> str:
    """CTE ``winning_documents``: the winning row per hour of a bronze relation."""
    return f"""winning_documents AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, {_S.winner_rank('index_record_ts')} AS rn
    FROM {source} WHERE index_record_ts IS NOT NULL)
  WHERE rn = 1)"""


WINNING_DOCUMENTS_CTE = winning_documents_cte("raw_snapshots")

SILVER_LONG_CTE = f"""silver_long AS (
  SELECT index_record_ts, {_S.record_columns('rec')},
         _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts
  FROM (SELECT *, unnest(json_extract(json_data, '$.records[*]')) AS rec FROM winning_documents))"""

SILVER_LONG_SQL = f"WITH {WINNING_DOCUMENTS_CTE},\n{SILVER_LONG_CTE}\nSELECT * FROM silver_long"

FLATTEN_RECORDS_SQL = f"""
SELECT id, CAST(pos AS BIGINT) AS pos, index_record_ts, country, state, city, station, latitude, longitude,
       pollutant_id, pollutant_min, pollutant_max, pollutant_avg
FROM (
  SELECT id, index_record_ts, pos, {_S.record_columns('rec')}
  FROM (
    SELECT id, index_record_ts,
           unnest(json_extract(json_data, '$.records[*]')) AS rec,
           unnest(range(CAST(json_array_length(json_data, '$.records') AS BIGINT))) AS pos
    FROM raw_snapshots))
"""
