"""Air-quality snapshot lakehouse on Spark.

Hourly JSON snapshots of monitoring-station readings are landed as files,
loaded into a bronze table with lineage, reduced to the newest delivery per
hour, flattened, pivoted and cleaned (silver), scored for an Air Quality Index
and its prominent pollutant, and published as a wide table, a star schema and
city-by-hour aggregates (gold).  Everything is expressed with DataFrames,
Spark SQL and Structured Streaming, so Catalyst plans the work and it scales
with the cluster.

Subpackages
-----------
functions  column expressions: timestamp parsing, reading cleanup, scoring,
           surrogate keys, calendar parts, SQL-callable scoring functions
sources    table catalog, landed-file listing, JSON splitting, bronze load
operators  DataFrame -> DataFrame steps: snapshot choice, flattening, pivot,
           wide table, star schema, city aggregates, reports and audits
plans      multi-step jobs that write layered tables: rebuild, backfill, merge
streaming  incremental ingest and refresh with Structured Streaming
jobs       one function per named job, taking (spark, root) and returning a
           DataFrame
"""

__version__ = "0.1.0"
