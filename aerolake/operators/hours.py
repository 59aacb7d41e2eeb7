"""Network hours: the distinct hours of a feed, numbered in time order.

Hours next to each other in this numbering are consecutive for the network, even
where the whole network was silent in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered_hours(hours: DataFrame) -> DataFrame:
    """``(hour_ts, hour_idx)`` of each distinct ``index_record_ts``, counted from 0; null hours are left out.

    Hours are numbered within their day and days add up what came before, so the
    only window over everything holds one row per day.
    """
    days = (hours.where("index_record_ts IS NOT NULL").groupBy(F.to_date("index_record_ts").alias("day"))
            .agg(F.sort_array(F.collect_set("index_record_ts")).alias("hours")))
    earlier = F.sum(F.size("hours")).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    return (days.withColumn("earlier", F.coalesce(earlier, F.lit(0)))
            .select("earlier", F.posexplode("hours").alias("place", "hour_ts"))
            .select("hour_ts", (F.col("earlier") + F.col("place")).cast("bigint").alias("hour_idx")))
