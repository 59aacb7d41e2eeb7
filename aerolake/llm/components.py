"""Connected components of a large undirected graph, without collecting it anywhere.

Each round replaces the links by shorter ones (the alternating "large star" and
"small star" steps): every node's larger neighbours are linked to its least
neighbour, then every node's smaller neighbours are.  Components never change,
and after a logarithmic number of rounds each one is a star around its least
node.  A node's neighbours are only ever reduced to their minimum, which
combines before the shuffle, so a hub with millions of links is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` of comparable ids -> ``(node, component)``.

    ``component`` is the least node reachable.  Only nodes other than their
    component's least one are returned.  Self-links, repeated links and links
    with a null end add nothing; no links give no rows.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(ordered.distinct(), "links")
    state = _state(links)
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        previous, state = state, _state(links)
        if state == previous:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least of the node and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    # A node that is never the larger end is itself the least one around it.
    return (links.join(least.withColumnRenamed("a", "b"), "b", "left")
            .select("a", F.coalesce("least", "b").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).union(moved).distinct()


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the links; equal when a round changed nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
