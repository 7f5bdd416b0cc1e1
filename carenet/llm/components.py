"""Connected components of a graph given as links, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carenet.llm.storage import stage


def _rewired(links: DataFrame, small: bool) -> DataFrame:
    """One star step: each node's neighbours are linked to its smallest neighbour instead.

    The small step moves the neighbours below a node, the large step those
    above it.  The smallest neighbour comes from a combined aggregate, so a
    node with very many links is no heavier than its share of the join.
    """
    pairs = links if small else links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = pairs.join(least, "a").where(F.col("b") != F.col("m"))
    if not small:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
        least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node in ``links`` (a, b).

    Alternates large and small star steps until the links no longer change;
    they then join each node directly to its root.  Rounds grow with the
    logarithm of the longest path.  Every round is written to the shared
    folder, and only its row count and checksum reach the driver.
    """
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                "links")
    seen = mark(now)
    while seen[0]:
        now = stage(_rewired(_rewired(now, small=False), small=True), "links")
        if (after := mark(now)) == seen:
            break
        seen = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
