"""Consecutive ids (1..n, no gaps) in a global order, without one task.

A global ``row_number()`` would move every row to a single partition.  Here
the rows are range-partitioned and sorted once on the order keys, each
partition is counted, the per-partition counts (one row per partition, a bound
set by the partition count, not by the data) get running offsets, and every
row's id is its offset plus its position inside its partition.

The sorted rows are written once with their positions through ``checkpoint()``
(the shared checkpoint folder) before counting, so the counts and the ids see
the very same positions even if an executor is lost and a stage reruns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carenet.session import checkpoint_root


def assign_ids(df: DataFrame, order: list[Column], id_col: str = "id",
               start: "int | Column" = 1, partitions: int | None = None) -> DataFrame:
    """Number rows of ``df`` from ``start`` in the total order ``order``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(max(n, 1), *order)
                .sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    # Such an id is the partition's number, then 33 bits for the row's position in it, from 0.
    position = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    ranged = ranged.withColumns({"_pid": F.shiftright("_at", 33), "_at": position}).checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # Running offsets over at most ``n`` rows: one per partition.
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .withColumn(id_col, (F.col("_offset") + F.col("_at") + start_col).cast("long"))
                  .drop("_pid", "_at", "_offset"))
