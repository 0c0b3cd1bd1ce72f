"""Consecutive numbering over a sort order, without a single-task window.

Numbering rows 1, 2, ... over all files by path and position needs each row's
offset: how many rows sort before it. An ordered window with no partitioning
would pass every row through one task. Instead the rows are range-partitioned
on the sort key, so each partition holds a contiguous key range. A window
within each partition gives the running count before a row, and the
per-partition totals (one row per partition, so their number is bounded by
the shuffle setting) give each partition its start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicprep.sources.tables import materialise


def prefix_offsets(rows: DataFrame, keys: Sequence[str], weight: str | None = None) -> DataFrame:
    """``rows`` plus ``offset``: the summed ``weight`` (1 per row when ``None``) of all rows sorting before.

    The order is ascending ``keys``, which should be unique per row. The
    range-partitioned rows are stored once with their partition number, so
    the running sums and the partition totals read the same split, also when
    a lost executor makes Spark recompute part of the job.
    """
    keys = list(keys)
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    parts = materialise(
        rows.repartitionByRange(*keys).withColumn("_w", w).withColumn("_part", F.spark_partition_id())
    )
    totals = parts.groupBy("_part").agg(F.sum("_w").alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    out = parts.withColumn("_local", F.coalesce(F.sum("_w").over(within), F.lit(0)))
    # one row per partition: bounded by the number of shuffle partitions, safe to broadcast
    out = out.join(F.broadcast(starts), "_part")
    return out.withColumn("offset", (F.col("_start") + F.col("_local")).cast("bigint")).drop(
        "_w", "_part", "_local", "_start"
    )
