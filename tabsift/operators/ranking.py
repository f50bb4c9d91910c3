"""Global positions and running totals without a single-partition window.

A window without ``partitionBy`` moves every row to one task. Both helpers
here instead range-partition the rows by the ordering, number or sum them
inside each partition, and add the totals of all earlier partitions, taken
from a table with one row per partition. The partitioned rows are
checkpointed (to the session's checkpoint folder) first, so that the counts
and the rows they are added to come from the same partitioning even when a
task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsift.session import checkpoint_root


def _partitioned(df: DataFrame, order_cols: list[str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    return tagged.checkpoint(eager=True)


def _offsets(parts: DataFrame, value: str) -> DataFrame:
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("_off", F.coalesce(F.sum(value).over(earlier), F.lit(0)))


def global_index(df: DataFrame, order_cols: list[str], out: str = "row_idx",
                 partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order_cols`` order.

    The order must be total (no ties), as with a key.
    """
    tagged = _partitioned(df, order_cols, partitions)
    parts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = F.broadcast(_offsets(parts, "_n"))
    joined = tagged.join(offsets, "_pid")
    return joined.withColumn(out, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("long")).drop(
        "_pid", "_mid", "_n", "_first", "_off")


def running_total(df: DataFrame, order_col: str, value: str, out: str = "running",
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this one."""
    tagged = _partitioned(df, [order_col], partitions)
    parts = tagged.groupBy("_pid").agg(F.sum(value).alias("_s"))
    offsets = F.broadcast(_offsets(parts, "_s"))
    inside = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_local", F.sum(value).over(inside))
    joined = local.join(offsets, "_pid")
    return joined.withColumn(out, F.col("_off") + F.col("_local")).drop("_pid", "_mid", "_s", "_local", "_off")
