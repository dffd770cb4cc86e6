"""Dense row numbers without gathering rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagefold.operators.joins import bounded_broadcast
from pagefold.session import shared_dir

MAX_PARTITIONS = 10_000_000


def with_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Add a 0-based index, unique and dense over the whole DataFrame.

    Rows are counted per partition (one small row per partition), the counts
    become offsets, and each row adds its position inside its partition; no
    row moves between tasks. The input is checkpointed first so the scan that
    counts and the scan that numbers see identical partitions.
    """
    shared_dir(df.sparkSession)
    stable = df.checkpoint(eager=True)
    tagged = stable.select("*", F.spark_partition_id().alias("_part"),
                           F.monotonically_increasing_id().alias("_mid"))
    parts = tagged.groupBy("_part").agg(F.min("_mid").alias("_first"),
                                        F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(F.lit(0)).orderBy("_part")
    parts = parts.select("_part", "_first", F.coalesce(
        F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    placed = tagged.join(bounded_broadcast(parts, MAX_PARTITIONS), "_part")
    return placed.select(*df.columns, (F.col("_offset") + F.col("_mid") - F.col("_first"))
                         .alias(name))
