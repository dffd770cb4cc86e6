"""Shards of near-equal size by longest-processing-time scheduling.

Groups that must stay together go, largest first, to the shard with the least
so far, found through a heap.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefold.llm.numbering import number_within

# A group above 1 / (shards * PARTS) of all bytes is placed by itself; there
# can be at most shards * PARTS of those. The others are bundled by hash.
PARTS = 500


def least_loaded(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each ``(item, size)``: largest item first, each to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def shard_documents(docs: DataFrame, size: Column, group: Column, shards: int = 16,
                    order: str = "doc_id") -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Rows with equal ``group`` stay in one shard (nulls form one group) and
    shards come out near equal in the sum of ``size``, which must not be null.
    What reaches the driver is bounded: at most ``2 * shards * PARTS`` rows,
    one per large group or bundle of small ones. Repeated rows are kept and get
    their own slots; an empty table gives an empty result.
    """
    own = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    rows = docs.select(*own, size.cast("long").alias("size"), F.xxhash64(group).alias("_group"))
    groups = rows.groupBy("_group").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    total, count = groups.agg(F.sum("bytes"), F.sum("n")).first()
    bundle = F.pmod(F.col("_group"), F.lit(shards * PARTS))
    large = F.col("bytes") * (shards * PARTS) > (total or 0)
    items = groups.groupBy(large.alias("large"), F.when(large, F.col("_group")).otherwise(bundle)
                           .alias("item")).agg(F.sum("bytes").alias("bytes")).collect()
    placed = least_loaded([((r["large"], r["item"]), r["bytes"]) for r in items], shards)
    spark = docs.sparkSession
    table = lambda kind, name: F.broadcast(spark.createDataFrame(
        [(item, shard) for (is_large, item), shard in placed.items() if is_large == kind],
        f"{name} long, _{name}_shard int"))
    out = (rows.withColumn("_bundle", bundle)
           .join(table(True, "_group"), "_group", "left")
           .join(table(False, "_bundle"), "_bundle", "left")
           .withColumn("shard", F.coalesce("__group_shard", "__bundle_shard"))
           .drop("_group", "_bundle", "__group_shard", "__bundle_shard"))
    return number_within(out, "shard", order, "slot", count or 0)
