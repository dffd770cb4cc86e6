"""Interleaving sources to target weights with Pfair scheduling.

Block ``i`` of a source with share ``w`` is released at slot ``i / w``, rounded
down, and due by slot ``(i + 1) / w``, rounded up. Each slot takes the released block
with the earliest deadline. So no deadline is missed, and after any number of
slots every source is less than one block off its share.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefold.llm.numbering import number_within
from pagefold.operators.numbering import with_row_index

SHARES = 1 << 40        # shares are whole multiples of 1 / SHARES
LEFT_OUT = 1 / 2048     # joint share of the sources without a positive weight
BLOCK_ROWS = 32
MAX_SLOTS = 1 << 18     # a schedule is at most this long, then it repeats
MAX_SOURCES = 10_000    # sources scheduled by themselves; all lighter ones take turns as one


def size_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """Target weights ``(source, weight)`` that flatten the sources' sizes."""
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight"))


def earliest_deadlines(shares: list[int], slots: int) -> list[int]:
    """Which source, by its place in ``shares``, each of the first ``slots`` slots belongs to."""
    total = sum(shares)
    due = lambda at, turn: -(-(turn + 1) * total // shares[at])
    ready = [(due(at, 0), at, 0) for at in range(len(shares))]
    heapq.heapify(ready)
    later: list[tuple[int, int, int]] = []
    taken = []
    for slot in range(slots):
        while later and later[0][0] <= slot:
            _, at, turn = heapq.heappop(later)
            heapq.heappush(ready, (due(at, turn), at, turn))
        _, at, turn = heapq.heappop(ready)
        taken.append(at)
        heapq.heappush(later, ((turn + 1) * total // shares[at], at, turn + 1))
    return taken


def _shares(sources: DataFrame, weights: DataFrame) -> DataFrame:
    """``(source, rows, share)`` for every row of ``sources(source, rows)``."""
    given = weights.groupBy(F.col("source").alias("_source")).agg(F.max("weight").cast("double").alias("weight"))
    weight = F.when((F.col("weight") > 0) & (F.col("weight") < float("inf")), F.col("weight"))
    known = sources.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "rows", weight.alias("weight"))
    total, count, weighted = known.agg(F.sum("weight"), F.count(F.lit(1)), F.count("weight")).first()
    left_out = LEFT_OUT / max(count - weighted, 1) if total else 1 / max(count, 1)
    return known.select("source", "rows", F.coalesce(F.col("weight") / F.lit(total), F.lit(left_out)).alias("share"))


def interleave(docs: DataFrame, weights: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``block`` (of the source), ``slot`` and ``place`` to every document.

    Reading by ``place`` follows the target weights for as long as sources
    last; a source that has run out leaves its slots empty and the others keep
    their shares. No document is dropped or repeated. ``weights(source, weight)``
    defaults to :func:`size_weights`; sources it leaves out share ``LEFT_OUT``, and
    a null source is a source of its own. Within a source, documents come in an
    order hashed from ``doc_id``; equal ids keep separate places.

    The schedule covers all blocks, up to ``MAX_SLOTS``, and then repeats; a source
    gets at least one slot in it. Beyond ``MAX_SOURCES`` sources, the lightest ones
    share the turns of one, in the order of their own deadlines.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns if c not in ("block", "slot", "place")]
    shares = _shares(docs.groupBy("source").agg(F.count(F.lit(1)).alias("rows")),
                     size_weights(docs) if weights is None else weights)
    blocks = F.ceil(F.col("rows") / block_rows)
    rows, sources, n_blocks = shares.agg(F.sum("rows"), F.count(F.lit(1)), F.sum(blocks)).first()
    alone = [(r["source"], r["share"]) for r in shares.orderBy(F.desc("share"), "source").limit(MAX_SOURCES).collect()]
    parts = [share for _, share in alone]
    if sources > len(alone):
        parts.append(shares.agg(F.sum("share")).first()[0] - sum(parts))
    slots = min(MAX_SLOTS, max(n_blocks or 0, 16 * len(parts)))
    # No share is too small for a turn, even when all of them are scaled down to sum to 1.
    least = 9 * SHARES // (8 * max(slots, 1))
    turns: list[list[int]] = [[] for _ in parts]
    if parts:
        for slot, at in enumerate(earliest_deadlines([max(least, round(p * SHARES)) for p in parts], slots)):
            turns[at].append(slot)
    plan = spark.createDataFrame([(at, turn, slot) for at, each in enumerate(turns) for turn, slot in enumerate(each)],
                                 "_at int, _turn long, _slot long")
    known = spark.createDataFrame([(source, at, len(turns[at])) for at, (source, _) in enumerate(alone)],
                                  "_source string, _at int, _turns long")

    # Inside a struct, no column of the documents clashes with those added here.
    placed = number_within(docs.select(F.struct(*own).alias("_doc"), "source", "doc_id"), "source", "doc_id", "_row", rows or 0)
    placed = placed.withColumn("block", F.floor(F.col("_row") / block_rows)).join(
        F.broadcast(known), F.col("source").eqNullSafe(F.col("_source")), "left")
    if sources > len(alone):
        placed = _shared_turns(placed, shares, known, blocks, len(turns) - 1, len(turns[-1]))
    else:
        placed = placed.withColumn("_nth", F.col("block"))
    placed = placed.withColumns({"_turn": F.col("_nth") % F.col("_turns"),
                                 "_round": F.floor(F.col("_nth") / F.col("_turns"))})
    slot = F.col("_slot") + F.col("_round") * slots
    return placed.join(F.broadcast(plan), ["_at", "_turn"]).select(
        "_doc.*", "block", slot.alias("slot"), (slot * block_rows + F.col("_row") % block_rows).alias("place"))


def _shared_turns(placed: DataFrame, shares: DataFrame, known: DataFrame, blocks: Column, at: int,
                  turns: int) -> DataFrame:
    """Turns of the sources that are not ``known``: their blocks in the order of their deadlines."""
    light = shares.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("_source")), "left").where("_at IS NULL")
    due = light.select(F.col("source").alias("_light"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_nr"), "share")
    due = with_row_index(due.orderBy((F.col("_nr") + 1) / F.col("share"), "_light"), "_order").drop("share")
    same = F.col("source").eqNullSafe(F.col("_light")) & (F.col("block") == F.col("_nr"))
    return placed.join(due, same, "left").withColumns({
        "_nth": F.coalesce("_order", "block"), "_at": F.coalesce("_at", F.lit(at)),
        "_turns": F.coalesce("_turns", F.lit(turns))})
