"""Lines repeated across documents, dropped batch by batch.

Which lines are known is kept as levelled sorted runs: tables of line hashes,
bucketed and sorted by hash. A new batch reduces its lines to one row per hash
and merge-joins that with every run, so the runs are read in place and never
shuffled. Its own hashes become a new run of the lowest level; a level that is
full is compacted into one run of the next, so there are few runs to merge.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefold.llm.text import ascii_lower, let
from pagefold.session import new_work_dir

MIN_CHARS = 10
_BLANK = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without outer blanks, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(_BLANK)))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the positions in ``dropped`` (sorted, from 0)."""
    starts = F.concat(F.array(F.lit(-1)), dropped)
    ends = F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 2, b - a - 1)))


class LineRuns:
    """The lines seen so far, as tables that Spark reads bucket by bucket.

    Batches must come in order of document id: a line stays in the first batch
    that holds it. ``fanout`` runs of one level are compacted into one. Lines
    are told apart by 64-bit hashes.
    """

    def __init__(self, spark: SparkSession, fanout: int = 3, min_chars: int = MIN_CHARS):
        self.spark, self.fanout, self.min_chars = spark, fanout, min_chars
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, keys: DataFrame) -> tuple[str, str]:
        name = f"pagefold_lines_{uuid.uuid4().hex}"
        path = new_work_dir(self.spark, "lines")
        (keys.write.bucketBy(self.buckets, "line").sortBy("line")
         .option("path", path).saveAsTable(name))
        return name, path

    def _push(self, name: str, level: int = 0) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            rows = self.spark.table(full[0])
            for other in full[1:]:
                rows = rows.unionByName(self.spark.table(other))
            merged = rows.where(~F.col("seen")).groupBy("line").agg(
                F.min("owner").alias("owner"), F.bool_or("shared").alias("shared"),
                F.lit(False).alias("seen"))
            self._push(self._write(merged)[0], level + 1)

    def add(self, docs: DataFrame) -> DataFrame:
        """Drop the batch's repeated lines and remember the rest.

        Lines whose key has at least ``min_chars`` characters stay only in the
        smallest ``doc_id`` that holds the key, counting earlier batches. All
        columns of ``docs`` come back with the shortened ``text``, plus
        ``n_lines`` (before) and ``n_dropped``. A null or empty text is one
        empty line; a document without an id keeps every line and owns none;
        rows that repeat an id count as one document.
        """
        lines = (docs.where(F.col("doc_id").isNotNull())
                 .select("doc_id", F.xxhash64("text").alias("version"),
                         F.posexplode(F.split("text", "\n")).alias("at", "raw"))
                 .withColumn("key", line_key(F.col("raw")))
                 .where(F.length("key") >= self.min_chars)
                 .select("doc_id", "version", "at", F.xxhash64("key").alias("line")))
        keys = lines.groupBy("line").agg(
            F.min("doc_id").alias("owner"), (F.min("doc_id") < F.max("doc_id")).alias("shared"))
        seen = F.lit(False)
        for i, run in enumerate(name for level in self.levels for name in level):
            known = self.spark.table(run).where(~F.col("seen")).select(
                "line", F.lit(True).alias(f"in_{i}"))
            keys = keys.join(known.hint("merge"), "line", "left")
            seen = seen | F.coalesce(F.col(f"in_{i}"), F.lit(False))
        found = keys.select("line", "owner", "shared", seen.alias("seen"))
        name, path = self._write(found)
        self._push(name)

        # Read as plain files: a bucketed side would keep Spark from splitting
        # the rows of a line that very many documents hold.
        repeated = self.spark.read.schema(found.schema).parquet(path).where("seen or shared").select(
            "line", F.when(~F.col("seen"), F.col("owner")).alias("keeper"))
        dropped = (lines.join(repeated, "line")
                   .where(F.col("keeper").isNull() | (F.col("doc_id") != F.col("keeper")))
                   .groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
                   .agg(F.sort_array(F.collect_set("at")).alias("_dropped")))
        same = (docs["doc_id"] == dropped["_doc"]) & (F.xxhash64(docs["text"]) == dropped["_version"])
        split = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
        kept = F.when(F.col("_dropped").isNull(), F.coalesce(F.col("text"), F.lit(""))).otherwise(
            let(split, lambda all_lines: F.array_join(_without(all_lines, F.col("_dropped")), "\n")))
        own = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
        return docs.join(dropped, same, "left").select(
            *[docs[c] for c in own], kept.alias("text"), F.size(split).cast("long").alias("n_lines"),
            F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))

    def close(self) -> None:
        """Take the runs out of the catalog; their files stay in the shared folder."""
        for name in (name for level in self.levels for name in level):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def dedup_lines(docs: DataFrame, batches: int = 4, fanout: int = 3) -> DataFrame:
    """Drop repeated lines of a whole table, taken in ``batches`` of rising document id.

    See :meth:`LineRuns.add` for the result. An empty table gives an empty one.
    """
    steps = [i / batches for i in range(1, batches)]
    cuts = docs.select(F.percentile_approx("doc_id", steps)).first()[0] or []
    cuts = sorted(set(cuts))
    runs = LineRuns(docs.sparkSession, fanout)
    out = None
    for low, high in zip([None, *cuts], [*cuts, None]):
        batch = docs
        if low is not None:
            batch = batch.where(F.col("doc_id") >= low)
        if high is not None:
            first = F.col("doc_id") < high
            batch = batch.where(first if low is not None else first | F.col("doc_id").isNull())
        kept = runs.add(batch)
        out = kept if out is None else out.unionByName(kept)
    runs.close()
    return out
