"""Near-duplicate documents by Order MinHash.

A sketch takes the few word k-mers of a text with the smallest hashes, each
k-mer labelled with its occurrence number, and keeps them in text order. Two
texts share a sketch more often the closer they are in edit distance. Equal
bands of sketches make candidates; the alignment of the texts, word by word
and banded by the similarity asked for, decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefold.llm.components import smallest_reachable
from pagefold.llm.text import split_words
from pagefold.operators.joins import bounded_broadcast
from pagefold.operators.numbering import with_row_index
from pagefold.session import stored

KMER = 4            # words
KEPT = 2            # k-mers in a sketch
SIMILARITY = 0.8    # 1 - edit distance / words of the longer text
# When a fifth of the words differ, scattered at random, texts share a quarter of
# their k-mers and one sketch in 15. A band is thus a single sketch, and 80 of
# them miss fewer than one such pair in 200.
PER_BAND = 1        # sketches in a band
BANDS = 80
MARKS = 16          # 64-bit words that mark which bins hold an odd number of words
FINE_MARKS = 64     # the same for the few texts that are compared within a group
BLOCK = 256         # texts of a group that meet as many others in one task
MARKED_BLOCK = 4_096    # the same where only their marks meet
MAX_KEYS = 4_000_000    # short rows that are sent to every task rather than shuffled with the texts
# A distinct text is one number: its words, up to LONGEST, above its place in a list.
# So the smaller of two texts is the shorter one.
PLACE_BITS = 40
LONGEST = (1 << 22) - 1
_SEED = 0x9E3779B97F4A7C15
_HASHES = 1 << 20   # computed at once
_COMPARED = 1 << 16     # pairs of marks compared at once


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _occurrences(kmers: np.ndarray) -> np.ndarray:
    """How often each k-mer occurred before in the text."""
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    first = np.r_[True, ranked[1:] != ranked[:-1]]
    starts = np.flatnonzero(first)
    out = np.empty(len(kmers), np.uint64)
    out[order] = np.arange(len(kmers)) - np.repeat(starts, np.diff(np.r_[starts, len(kmers)]))
    return out


def _labelled(kmers: np.ndarray) -> np.ndarray:
    """Hashes of the k-mers that tell repeated ones apart by their occurrence."""
    with np.errstate(over="ignore"):
        return _mix(kmers + np.uint64(_SEED) * _occurrences(kmers))


def order_min_hash(words: np.ndarray, bands: int = BANDS, per_band: int = PER_BAND,
                   kept: int = KEPT, k: int = KMER) -> np.ndarray:
    """Band values of a text given the hashes of its words (none for no words)."""
    if not len(words):
        return np.empty(0, np.int64)
    words = words.astype(np.uint64)
    k = min(k, len(words))
    n = len(words) - k + 1
    kmers = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(k):
            kmers = _mix(kmers * np.uint64(_SEED) + words[i:i + n])
        labelled = _labelled(kmers)
        total, size = bands * per_band, min(kept, n)
        salts = _mix(np.arange(1, total + 1, dtype=np.uint64) * np.uint64(_SEED)) | np.uint64(1)
        at = np.empty((total, size), np.int64)
        step = max(1, _HASHES // n)
        for low in range(0, total, step):
            hashed = labelled * salts[low:low + step, None]
            hashed ^= hashed >> np.uint64(32)
            rows = np.arange(len(hashed))
            for i in range(size):
                at[low:low + step, i] = best = hashed.argmin(axis=1)
                hashed[rows, best] = np.iinfo(np.uint64).max
        at.sort(axis=1)
        sketches = np.zeros(total, np.uint64)
        for column in kmers[at].T:
            sketches = _mix(sketches * np.uint64(_SEED) + column)
        value = np.arange(bands, dtype=np.uint64)
        for column in sketches.reshape(bands, per_band).T:
            value = _mix(value * np.uint64(_SEED) + column)
    return value.astype(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("words")
        flat, ends = words.values.to_numpy(zero_copy_only=False), words.offsets.to_numpy()
        found = [order_min_hash(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text_key"),
            pa.array(np.diff(ends), pa.int32()), pa.array(found, pa.list_(pa.int64()))],
            names=["doc_id", "text_key", "n_words", "bands"])


def _symbols(words: Column) -> Column:
    """One character per word, so that edit distance counts words.

    Two different words share a character about once in a million.
    """
    def write(batch: pd.Series) -> pd.Series:
        return batch.map(lambda w: (w % (1 << 20) + 0x10000).astype("<u4").tobytes().decode("utf-32-le"))
    return F.pandas_udf(write, "string")(words)


def _odd_bins(words: np.ndarray, longs: int) -> np.ndarray:
    """Words dealt over bins, one bit per bin: whether it holds an odd number of them."""
    bins = (_labelled(words.astype(np.uint64)) >> np.uint64(33)).astype(np.int64) % (64 * longs)
    odd = np.bincount(bins, minlength=64 * longs) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _marks(words: Column) -> Column:
    return F.pandas_udf(lambda batch: batch.map(lambda w: _odd_bins(w, MARKS)), "array<long>")(words)


def _fine_marks(symbols: Column) -> Column:
    def mark(text: str) -> np.ndarray:
        return _odd_bins(np.frombuffer(text.encode("utf-32-le"), np.uint32), FINE_MARKS)
    return F.pandas_udf(lambda batch: batch.map(mark), "array<long>")(symbols)


def _marks_apart(a: str, b: str) -> Column:
    """Bins that differ between two texts; an edit changes two at most."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(MARKS)), F.lit(0))


def _fine_marks_apart(a: str, b: str) -> Column:
    differ = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differ, F.lit(0), lambda total, n: total + n)


def _word_hashes(text: Column) -> Column:
    return F.transform(split_words(F.lower(text)), lambda w: F.xxhash64(w))


def _most_edits(longer: Column, similarity: float) -> Column:
    return F.floor(longer * F.lit(round(1 - similarity, 6)) + 1e-9).cast("int")


def _lacking(x: Column, y: Column) -> Column:
    """Words of ``x`` that ``y`` has nowhere; each takes an edit."""
    return F.length(F.call_function("translate", x, y, F.lit("")))


def _n_words(text: Column) -> Column:
    return F.shiftright(text, PLACE_BITS)


def _place(text: Column) -> Column:
    return text.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _aligned(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``pairs(a, b)`` with ``same``: whether the two texts align closely enough.

    Pairs whose marks differ too much are settled before any text is shuffled.
    """
    side = lambda column, name, at: texts.select(F.col("id").alias(name), F.col(column).alias(f"{column}_{at}"))
    longer = F.greatest(_n_words(F.col("a")), _n_words(F.col("b")))
    # The words of the longest texts are not counted to the end.
    far = (_marks_apart("marks_a", "marks_b") > 2 * _most_edits(longer, similarity)) & (longer < LONGEST)
    marked = (pairs.join(side("marks", "a", "a"), "a").join(side("marks", "b", "b"), "b")
              .select("a", "b", far.alias("far")).transform(stored))
    x, y = F.col("symbols_a"), F.col("symbols_b")
    limit = _most_edits(F.greatest(F.length(x), F.length(y)), similarity)
    # Most near copies differ in few words and a narrow band settles them. Words that
    # the other text lacks altogether each take an edit, which settles most other pairs.
    within = lambda share: F.call_function("levenshtein", x, y, F.floor(limit * share).cast("int")) >= 0
    close = ((F.abs(F.length(x) - F.length(y)) <= limit)
             & (within(0.03) | ((_lacking(x, y) <= limit)
                                & (within(0.3) | within(1.0)))))
    compared = (marked.where("NOT far").drop("far").join(side("symbols", "a", "a"), "a")
                .join(side("symbols", "b", "b"), "b").select("a", "b", close.alias("same")))
    return compared.union(marked.where("far").select("a", "b", F.lit(False).alias("same")))


def _in_parts(led: DataFrame, joined: DataFrame) -> DataFrame:
    """``led(id, lead)`` with each text's ``part``, and whether it is ``odd``: not in its lead's part.

    A part is what the links of ``joined(id, component)`` hold together. Groups without an
    odd text, or with a single text, have nothing left to compare and are dropped.
    """
    part = lambda of: joined.select(F.col("id").alias(of), F.col("component").alias(f"part_{of}"))
    own, leads = F.coalesce("part_id", "id"), F.coalesce("part_lead", "lead")
    parted = led.join(part("id"), "id", "left").join(part("lead"), "lead", "left").select(
        "id", "lead", own.alias("part"), (own != leads).alias("odd")).transform(stored)
    open_groups = parted.groupBy("lead").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("odd").alias("odds")).where("odds > 0 AND n > 1")
    return parted.join(open_groups.drop("odds"), "lead")


def _dealt(groups: DataFrame, block: int) -> DataFrame:
    """Each group in blocks of about ``block`` texts, a text once for every ``other`` block that its own meets."""
    return groups.withColumn("blocks", F.ceil(F.col("n") / block)).withColumns({
        "block": F.pmod(F.xxhash64("id"), "blocks"),
        "other": F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))}).drop("blocks", "n")


def _meetings(groups: DataFrame, block: int, alike: Column) -> DataFrame:
    """Pairs of texts in one group but different parts that are ``alike``, columns named ``_a`` and ``_b``.

    Each pair of blocks meets in a task of its own.
    """
    dealt = _dealt(groups, block)
    named = lambda rows, side: rows.select(*[F.col(c).alias(f"{c}_{side}") for c in dealt.columns])
    # The blocks are even already: an explicit repartition() keeps adaptive
    # execution from splitting both sides once more.
    odd = named(dealt.where("odd"), "a").repartition("lead_a", "block_a", "other_a")
    every = named(dealt, "b").repartition("lead_b", "other_b", "block_b")
    return odd.join(every, (F.col("lead_a") == F.col("lead_b")) & (F.col("block_a") == F.col("other_b"))
                    & (F.col("other_a") == F.col("block_b")) & (F.col("part_a") != F.col("part_b")) & alike)


def _nearest_marks(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """For each text of two blocks that meet: the one with the closest marks that it may link to."""
    none = np.iinfo(np.int64).max

    def compare(met: pa.Table) -> pa.Table:
        # Sorted by length, as a text's number starts with it.
        met = met.sort_by("id").combine_chunks()
        ids, parts, odd, block = (met[c].to_numpy() for c in ("id", "part", "odd", "block"))
        marks = met["marks"].combine_chunks().flatten().to_numpy().view(np.uint64)
        marks = np.ascontiguousarray(marks.reshape(-1, MARKS).T)
        within = met["low"][0] == met["high"][0]
        n_words, places = ids >> PLACE_BITS, ids & ((1 << PLACE_BITS) - 1)
        limits = np.floor(n_words * round(1 - similarity, 6) + 1e-9).astype(np.int64)
        least = n_words - limits    # words of the shortest text that each may link to
        nearest = np.full(len(ids), none)
        at, step = np.flatnonzero(odd), max(1, _COMPARED // len(ids))
        for a in (at[i:i + step] for i in range(0, len(at), step)):
            low = np.searchsorted(n_words, least[a[0]])
            b = slice(low, np.searchsorted(least, n_words[a[-1]], "right"))
            apart = np.zeros((len(a), b.stop - low), np.int64)
            for bins in marks:
                apart += np.bitwise_count(bins[a, None] ^ bins[b])
            longer = np.maximum(n_words[a, None], n_words[b])
            limit = np.maximum(limits[a, None], limits[b])
            # Each surplus word takes an edit that changes one bin.
            surplus = np.abs(n_words[a, None] - n_words[b])
            # The words of the longest texts are not counted to the end.
            alike = ((parts[a, None] != parts[b]) & (surplus <= limit)
                     & ((longer >= LONGEST) | (apart <= 2 * limit - surplus)))
            if not within:
                alike &= block[a, None] != block[b]
            if alike.any():
                apart <<= PLACE_BITS
                nearest[a] = np.minimum(nearest[a], np.where(alike, apart + places[b], none).min(axis=1))
                nearest[b] = np.minimum(nearest[b], np.where(alike, apart + places[a, None], none).min(axis=0))
        return met.select(["lead", "id"]).append_column("nearest", pa.array(nearest)).filter(pa.array(nearest < none))

    return compare


def _may_link(groups: DataFrame, similarity: float) -> DataFrame:
    """``(lead, id, nearest)``: texts whose marks allow a link to another part of their group.

    Only numbers and marks meet here, in blocks, and what leaves is one row per text, however
    many others it may link to. ``nearest`` holds the place of the one with the closest marks.
    """
    met = _dealt(groups, MARKED_BLOCK).withColumns({
        "low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    return (met.groupBy("lead", "low", "high")
            .applyInArrow(_nearest_marks(similarity), "lead long, id long, nearest long")
            .groupBy("lead", "id").agg(F.min("nearest").alias("nearest")))


def _linked_parts(groups: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` between parts of a group, by aligning their texts where they meet."""
    x, y = F.col("symbols_a"), F.col("symbols_b")
    longer, shorter = F.greatest(F.length(x), F.length(y)), F.least(F.length(x), F.length(y))
    limit = _most_edits(longer, similarity)
    # The cheapest tests come first; each spares most of the next one's work.
    alike = ((longer - shorter <= limit)
             & (_fine_marks_apart("marks_a", "marks_b") <= 2 * limit - (longer - shorter))
             & (F.call_function("levenshtein", x, y, limit) >= 0))
    return _meetings(groups, BLOCK, alike).select(F.col("part_a").alias("a"), F.col("part_b").alias("b")).distinct()


def _led(texts: DataFrame) -> DataFrame:
    """``(a, b)``: each text with the shortest one, ``b``, of every bucket of equal bands that it is in.

    Most bands occur in one text only. They are dropped while rows hold nothing but
    a band and a number; the two texts of a pair are then known without a join.
    """
    members = texts.select("id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("b"), F.max("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").transform(stored)
    larger = bounded_broadcast(buckets.where("n > 2").select("bucket", "b"), MAX_KEYS)
    return (buckets.where("n = 2").select("a", "b")
            .union(members.join(larger, "bucket").where("id != b").select(F.col("id").alias("a"), "b"))).distinct()


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, group_id, kept)`` for every row of ``docs(doc_id, text)``.

    ``group_id`` is the smallest ``doc_id`` reachable over links between texts
    that are equal or at least ``similarity`` alike; ``kept`` marks that
    document. Words are lower-cased and split at white space. A text without
    words links only with texts equal to it, a null text with nothing. A row
    without an id is kept and forms its own group (null); rows that repeat an
    id share its group.

    Equal texts are compared once. The shortest text of a bucket of equal bands
    leads it, and texts led by the same one form a group. Each text is aligned with
    one of its leads, then with those that this has not joined to it and, where
    some differ from their lead, with the shortest of those. Only what is still apart
    within a group is compared text by text. So a group of near copies costs a few
    alignments per text, whatever its size. Texts of any length are compared whole,
    and an empty table gives an empty result.
    """
    keyed = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.unhex(F.md5("text")).alias("text_key"), "text")
    sketched = keyed.select("doc_id", "text_key", _word_hashes(F.col("text")).alias("words")).mapInArrow(
        _sketch, "doc_id long, text_key binary, n_words int, bands array<long>")
    texts = with_row_index(sketched.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_words").alias("n_words"), F.first("bands").alias("bands")), "place")
    number = F.shiftleft(F.least("n_words", F.lit(LONGEST)).cast("long"), PLACE_BITS) + F.col("place")
    texts = texts.withColumn("id", number)
    led = _led(texts).withColumn("close", _n_words(F.col("a")) - _n_words(F.col("b"))
                                 <= _most_edits(_n_words(F.col("a")), similarity)).transform(stored)

    needed = led.select(F.col("a").alias("id")).union(led.select("b")).distinct()
    needed = texts.select("id", "text_key", "first_id").join(needed, "id", "left_semi").transform(stored)
    # The texts are read again where they lie; only what is compared is stored.
    words = keyed.join(bounded_broadcast(needed.withColumnRenamed("first_id", "doc_id"), MAX_KEYS), ["text_key", "doc_id"]).select(
        "id", _word_hashes(F.col("text")).alias("words"))
    symbols = words.select("id", _symbols(F.col("words")).alias("symbols"), _marks(F.col("words")).alias("marks")
                           ).dropDuplicates(["id"]).transform(stored)
    # Near copies of one text share many leads. One link each joins most of them, and
    # only pairs that this leaves apart are aligned too, if their lengths allow it.
    once = led.where("close").groupBy("a").agg(F.min("b").alias("b"))
    joined = smallest_reachable(_aligned(once, symbols, similarity).where("same").select("a", "b"))
    part = lambda of: joined.select(F.col("id").alias(of), F.col("component").alias(f"part_{of}"))
    apart = F.coalesce("part_a", "a") != F.coalesce("part_b", "b")
    led = led.join(part("a"), "a", "left").join(part("b"), "b", "left").select(
        "a", "b", "close", apart.alias("apart")).transform(stored)
    checked = _aligned(led.where("apart AND close").select("a", "b"), symbols, similarity).union(
        led.where("NOT (apart AND close)").select("a", "b", (~F.col("apart")).alias("same"))).transform(stored)

    shortest = checked.where("NOT same").groupBy("b").agg(F.min("a").alias("second"))
    second = checked.join(shortest, "b").where("a != second").select("a", F.col("second").alias("b")).distinct()
    joined = smallest_reachable(checked.where("same").select("a", "b").union(
        _aligned(second, symbols, similarity).where("same").select("a", "b")))

    # What is still apart within a group meets by marks first. Texts that may link at all
    # are aligned with the nearest by marks, and only those still apart then meet as texts.
    led = checked.select(F.col("a").alias("id"), F.col("b").alias("lead"))
    near = _may_link(_in_parts(led, joined).join(symbols.drop("symbols"), "id"), similarity).transform(stored)
    nearest = near.groupBy("id").agg(_place(F.min("nearest")).alias("place")).join(
        symbols.select(F.col("id").alias("b"), _place(F.col("id")).alias("place")), "place")
    joined = smallest_reachable(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(
        _aligned(nearest.select(F.col("id").alias("a"), "b"), symbols, similarity).where("same").select("a", "b")))
    left = _in_parts(near.select("id", "lead"), joined).join(symbols.drop("marks"), "id")
    links = joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(
        _linked_parts(left.withColumn("marks", _fine_marks(F.col("symbols"))), similarity))

    ids = texts.select("id", "first_id")
    linked = (links.join(ids.select(F.col("id").alias("a"), F.col("first_id").alias("x")), "a")
              .join(ids.select(F.col("id").alias("b"), F.col("first_id").alias("y")), "b"))
    groups = smallest_reachable(linked.select(F.col("x").alias("a"), F.col("y").alias("b")))
    copies = keyed.select("doc_id", "text_key").join(texts.select("text_key", "first_id"), "text_key")
    # A repeated id may carry several texts; its smallest group stands for all.
    grouped = (copies.join(groups, copies["first_id"] == groups["id"], "left")
               .groupBy(F.col("doc_id").alias("_doc"))
               .agg(F.min(F.coalesce("component", "first_id")).alias("_group")))
    group = F.coalesce("_group", "doc_id")
    return (docs.select("doc_id").join(grouped, F.col("doc_id") == F.col("_doc"), "left")
            .select("doc_id", group.alias("group_id"), group.eqNullSafe(F.col("doc_id")).alias("kept")))
