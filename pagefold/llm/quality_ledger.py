"""Quality rules kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document. The ledger stores what was
measured and one bit per failed rule, so another policy version, or the
effect of leaving one rule out, is a bitwise operation on the ledger and
never reads the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefold.llm.text import let, split_words

# Rules by bit position: name and SQL condition that fails a document.
RULES = [
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 15 * n_words"),
]
BITS = {name: 1 << at for at, (name, _) in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A named version of the verdict: a document goes if it fails any rule listed."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(BITS[name] for name in set(self.rules))


LENGTH_AND_REPEATS = Policy("length-and-repeats", ("few_words", "repeated_words"))
STANDARD = Policy("standard", tuple(BITS))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Windows are compared by 64-bit hashes. Sorting them with their positions
    puts equal windows side by side; the covered words follow from the gaps
    between the positions of repeated windows.
    """
    def covered(at: Column) -> Column:
        gaps = F.zip_with(at, F.slice(at, 2, F.size(at)),
                          lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        pairs = let(placed, lambda s: F.zip_with(
            s, F.slice(s, 2, F.size(s)),
            lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"]))))
        at = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
        return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0))
                .otherwise(let(at, covered)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(h, i + 1), F.get(h, i + 2))))
    return let(windows, repeated)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document with its measurements and ``fail_bits``.

    ``docs`` needs ``doc_id`` and ``text``. Words are runs of characters other
    than ASCII white space. A null text counts as empty and fails
    ``few_words``; repeated rows and null ids give one row each. Texts of any
    length are measured whole; an empty table gives an empty ledger.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.select(
        "doc_id", split_words(F.col("text")).alias("_words"), filled.alias("_lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", "")))
        .cast("long").alias("n_symbols"))
    measured = parts.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"))
    bits = sum((F.when(F.expr(fails), F.lit(BITS[name])).otherwise(F.lit(0))
                for name, fails in RULES), F.lit(0))
    return measured.withColumn("fail_bits", bits.cast("long"))


def store_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write the ledger of ``docs`` to ``path`` and return the stored rows.

    Policies and ablations that come later read these few numbers per document.
    """
    rule_ledger(docs).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def sole_rule(policy: Policy) -> Column:
    """The rule that alone rejects a ledger row: without it, the document would pass ``policy``."""
    bits = F.col("fail_bits").bitwiseAND(F.lit(policy.mask))
    return F.coalesce(*[F.when(bits == BITS[name], F.lit(name)) for name in policy.rules])


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("fail_bits").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """What each rule of a policy does: ``(policy, rule, failed, only_here, kept_without)``.

    ``only_here`` counts documents that no other rule of the policy rejects and
    ``kept_without`` the documents kept if the rule were left out. The ledger is
    first reduced to one row per combination of bits, at most ``2 ** rules``.
    """
    combos = ledger.select(F.col("fail_bits").bitwiseAND(F.lit(policy.mask)).alias("bits"))
    combos = combos.groupBy("bits").agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(BITS[name]).alias("bit"))
                                for name in policy.rules]))
    each = combos.select("bits", "n", rules.alias("r")).select("bits", "n", "r.rule", "r.bit")
    rest = F.col("bits").bitwiseAND(F.bitwise_not(F.col("bit")))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    total = lambda keep: F.coalesce(F.sum(F.when(keep, F.col("n"))), F.lit(0))
    return each.groupBy(F.lit(policy.version).alias("policy"), "rule").agg(
        total(hit).alias("failed"), total(hit & (rest == 0)).alias("only_here"),
        total(rest == 0).alias("kept_without"))
