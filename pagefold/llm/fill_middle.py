"""Fill-in-the-middle texts: a prefix, a middle and a suffix in another order.

One full match of ``(unit)*`` keeps every repetition, so the match itself tells
how many units a text has and where each ends.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CODE_POINT = r"(?s:.)"
PLAIN_PERCENT = 10      # texts left as they are
SUFFIX_FIRST_PERCENT = 20   # of the others, those that start with the suffix


def _draws(key: Column) -> list[Column]:
    """Four numbers below 2**32 that depend on ``key`` only."""
    digits = F.sha2(F.concat(F.lit("1:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def _cuts(unit: str):
    """Units of each text and the characters before its two cuts."""
    units = regex.compile(f"({unit})*")

    def cut(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        found = []
        for text, a, b in zip(texts, one, other):
            match = units.fullmatch(text)
            if match is None:
                found.append((None, 0, 0))
                continue
            ends = match.ends(1)
            first, second = sorted((a % (len(ends) + 1), b % (len(ends) + 1)))
            found.append((len(ends), ends[first - 1] if first else 0, ends[second - 1] if second else 0))
        return pd.DataFrame(found, columns=["n", "first", "second"]).astype(
            {"n": "Int64", "first": "int64", "second": "int64"})
    return F.pandas_udf(cut, "n long, first long, second long")


def fill_in_middle(docs: DataFrame, unit: str = CODE_POINT) -> DataFrame:
    """Add ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to ``docs(doc_id, text)``.

    ``n`` counts the units of the text and both cuts fall between units. ``form``
    is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``. The
    cuts and the form depend on ``doc_id`` alone, so a rerun gives the same
    result; rows that repeat an id are cut by the same numbers, and those
    without an id by the numbers of an empty one. A null text counts as empty.
    Texts stay plain if they are empty, hold one of the three marks, or do not
    consist of whole units (``n`` is null then). Texts of any length are matched
    whole; the match takes about 100 bytes a unit while its text is cut.
    """
    added = ("n", "form", "prefix_chars", "middle_chars", "output")
    own = [c for c in docs.columns if c not in added]
    one, other, plain, order = _draws(F.col("doc_id"))
    text = F.coalesce("text", F.lit(""))
    cut = docs.select(*own, text.alias("_text"), plain.alias("_plain"), order.alias("_order"),
                      _cuts(unit)(text, one, other).alias("_cut"))
    body, first, second = F.col("_text"), F.col("_cut.first").cast("int"), F.col("_cut.second").cast("int")
    stays = ((body == "") | F.col("_cut.n").isNull() | body.contains(PREFIX) | body.contains(SUFFIX)
             | body.contains(MIDDLE) | (F.col("_plain") % 100 >= 100 - PLAIN_PERCENT))
    form = (F.when(stays, "plain").when(F.col("_order") % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    start, middle = F.substring(body, F.lit(1), first), F.substring(body, first + 1, second - first)
    end = F.substring(body, second + 1, F.length(body))
    before, between, after = (F.concat(F.lit(mark), part) for mark, part in (
        (PREFIX, start), (MIDDLE, middle), (SUFFIX, end)))
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        *own, F.col("_cut.n").alias("n"), "form",
        F.when(moved, F.col("_cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("_cut.second") - F.col("_cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(before, after, between))
        .when(F.col("form") == "spm", F.concat(after, before, between)).otherwise(body).alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
