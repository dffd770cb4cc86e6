"""Corrected spellings for typed searches ("did you mean").

An article's term within ``k`` edits of a typed one keeps at least one of ``k + 1``
even pieces unchanged, moved by ``k`` places at most. Terms of the articles are thus
filed under their pieces, and each typed term looks up its own substrings of the same
length there. Only terms that share a piece are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefold.functions import letter_terms
from pagefold.operators.joins import bounded_broadcast
from pagefold.session import stored

MAX_LOOKUPS = 4_000_000     # short rows sent to every task rather than shuffled with the articles' terms


def allowed_edits(term: Column) -> Column:
    """How many edits a typed term may take: none below 3 letters, 1 up to 5, then 2."""
    return F.when(F.length(term) < 3, 0).when(F.length(term) <= 5, 1).otherwise(2)


def known_terms(articles: DataFrame) -> DataFrame:
    """``(known, df)``: every term of title, aliases and body, and how many articles hold it."""
    terms = F.array_distinct(letter_terms(F.concat_ws(" ", "title", "redirects", "body")))
    return articles.select(F.explode(terms).alias("known")).groupBy("known").agg(F.count(F.lit(1)).alias("df"))


def _start(piece: Column, edits: Column, length: Column) -> Column:
    """Where a piece of a term of ``length`` letters starts, from 0."""
    return F.floor(piece * length / (edits + 1)).cast("int")


def _filed(known: DataFrame) -> DataFrame:
    """Each known term under its pieces, for typed terms that allow one edit and two."""
    length, at = F.length("known"), _start(F.col("piece"), F.col("edits"), F.length("known"))
    size = _start(F.col("piece") + 1, F.col("edits"), length) - at
    # Typed terms of 3 to 5 letters reach 2 to 6, longer ones 4 and more.
    reach = F.array_compact(F.array(F.when(length.between(2, 6), 1), F.when(length >= 4, 2)))
    return (known.withColumn("edits", F.explode(reach))
            .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("edits"))))
            .select("known", "df", "edits", "piece", length.alias("length"), F.substr("known", at + 1, size).alias("part")))


def _lookups(typed: DataFrame) -> DataFrame:
    """The substrings of each of ``typed(term, edits)`` that a known term's piece may equal."""
    k, length = F.col("edits"), F.col("length")
    at = _start(F.col("piece"), k, length)
    size = _start(F.col("piece") + 1, k, length) - at
    return (typed.withColumn("length", F.explode(F.sequence(F.length("term") - k, F.length("term") + k)))
            .withColumn("piece", F.explode(F.sequence(F.lit(0), k)))
            .withColumn("from", F.explode(F.sequence(at - k, at + k)))
            .where((F.col("from") >= 0) & (F.col("from") + size <= F.length("term")))
            .select("term", "edits", "length", "piece", F.substr("term", F.col("from") + 1, size).alias("part")).distinct())


def nearest_terms(typed: DataFrame, known: DataFrame) -> DataFrame:
    """``(term, known, apart)``: the best replacement of each ``typed(term)`` that has one in reach.

    Fewest edits win, then the term that most articles hold, then the smallest.
    """
    lookups = _lookups(typed.withColumn("edits", allowed_edits(F.col("term"))).where("edits > 0"))
    met = _filed(known).join(bounded_broadcast(lookups, MAX_LOOKUPS), ["edits", "length", "piece", "part"])
    near = met.withColumn("apart", F.levenshtein("term", "known")).where("apart <= edits")
    best = near.groupBy("term").agg(F.min(F.struct("apart", (-F.col("df")).alias("rarity"), "known")).alias("best"))
    return best.select("term", "best.known", "best.apart")


def search_corrections(articles: DataFrame, searches: DataFrame) -> DataFrame:
    """``(prefix, suggestion, edits)`` for each typed search that holds a misspelt term.

    Terms are lower-cased letter runs. A term that no article holds is replaced by the
    nearest one that does (see :func:`nearest_terms`) and stays if none is in reach.
    ``suggestion`` joins all terms in typed order. Searches without a replaced term,
    null and empty ones included, give no row; repeated searches give one.
    """
    known = stored(known_terms(articles))
    terms = searches.select("prefix").distinct().select("prefix", F.posexplode(letter_terms(F.col("prefix"))).alias("at", "term"))
    unknown = terms.select("term").distinct().join(known, F.col("term") == F.col("known"), "left_anti")
    replaced = terms.join(nearest_terms(stored(unknown), known), "term", "left")
    words = F.array_sort(F.collect_list(F.struct("at", F.coalesce("known", "term").alias("word"))))
    return (replaced.groupBy("prefix").agg(words.alias("words"), F.sum("apart").cast("int").alias("edits"))
            .where("edits IS NOT NULL").select("prefix", F.array_join("words.word", " ").alias("suggestion"), "edits"))
