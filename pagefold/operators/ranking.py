"""Ranked search: the best articles for each typed search.

Documents are scored by Okapi BM25 over the letter runs of title, aliases and
body. Each text is split once. Terms that nobody searched for are only counted,
in the task that reads them, so what is shuffled is one short row per document
and one per document and searched term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagefold.functions import letter_terms
from pagefold.operators.joins import bounded_broadcast
from pagefold.session import shared_dir

K1, B = 1.2, 0.75   # how soon repeats stop counting, and how much a long text loses
BEST = 10


def search_terms(searches: DataFrame) -> DataFrame:
    """``(prefix, term)``: the distinct terms of every distinct typed search."""
    return searches.select("prefix").distinct().select(
        "prefix", F.explode(F.array_distinct(letter_terms(F.col("prefix")))).alias("term"))


def searched_counts(articles: DataFrame, terms: DataFrame, max_terms: int = 1_000_000) -> DataFrame:
    """``(doc_key, len, hit, n)``: how often each of ``terms(term)`` occurs in each document.

    ``len`` is the document's number of terms. The row with a null ``hit`` counts
    all terms that were not asked for.
    """
    text = F.concat_ws(" ", "title", "redirects", "body")
    split = articles.select("doc_key", letter_terms(text).alias("terms"))
    each = split.select("doc_key", F.size("terms").alias("len"), F.explode_outer("terms").alias("term"))
    asked = bounded_broadcast(terms.select(F.col("term").alias("hit")).distinct(), max_terms)
    return (each.join(asked, F.col("term") == F.col("hit"), "left")
            .groupBy("doc_key", "len", "hit").agg(F.count("term").alias("n")))


def ranked_search(articles: DataFrame, searches: DataFrame, best: int = BEST) -> DataFrame:
    """``(prefix, rank, doc_key, title, score)``: the ``best`` articles of each typed search.

    A search matches documents that hold one of its terms as a whole word.
    Scores are rounded to 6 decimals and ties go to the smaller ``doc_key``. A
    search without hits gives no row.
    """
    shared_dir(articles.sparkSession)
    terms = search_terms(searches).checkpoint()
    counts = searched_counts(articles, terms).checkpoint()
    n_docs = articles.count()
    total = counts.agg(F.sum("n")).first()[0] or 0
    average = max(total, 1) / max(n_docs, 1)
    hits = counts.where("hit IS NOT NULL")
    holding = hits.groupBy("hit").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = terms.join(holding, F.col("term") == F.col("hit")).select("prefix", "term", rarity.alias("rarity"))
    tf = F.col("n")
    gain = (K1 + 1) * tf / (tf + K1 * (1 - B + B * F.col("len") / average))
    scores = (hits.join(weighted, F.col("hit") == F.col("term")).groupBy("prefix", "doc_key")
              .agg(F.round(F.sum(F.col("rarity") * gain), 6).alias("score")))
    order = Window.partitionBy("prefix").orderBy(F.desc("score"), "doc_key")
    # Spark cuts each search to its best rows in every task before they are shuffled.
    top = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(articles.select("doc_key", "title"), "doc_key").select(
        "prefix", "rank", "doc_key", "title", "score")
