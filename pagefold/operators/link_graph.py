"""Importance of articles from the links between their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefold.functions import unicode_lower
from pagefold.session import shared_dir

DAMPING = 0.85
TOLERANCE = 1e-9    # share of all rank that may still move
STEPS = 4           # between two looks at how much still moves

_LINK = r"\[\[([^\[\]]*)\]\]"


def _link_names(body: Column) -> Column:
    """Names that a text links to: up to the first ``|`` or ``#``, trimmed."""
    names = F.transform(F.regexp_extract_all(body, F.lit(_LINK), 1), lambda x: F.regexp_replace(
        F.regexp_extract(x, r"^[^|#]*", 0), r"(?U)^\s+|\s+$", ""))
    return F.array_distinct(names)


def article_links(articles: DataFrame) -> DataFrame:
    """Distinct links ``(src, dst)`` between different articles, redirects followed.

    A name leads to the article filed under it or, failing that, to the one that
    lists exactly this name as an alias (of several, the smallest ``doc_key``).
    """
    nodes = articles.where("has_article")
    links = nodes.select(F.col("doc_key").alias("src"), F.explode(_link_names(F.col("body"))).alias("name"))
    # Each name is looked up once, however many texts use it.
    names = links.select("name").distinct().withColumn("key", unicode_lower(F.col("name")))
    keys = nodes.select(F.col("doc_key").alias("filed"))
    aliases = (nodes.select("doc_key", F.explode("redirects").alias("alias")).groupBy("alias")
               .agg(F.min("doc_key").alias("aliased")))
    known = (names.join(keys, F.col("key") == F.col("filed"), "left")
             .join(aliases, F.col("name") == F.col("alias"), "left")
             .select("name", F.coalesce("filed", "aliased").alias("dst")).where("dst IS NOT NULL"))
    return links.join(known, "name").where("src != dst").select("src", "dst").distinct()


def link_rank(nodes: DataFrame, links: DataFrame, damping: float = DAMPING,
              tolerance: float = TOLERANCE) -> DataFrame:
    """``(doc_key, inlinks, rank)`` for every row of ``nodes(doc_key)``.

    A node hands ``damping`` of its rank in equal parts to the nodes it links to;
    the rest, and all that nodes without links hold, is shared out evenly.
    Ranks sum to 1. Sharing out evenly only scales all ranks alike, so the
    rounds add up what flows along links and the sum is brought to 1 at the end.
    They stop once a round moves less than ``tolerance`` of the total.
    """
    shared_dir(nodes.sparkSession)
    links = links.checkpoint()
    out = links.groupBy("src").agg((damping / F.count(F.lit(1))).alias("part"))
    flows = links.join(out, "src").select("src", "dst", "part").checkpoint()
    inlinks = links.groupBy(F.col("dst").alias("doc_key")).agg(F.count(F.lit(1)).alias("inlinks"))
    state = nodes.join(inlinks, "doc_key", "left").select(
        "doc_key", F.coalesce("inlinks", F.lit(0)).cast("long").alias("inlinks"),
        F.lit(1.0).alias("rank"), F.lit(1.0).alias("moved")).checkpoint()
    while True:
        for _ in range(STEPS):
            # Only what the last round brought flows on.
            moving = state.where("moved > 0").select(F.col("doc_key").alias("src"), "moved")
            brought = (flows.join(moving, "src").groupBy(F.col("dst").alias("doc_key"))
                       .agg(F.sum(F.col("moved") * F.col("part")).alias("brought")))
            moved = F.coalesce("brought", F.lit(0.0))
            state = state.join(brought, "doc_key", "left").select(
                "doc_key", "inlinks", (F.col("rank") + moved).alias("rank"), moved.alias("moved")).checkpoint()
        total, moved = state.agg(F.sum("rank"), F.sum("moved")).first()
        if not total or moved <= tolerance * total:
            return state.select("doc_key", "inlinks", (F.col("rank") / F.lit(total)).alias("rank"))
