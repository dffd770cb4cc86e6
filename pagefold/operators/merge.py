"""The per-key merge: many pages become one search document.

Every page of a key is folded into one document by a ``groupBy`` on
``doc_key``. Order-dependent parts never rely on the order rows reach an
aggregate: the first page is ``min_by`` of the arrival order, the winning
article is ``max_by`` over articles only, and raw lists are sorted by that
order after collection. ``min_by`` and ``max_by`` combine map-side, so a hot
key reaches the shuffle as one partial row per task. Distinct lists are built
apart from distinct ``(key, title)`` pairs, which spread a hot key's titles
over many tasks, and joined back on ``doc_key``; only raw lists, which hold
one entry per page by definition, travel in full.

Merge rules, per key, with ``ev`` its pages in order and the winner its last
article:

* ``title``: the winner's title, else the first page's target as spelled.
* ``redirects``: alias titles; raw lists repeat the first page's own title
  when it is a redirect (the seed document and the update both add it).
* ``suggest.input``: every title; raw lists hold the first page's title once
  more, then each redirect once and each article twice.
* ``suggest.output``: the first page's target as spelled.
* ``body``, ``timestamp``, ``format``: the winner's, nulls included.
* ``has_article``: whether a winner exists; a key with only redirects is a stub.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefold.functions import blank_to_null, iso_utc_timestamp, unicode_lower

LIST_MODES = ("distinct", "raw")

ARTICLE_COLUMNS = ("doc_key", "title", "redirects", "suggest", "body",
                   "timestamp", "format", "has_article")


def _no_strings() -> Column:
    return F.array().cast("array<string>")


def parse_list_mode(lists: str | None) -> str:
    """Normalise a list mode: trimmed, lower-cased; null means ``distinct``."""
    mode = "distinct" if lists is None else lists.strip().lower()
    if mode not in LIST_MODES:
        raise ValueError(f"unknown list mode {lists!r}; expected distinct or raw")
    return mode


def summarise_keys(kept: DataFrame, lists: str = "distinct", seq: str = "seq") -> DataFrame:
    """Partial merge state per key: first page, winner and alias lists.

    ``kept`` holds keyed pages (see ``operators.pages.keyed_pages``) with an
    order column ``seq``. The body travels only inside the winner struct, in
    the one shuffle that carries text; distinct-mode lists come from narrow
    title pairs (``distinct_title_lists``) joined on ``doc_key``.
    """
    order = F.col(seq)
    article = ~F.col("is_redirect")
    aggs = [
        F.min_by(F.struct(order.alias("seq"), "title", "target", "is_redirect"), order)
         .alias("first"),
        F.max_by(F.struct(order.alias("seq"), "page_id", "revision_id", "title",
                          "ts", "format", "text"),
                 F.when(article, order)).alias("winner"),
    ]
    if lists == "distinct":
        per_key = kept.groupBy("doc_key").agg(*aggs)
        return per_key.join(distinct_title_lists(kept), "doc_key", "left").select(
            "doc_key", "first", "winner",
            F.coalesce("redirect_titles", _no_strings()).alias("redirect_titles"),
            F.coalesce("input_titles", _no_strings()).alias("input_titles"))
    if lists == "raw":
        aggs.append(F.array_sort(F.collect_list(
            F.struct(order.alias("seq"), "title", "is_redirect"))).alias("ev"))
        return kept.groupBy("doc_key").agg(*aggs)
    raise ValueError(f"unknown list mode {lists!r}")


def distinct_title_lists(kept: DataFrame) -> DataFrame:
    """Per key: sorted distinct alias titles and sorted distinct titles of all pages.

    Distinct ``(doc_key, title, is_redirect)`` triples come first, shuffled on
    all three columns, so a hub key's titles spread over many tasks and each
    title reaches the per-key sets once; the final merge of a key's sets then
    handles only its distinct titles, however many pages the key has.
    """
    triples = (kept.where(F.col("title").isNotNull())
               .select("doc_key", "title", "is_redirect").distinct())
    # collect_list, not collect_set: the triples are already distinct, and a
    # set would let the optimizer drop the distinct step as redundant.
    return triples.groupBy("doc_key").agg(
        F.array_sort(F.collect_list(F.when(F.col("is_redirect"), F.col("title"))))
         .alias("redirect_titles"),
        F.array_sort(F.array_distinct(F.collect_list("title"))).alias("input_titles"),
    )


def _raw_lists(first: Column, ev: Column) -> tuple[Column, Column]:
    seed_alias = F.when(first["is_redirect"], F.array(first["title"])).otherwise(_no_strings())
    redirects = F.concat(seed_alias, F.transform(F.filter(ev, lambda e: e["is_redirect"]),
                                                 lambda e: e["title"]))
    inputs = F.concat(F.array(first["title"]), F.flatten(F.transform(
        ev, lambda e: F.when(e["is_redirect"], F.array(e["title"]))
                       .otherwise(F.array(e["title"], e["title"])))))
    return redirects, inputs


def articles_from_summary(summary: DataFrame, lists: str = "distinct") -> DataFrame:
    """Finish the merge: one article row per key in the stored schema."""
    first, win = F.col("first"), F.col("winner")
    has = win.isNotNull()
    if lists == "distinct":
        redirects, inputs = F.col("redirect_titles"), F.col("input_titles")
    else:
        redirects, inputs = _raw_lists(first, F.col("ev"))
    return summary.select(
        "doc_key",
        F.when(has, win["title"]).otherwise(first["target"]).alias("title"),
        redirects.alias("redirects"),
        F.struct(inputs.alias("input"), first["target"].alias("output")).alias("suggest"),
        blank_to_null(win["text"]).alias("body"),
        iso_utc_timestamp(win["ts"]).alias("timestamp"),
        win["format"].alias("format"),
        has.alias("has_article"),
    )


def build_articles(kept: DataFrame, lists: str = "distinct", seq: str = "seq") -> DataFrame:
    """Merge keyed pages into one article per key (one shuffle on ``doc_key``)."""
    return articles_from_summary(summarise_keys(kept, lists, seq), lists)


def sorted_distinct(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per key: its distinct non-null values of ``value``, sorted, as ``name``.

    Distinct ``(key, value)`` pairs come first, shuffled on both columns, so a
    hot key's values spread over many tasks and each reaches the key's list
    once. ``collect_list`` (not ``collect_set``) keeps the optimizer from
    dropping the distinct step as redundant.
    """
    pairs = rows.where(F.col(value).isNotNull()).select(key, value).distinct()
    return pairs.groupBy(key).agg(F.array_sort(F.collect_list(value)).alias(name))


def collect_redirects(kept: DataFrame) -> DataFrame:
    """Per key with at least one redirect: sorted distinct alias titles, page count."""
    red = kept.where("is_redirect")
    counts = red.groupBy("doc_key").agg(F.count(F.lit(1)).alias("n_redirect_pages"))
    titles = sorted_distinct(red, "doc_key", "title", "redirects")
    return counts.join(titles, "doc_key", "left").select(
        "doc_key", F.coalesce("redirects", _no_strings()).alias("redirects"),
        "n_redirect_pages")


def collect_suggestions(kept: DataFrame, seq: str = "seq") -> DataFrame:
    """Autocomplete inputs per key and the label the first page fixes.

    ``n_inputs_raw`` is the length the raw input list would have: the seed
    title, one per redirect and two per article.
    """
    per_key = kept.groupBy("doc_key").agg(
        F.min_by("target", seq).alias("output"),
        (F.lit(1) + F.count_if(F.col("is_redirect"))
         + 2 * F.count_if(~F.col("is_redirect"))).cast("bigint").alias("n_inputs_raw"),
    )
    titles = sorted_distinct(kept, "doc_key", "title", "input")
    return per_key.join(titles, "doc_key", "left").select(
        "doc_key", F.coalesce("input", _no_strings()).alias("input"), "output",
        "n_inputs_raw")


def last_article_wins(kept: DataFrame, seq: str = "seq") -> DataFrame:
    """Per key, the last article to arrive; its content replaces earlier ones whole."""
    arts = kept.where(~F.col("is_redirect"))
    win = F.max_by(F.struct("page_id", "revision_id", "title", "ts", "format", "text"), seq)
    out = arts.groupBy("doc_key").agg(win.alias("w"), F.count(F.lit(1)).alias("n_articles"))
    return out.select("doc_key", "w.page_id", "w.revision_id", "w.title", "w.ts", "w.format",
                      blank_to_null(F.col("w.text")).alias("body"), "n_articles")


def document_key_counts(kept: DataFrame) -> DataFrame:
    """Pages and distinct spellings of the target meeting under each key."""
    return kept.groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_distinct("target").alias("n_spellings"),
    )


def distinct_alias_counts(kept: DataFrame) -> DataFrame:
    """Distinct alias titles per key, counted in two narrow steps.

    Deduplicating ``(doc_key, title)`` first spreads a hot key's aliases over
    many tasks; only one row per distinct alias reaches the per-key count.
    """
    aliases = kept.where(F.col("is_redirect") & F.col("title").isNotNull())
    return (aliases.select("doc_key", "title").distinct()
            .groupBy("doc_key").agg(F.count(F.lit(1)).alias("n_redirects")))


def most_aliased(kept: DataFrame, seq: str = "seq") -> DataFrame:
    """Per key: displayed title, distinct alias titles and body length in code points.

    Texts are measured before the aggregation, which may sort its rows, so none
    is sorted or shuffled. The alias count joins back on ``doc_key``.
    """
    article = ~F.col("is_redirect")
    measured = kept.select("doc_key", "title", "target", "is_redirect", seq, F.length("text").alias("chars"))
    per_key = measured.groupBy("doc_key").agg(
        F.max_by(F.struct("title", "chars"),
                 F.when(article, F.col(seq))).alias("w"),
        F.min_by("target", seq).alias("first_target"),
    )
    counts = distinct_alias_counts(kept)
    return per_key.join(counts, "doc_key", "left").select(
        "doc_key",
        F.coalesce(F.col("w.title"), F.col("first_target")).alias("doc_title"),
        F.coalesce("n_redirects", F.lit(0)).cast("bigint").alias("n_redirects"),
        F.col("w.chars").cast("bigint").alias("body_chars"),
    )


def stub_documents(kept: DataFrame, seq: str = "seq") -> DataFrame:
    """Keys that only redirects point to: their document has no article text."""
    out = kept.groupBy("doc_key").agg(
        F.min_by("target", seq).alias("title"),
        F.count(F.lit(1)).alias("n_redirect_pages"),
        F.bool_and("is_redirect").alias("only_redirects"),
        F.bool_or(unicode_lower(F.col("title")) == F.col("doc_key")).alias("self_loop"),
    )
    return out.where("only_redirects").select(
        "doc_key", "title", "n_redirect_pages",
        F.coalesce("self_loop", F.lit(False)).alias("self_loop"))


def case_collisions(kept: DataFrame, seq: str = "seq") -> DataFrame:
    """Keys whose articles carry several spellings, and the spelling that wins."""
    arts = kept.where(~F.col("is_redirect"))
    per_key = arts.groupBy("doc_key").agg(
        F.max_by("title", seq).alias("winner"),
        F.count(F.lit(1)).alias("n_pages"),
    )
    titles = sorted_distinct(arts, "doc_key", "title", "titles").where(F.size("titles") >= 2)
    return titles.join(per_key, "doc_key").select("doc_key", "titles", "winner", "n_pages")


def phased_pages(kept: DataFrame, phases: list[str]) -> DataFrame:
    """Pages of a multi-phase load in one scan.

    Each page is repeated once per phase that takes it, tagged with the
    phase position; ordering by ``(phase position, arrival)`` then replays
    the passes one after another without reading the input again.
    """
    takes = {"simultaneous": F.lit(True), "redirects": F.col("is_redirect"), "full": ~F.col("is_redirect")}
    tagged = kept.select("*", F.posexplode(F.array(*[F.lit(p) for p in phases]))
                         .alias("phase_idx", "phase"))
    keep = F.lit(False)
    for phase in set(phases):
        keep = keep | ((F.col("phase") == phase) & takes[phase])
    return (tagged.where(keep)
            .withColumn("phase_pos", (F.col("phase_idx") + 1).cast("int"))
            .withColumn("seq", F.struct(F.col("phase_pos"), F.col("seq").alias("arrival"))))


def phased_summary(kept: DataFrame, phases: list[str]) -> DataFrame:
    """Per key of a phased load: pages, first target, final title, raw alias entries."""
    pp = phased_pages(kept, phases)
    article = ~F.col("is_redirect")
    out = pp.groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.min_by(F.struct("target", "is_redirect"), "seq").alias("first"),
        F.max_by("title", F.when(article, F.col("seq"))).alias("last_article_title"),
        F.count_if("is_redirect").alias("n_red"),
    )
    return out.select(
        "doc_key", "n_pages",
        F.col("first.target").alias("first_target"),
        F.coalesce("last_article_title", "first.target").alias("last_title"),
        (F.col("n_red") + F.when(F.col("first.is_redirect"), 1).otherwise(0))
        .cast("bigint").alias("n_redirect_entries"),
    )


def raw_list_growth(kept: DataFrame, seq: str = "seq") -> DataFrame:
    """List lengths after loading the same pages once and twice in raw mode.

    The first load seeds each key from its first page; a second identical load
    only runs the update for every page again. In distinct mode the second
    load changes nothing.
    """
    out = kept.groupBy("doc_key").agg(
        F.min_by("is_redirect", seq).alias("first_is_redirect"),
        F.count_if("is_redirect").alias("n_red"),
        F.count_if(~F.col("is_redirect")).alias("n_art"),
    )
    red1 = F.col("n_red") + F.when(F.col("first_is_redirect"), 1).otherwise(0)
    inp1 = 1 + F.col("n_red") + 2 * F.col("n_art")
    return out.select(
        "doc_key",
        red1.cast("bigint").alias("redirects_after_1"),
        (red1 + F.col("n_red")).cast("bigint").alias("redirects_after_2"),
        inp1.cast("bigint").alias("inputs_after_1"),
        (inp1 + F.col("n_red") + 2 * F.col("n_art")).cast("bigint").alias("inputs_after_2"),
        F.lit(True).alias("distinct_same"),
    )
