"""Page-level steps: flatten, filter and key page records.

Input is a page table shaped like a dump parser's output::

    page_id BIGINT, title STRING, ns INT, redirect STRUCT<_title STRING>,
    revision ARRAY<STRUCT<timestamp, format, text>>, revision_id BIGINT,
    dump STRING, arrived TIMESTAMP

All steps are narrow projections and filters, so they fuse into the scan's
whole-stage code and run before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefold.functions import (arrival_seq, blank_to_null, doc_key_of,
                                is_redirect, last_revision, redirect_title,
                                target_title)

PHASES = ("simultaneous", "redirects", "full")


def extract_redirect(pages: DataFrame) -> DataFrame:
    """Redirect target and redirect flag of each page.

    A bare ``<redirect/>`` without a target counts as an article. The target's
    namespace and existence are not checked.
    """
    return pages.select(
        "page_id", "revision_id",
        redirect_title().alias("redirect_title"),
        is_redirect().alias("is_redirect"),
    )


def extract_revision(pages: DataFrame) -> DataFrame:
    """Text, timestamp and format of the last revision in file order."""
    last = last_revision()
    return pages.select(
        "page_id", "revision_id",
        F.coalesce(F.size("revision"), F.lit(0)).cast("int").alias("n_revisions"),
        last["timestamp"].alias("ts"),
        last["format"].alias("format"),
        blank_to_null(last["text"]).alias("body"),
    )


def filter_namespace(pages: DataFrame, ns: int = 0) -> DataFrame:
    """Keep one namespace (main by default); a missing namespace is dropped."""
    return pages.where(F.col("ns") == F.lit(ns))


def phase_keeps(phase: str) -> Column:
    """Predicate of one load phase over page rows."""
    if phase == "simultaneous":
        return F.lit(True)
    if phase == "redirects":
        return is_redirect()
    if phase == "full":
        return ~is_redirect()
    raise ValueError(f"unknown load phase {phase!r}; expected one of {', '.join(PHASES)}")


def parse_phases(phases: str) -> list[str]:
    """Split a comma-separated phase list; unknown or missing names raise."""
    names = [name.strip() for name in (phases or "").split(",")]
    if not phases or not phases.strip() or any(n not in PHASES for n in names):
        raise ValueError(f"invalid phase list {phases!r}; expected names from {', '.join(PHASES)}")
    return names


def filter_phase(pages: DataFrame, phase: str) -> DataFrame:
    """Pages one phase takes: all, only redirects, or only non-redirects."""
    return pages.where(phase_keeps(phase))


def resolve_target(pages: DataFrame) -> DataFrame:
    """File each redirect under its target and each article under its title."""
    return pages.select("page_id", "revision_id", "title",
                        target_title().alias("target_title"))


def keyed_pages(pages: DataFrame, with_content: bool = True) -> DataFrame:
    """Main-namespace pages that can be filed, with key, order and content.

    Rows without a target (no title and no redirect target) cannot be filed
    and are left out; ``quarantine`` reports them. Bodies are nulled for
    redirects here, before any shuffle, so wide text never travels with an
    alias.
    """
    target = target_title()
    last = last_revision()
    cols = [
        "page_id", "revision_id", "arrived", "dump", "title",
        redirect_title().alias("redirect_title"),
        is_redirect().alias("is_redirect"),
        target.alias("target"),
        doc_key_of(target).alias("doc_key"),
        arrival_seq().alias("seq"),
    ]
    if with_content:
        article = ~is_redirect()
        cols += [
            F.when(article, last["timestamp"]).alias("ts"),
            F.when(article, last["format"]).alias("format"),
            F.when(article, last["text"]).alias("text"),
        ]
    return filter_namespace(pages).where(target.isNotNull()).select(*cols)


def page_updates(pages: DataFrame) -> DataFrame:
    """One change record per kept page: key, page parameters and seed document.

    The seed is what the page creates when its key is new: the target as
    title, its own title as the only alias (redirects) and the only
    autocomplete input, and the article content (articles only).
    """
    kept = keyed_pages(pages)
    return kept.select(
        "page_id", "revision_id", "doc_key", "is_redirect", "title",
        F.col("target").alias("seed_title"),
        F.when(F.col("is_redirect"), F.array("title"))
         .otherwise(F.array().cast("array<string>")).alias("seed_redirects"),
        F.array("title").alias("seed_input"),
        F.col("target").alias("seed_output"),
        blank_to_null(F.col("text")).alias("body"),
        "ts", "format",
    )


# Target of the redirect markup at the start of a redirect page's wikitext:
# "#REDIRECT [[Target]]" (any case, optional colons, anchors and labels cut).
REDIRECT_MARKUP = r"(?is)^\s*#redirect\s*:?\s*\[\[\s*:?\s*([^\]\|#]*?)\s*(?:[#\|][^\]]*)?\]\]"


def redirect_text_mismatch(pages: DataFrame) -> DataFrame:
    """Redirect pages whose wikitext target disagrees with their redirect element.

    The load files a redirect by its ``<redirect title=...>`` element and
    never reads the text. A redirect whose last revision has text but no
    ``#REDIRECT [[...]]`` markup (``no_markup``), or markup naming another
    title (``other_target``), is stale or broken. Titles are compared with
    the first letter case-insensitive and underscores read as spaces, as wiki
    links are. Pages without text are not judged.
    """
    red = filter_namespace(pages).where(is_redirect())
    text = blank_to_null(last_revision()["text"])
    marked = F.regexp_extract(text, REDIRECT_MARKUP, 1)
    text_target = F.when(text.rlike(REDIRECT_MARKUP), marked)

    def canonical(c: Column) -> Column:
        spaced = F.trim(F.regexp_replace(c, "_", " "))
        return F.concat(F.upper(F.substring(spaced, 1, 1)), F.substring(spaced, 2, 1 << 30))

    out = red.where(text.isNotNull()).select(
        "page_id", "revision_id", "title", redirect_title().alias("redirect_title"),
        text_target.alias("text_target"))
    problem = (F.when(F.col("text_target").isNull(), F.lit("no_markup"))
               .when(canonical(F.col("text_target")) != canonical(F.col("redirect_title")),
                     F.lit("other_target")))
    return out.withColumn("problem", problem).where(F.col("problem").isNotNull())
