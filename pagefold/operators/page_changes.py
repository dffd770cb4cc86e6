"""What changed between two states of a wiki, page by page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED = ("ns", "redirect", "text", "title")


def page_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per page id that only one state has, or whose compared values differ.

    Both sides hold ``dump, rec_no, id, ns, title, redirect, body``; of rows with
    the same id the last by ``(dump, rec_no)`` counts, and rows without an id are
    left out. ``change`` is ``added``, ``removed`` or ``changed``; ``fields`` names
    what differs between the two, in order, and is empty for the other changes.
    Nulls are equal. An empty side makes every page of the other one added or removed.

    Texts are compared by their SHA-256, so no page text is shuffled, and each task
    keeps one row per id and side before the only shuffle.
    """
    page = F.struct("ns", "redirect", F.sha2("body", 256).alias("text"), "title")
    side = lambda pages, is_new: pages.where("id IS NOT NULL").select(
        "id", F.lit(is_new).alias("is_new"), F.struct("dump", "rec_no").alias("at"), page.alias("page"))
    last = lambda rows: F.max_by("page", F.when(rows, F.col("at")))
    both = side(old, False).union(side(new, True)).groupBy("id").agg(
        last(~F.col("is_new")).alias("old"), last(F.col("is_new")).alias("new"))
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), F.lit(name)) for name in COMPARED]))
    return both.select(
        F.col("id").alias("page_id"),
        F.when(added, "added").when(removed, "removed").otherwise("changed").alias("change"),
        F.when(added | removed, F.array().cast("array<string>")).otherwise(differing).alias("fields"),
        F.col("old.title").alias("old_title"), F.col("new.title").alias("new_title"),
    ).where("change != 'changed' OR size(fields) > 0")
