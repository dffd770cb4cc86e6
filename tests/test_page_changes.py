"""Comparing two states of a wiki."""

from __future__ import annotations

from pagefold.operators.page_changes import page_changes

PAGE = "dump string, rec_no long, id long, ns int, title string, redirect string, body string"


def _rows(df):
    return sorted((r.page_id, r.change, r.fields, r.old_title, r.new_title) for r in df.collect())


def test_changes_between_the_last_pages_of_each_state(spark):
    old = spark.createDataFrame([
        ("d1", 1, 1, 0, "Same", None, "text"), ("d1", 2, 2, 0, "Gone", None, None),
        ("d2", 1, 3, 0, "Name", None, "a"), ("d1", 9, 3, 4, "Older", "X", "b"),
        ("d1", 3, 4, 0, "Edited", None, None), ("d1", 4, None, 0, "No id", None, None),
        ("d1", 5, 6, 0, None, None, None)], PAGE)
    new = spark.createDataFrame([
        ("e1", 1, 1, 0, "Same", None, "text"), ("e1", 1, 1, 0, "Same", None, "text"),
        ("e1", 10, 3, 1, "New name", "Target", "A"), ("e1", 9, 3, 0, "Name", None, "a"),
        ("e1", 3, 4, 0, "Edited", None, "now with text"), ("e1", 4, 5, 0, None, "Y", None),
        ("e1", 5, 6, 0, None, None, None)], PAGE)
    assert _rows(page_changes(old, new)) == [
        (2, "removed", [], "Gone", None),
        (3, "changed", ["ns", "redirect", "text", "title"], "Name", "New name"),
        (4, "changed", ["text"], "Edited", "Edited"),
        (5, "added", [], None, None)]
    assert _rows(page_changes(new, new)) == []
    assert {r.change for r in page_changes(old.limit(0), new).collect()} == {"added"}
    assert page_changes(old.limit(0), old.limit(0)).count() == 0
