"""Page-level jobs on small made-up pages, with every result written out."""

from __future__ import annotations

import datetime as dt

import pytest

from pagefold.operators import pages, phases

SCHEMA = ("page_id bigint, title string, ns int, redirect struct<_title: string>, "
          "revision array<struct<timestamp: string, format: string, text: string>>, "
          "revision_id bigint, dump string, arrived timestamp")
NOON = dt.datetime(2024, 1, 2, 12)


@pytest.fixture(scope="module")
def rows(spark):
    page = lambda i, title, ns, to, revisions, dump="d1": (
        i, title, ns, (to,) if to else None, revisions, 10 * i, dump, dt.datetime(2024, 6, i))
    return spark.createDataFrame([
        page(1, "Alpha", 0, None, [("2020-01-01T00:00:00Z", "old", "first"), ("2024-01-02T12:00:00Z", "wiki", "one two")]),
        page(2, "ALPHA", 0, None, [("2024-02-30T12:00:00Z", None, " \n")]),
        page(3, "A", 0, "Alpha", [("yesterday", None, "#REDIRECT [[Alpha]]")], "d2"),
        page(4, "Talk", 1, None, None, "d2"),
        page(5, None, 0, "beta", [], "d2"),
        page(6, None, 0, None, [(None, None, "lost")], "d2"),
        page(7, "No space", None, None, [(None, None, "x")], "d2"),
    ], SCHEMA)


def _by_page(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.page_id, []).append(tuple(r)[2:])
    return {k: sorted(v, key=str) for k, v in out.items()}


def test_page_updates(rows):
    assert _by_page(pages.page_updates(rows)) == {
        1: [("alpha", False, "Alpha", "Alpha", [], ["Alpha"], "Alpha", "one two", "2024-01-02T12:00:00Z", "wiki")],
        2: [("alpha", False, "ALPHA", "ALPHA", [], ["ALPHA"], "ALPHA", None, "2024-02-30T12:00:00Z", None)],
        3: [("alpha", True, "A", "Alpha", ["A"], ["A"], "Alpha", None, None, None)],
        5: [("beta", True, None, "beta", [None], [None], "beta", None, None, None)]}


def test_runs_take_the_pages_of_their_phases(spark, rows):
    runs = spark.createDataFrame(
        [(1, " redirects,full", None), (2, "simultaneous", "RAW "), (3, "full,Full", "raw"), (4, None, None),
         (5, "full", "some")], "run_id long, phases string, lists string")
    plan = {r.run_id: (r.phase_list, r.lists_mode, r.valid) for r in phases.plan_runs(runs).collect()}
    assert plan == {1: (["redirects", "full"], "distinct", True), 2: (["simultaneous"], "raw", True),
                    3: (None, "raw", False), 4: (None, "distinct", False), 5: (["full"], None, False)}
    taken = {}
    for r in phases.filter_phase(rows, runs.where("run_id < 3")).collect():
        taken.setdefault((r.run_id, r.phase_pos, r.phase), set()).add(r.page_id)
    assert taken == {(1, 1, "redirects"): {3, 5}, (1, 2, "full"): {1, 2, 6}, (2, 1, "simultaneous"): {1, 2, 3, 5, 6}}
