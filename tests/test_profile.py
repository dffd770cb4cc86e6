"""Profiles of page records on small made-up rows."""

from __future__ import annotations

import datetime as dt

SCHEMA = ("page_id bigint, title string, ns int, redirect struct<_title: string>, "
          "revision array<struct<timestamp: string, format: string, text: string>>, "
          "revision_id bigint, dump string, arrived timestamp")


def test_redirect_text_mismatch(spark):
    from pagefold.operators import pages
    t = dt.datetime(2024, 6, 1)

    def page(pid, title, target, text, ns=0):
        rev = [{"timestamp": "2024-01-01T00:00:00Z", "format": "text/x-wiki", "text": text}]
        red = None if target is None else {"_title": target}
        return (pid, title, ns, red, rev, pid, "d", t)

    # Made-up redirect pages and their wikitext.
    rows = [
        page(1, "A", "Target page", "#REDIRECT [[Target page]]"),
        page(2, "B", "Target page", "#redirect: [[target_page#History|see here]]"),
        page(3, "C", "Target page", "#REDIRECT [[Other page]]"),
        page(4, "D", "Target page", "Just prose, no markup."),
        page(5, "E", "Target page", "   "),
        page(6, "F", "Target page", None),
        page(7, "G", None, "#REDIRECT [[Somewhere]]"),
        page(8, "H", "Target page", "#REDIRECT [[Other page]]", ns=1),
        page(9, "I", "Target page", "  #Redirect [[ Target page ]]\n{{R from move}}"),
    ]
    got = {r.page_id: (r.text_target, r.problem) for r in
           pages.redirect_text_mismatch(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {3: ("Other page", "other_target"), 4: (None, "no_markup")}
