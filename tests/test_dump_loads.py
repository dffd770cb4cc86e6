"""Dump files in awkward shapes, and loads into a table that exists already.

All pages are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pagefold.operators import pages, phases
from pagefold.tables import utc_timestamps

HEAD = "<mediawiki><siteinfo><sitename>T</sitename></siteinfo>"
TAIL = "</mediawiki>"


def _page(i: int, title: str, target: str | None = None, text: str = "t") -> str:
    redirect = f'<redirect title="{target}"/>' if target else ""
    return f"<page><title>{title}</title><ns>0</ns><id>{i}</id>{redirect}" \
           f"<revision><text>{text}</text></revision></page>"


DUMP = HEAD + _page(1, "x", "Alpha") + _page(2, "Alpha", text="body") + _page(3, "y", "ALPHA") + TAIL


def test_invalid_runs_are_counted(spark):
    runs = spark.createDataFrame([(4, "full", None), (7, "fast", None), (9, "full", "odd")],
                                 "run_id long, phases string, lists string")
    with pytest.raises(ValueError, match="2 load runs .* run 7"):
        phases.require_valid_runs(phases.plan_runs(runs))


def test_zoneless_times_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00.5' AS t")
        assert utc_timestamps(rows).select(F.unix_micros("t")).first()[0] == 1_710_037_800_500_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_redirect_markup_may_start_with_a_colon(spark):
    rows = spark.sql("""SELECT 1L AS page_id, 1L AS revision_id, 'c' AS title, 0 AS ns,
        named_struct('_title', 'Category:Cats') AS redirect,
        array(named_struct('timestamp', '', 'format', '', 'text', '#REDIRECT [[:Category:Cats]]')) AS revision""")
    assert pages.redirect_text_mismatch(rows).count() == 0
