"""Document keys: Unicode full lower case with no locale and no context rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagefold.functions import unicode_lower


def test_keys_follow_full_lower_case_without_context(spark):
    # Made-up titles with letters whose lower case is special somewhere.
    titles = ["TITLE", "İstanbul", "ΟΔΟΣ", "Οδός", "ΣΑΣ x", "Straße", "ÌÍĨĮ J́",
              "Hub & Spoke", "HUB & SPOKE", "Ǆemal", "ΐ", "  Trailing  "]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = {r.t: r.k for r in df.select("t", unicode_lower(F.col("t")).alias("k")).collect()}
    assert got == {t: t.replace("Σ", "σ").lower() for t in titles}
    assert got["ΟΔΟΣ"] == "οδοσ" and got["İstanbul"] == "i̇stanbul"
