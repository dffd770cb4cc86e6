"""License notices found by diagonal voting.

Each document position whose two-word gram also stands in a notice votes for
the diagonal ``document position - notice position``. A notice copied word for
word puts all its votes on one diagonal; inserted or dropped words move the
rest to a neighbouring one. Votes are summed per diagonal and neighbours merged.
Where that gives enough votes, the span is verified: only different grams of the
notice, met in the notice's order, count towards its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagefold.llm.text import let, split_words

# Short phrases that name a license; every word must stand in place.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
# Longer notices, as the licenses have them in their text or suggest them for file
# headers; a few words may differ. The two versions of the GPL header differ in one
# word, so a text may get both labels.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("mit-grant", "released under the mit license"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy "
                 "of this software and associated documentation files the software to deal in the software "
                 "without restriction including without limitation the rights to use copy modify merge publish "
                 "distribute sublicense and or sell copies of the software and to permit persons to whom the "
                 "software is furnished to do so"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy "
                 "of this software and associated documentation files"),
    ("isc-text", "permission to use copy modify and or distribute this software for any purpose with or without "
                 "fee is hereby granted provided that the above copyright notice and this permission notice appear "
                 "in all copies"),
    ("bsd-text", "redistribution and use in source and binary forms with or without "
                 "modification are permitted provided that the following conditions are met"),
    ("bsd-3-text", "neither the name of the copyright holder nor the names of its contributors may be used to "
                   "endorse or promote products derived from this software without specific prior written permission"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the "
                   "license at http www apache org licenses license 2 0"),
    ("gpl-2.0-or-later", "you can redistribute it and or modify it under the terms of the gnu general public license as "
                         "published by the free software foundation either version 2 of the license or at your "
                         "option any later version"),
    ("gpl-3.0-or-later", "you can redistribute it and or modify it under the terms of the gnu general public license as "
                         "published by the free software foundation either version 3 of the license or at your "
                         "option any later version"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as "
             "published by the free software foundation"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as "
             "published by the free software foundation"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl-2.0", "made available under the terms of the eclipse public license 2 0"),
    ("zlib-text", "permission is granted to anyone to use this software for any purpose including commercial "
                  "applications and to alter it and redistribute it freely subject to the following restrictions"),
    ("boost-text", "permission is hereby granted free of charge to any person or organization obtaining a copy of "
                   "the software and accompanying documentation covered by this license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "to the extent possible under law the author has waived all copyright and related or neighboring "
                "rights to this work"),
    ("cc-by-4.0", "licensed under cc by 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
]
MIN_SHARE = 0.9     # share of a notice's grams that must stand behind a span
MAX_SHIFT = 2       # words inserted or dropped between merged diagonals
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_END = -1           # gram that marks the end of every document


def _words(text: Column) -> Column:
    # Notices are plain ASCII, so lower-casing other letters too changes no
    # match, except for the Kelvin sign, whose lower case is an ASCII k.
    return split_words(F.lower(F.replace(text, F.lit("K"), F.lit("ĸ"))), _SEPARATORS)


def _grams(words: Column) -> Column:
    """Hash of each word with the next one; the last has no next word."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                      lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def _index(spark: SparkSession, phrases: list[tuple[str, str]],
           notices: list[tuple[str, str]]) -> DataFrame:
    """Notice positions by gram; one row per word of the notices, so a bounded table."""
    rows = [F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"),
                     F.lit(i < len(phrases)).alias("exact"), F.lit(text).alias("text"))
            for i, (label, text) in enumerate([*phrases, *notices])]
    texts = spark.range(1).select(F.explode(F.array(*rows)).alias("t")).select("t.*")
    placed = texts.select("notice", "label", "exact", F.size(_words(F.col("text"))).alias("size"),
                          F.posexplode(_grams(_words(F.col("text")))).alias("at", "gram"))
    ends = spark.range(1).select(
        F.lit(-1).alias("notice"), F.lit(None).cast("string").alias("label"),
        F.lit(False).alias("exact"), F.lit(0).alias("size"), F.lit(0).alias("at"),
        F.lit(_END).cast("long").alias("gram"))
    return placed.where(F.col("gram").isNotNull()).unionByName(ends)


def _verified(votes: Column, size: Column) -> Column:
    """Places ``(n, first, end)`` where ``n`` grams of a notice follow each other in its order.

    ``votes`` are ``(pos, at)`` by position. A chain of votes rises in both and
    moves by at most ``MAX_SHIFT`` diagonals a step. Of chains that overlap, the
    longest is kept; those below ``MIN_SHARE`` are left out.
    """
    def longest(open_: Column, vote: Column) -> Column:
        """The longest chain that ends with ``vote``."""
        before = F.filter(open_, lambda c: (
            (c["pos"] < vote["pos"]) & (c["at"] < vote["at"])
            & (F.abs(vote["pos"] - vote["at"] - c["pos"] + c["at"]) <= MAX_SHIFT)))
        best = F.array_max(F.transform(before, lambda c: F.struct(c["n"].alias("n"), c["first"].alias("first"))))
        return let(best, lambda b: F.struct(
            vote["pos"].alias("pos"), vote["at"].alias("at"), (F.coalesce(b["n"], F.lit(0)) + 1).alias("n"),
            F.coalesce(b["first"], vote["pos"]).alias("first")))

    def keep(found: Column, chain: Column) -> Column:
        span = F.struct(chain["n"].alias("n"), chain["first"].alias("first"), (chain["pos"] + 2).alias("end"))
        last = F.try_element_at(found, F.lit(-1))
        apart = last.isNull() | (last["end"] <= chain["first"])
        return (F.when(chain["n"] < MIN_SHARE * (size - 1), found)
                .when(apart, F.array_append(found, span))
                .when(chain["n"] > last["n"], F.array_append(F.slice(found, 1, F.size(found) - 1), span))
                .otherwise(found))

    def step(state: Column, vote: Column) -> Column:
        return let(longest(state["open"], vote), lambda chain: F.struct(
            F.array_append(F.filter(state["open"], lambda c: c["pos"] >= vote["pos"] - size - MAX_SHIFT), chain)
            .alias("open"), keep(state["found"], chain).alias("found")))

    start = F.struct(F.array().cast("array<struct<pos:int,at:int,n:int,first:int>>").alias("open"),
                     F.array().cast("array<struct<n:int,first:int,end:int>>").alias("found"))
    return F.aggregate(votes, start, step, lambda s: s["found"])


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """License phrases and notices of every document, one row per input row.

    ``docs`` needs ``doc_id`` and ``text``. Result: ``doc_id``, ``n_words``,
    ``n_base`` (places of a phrase), ``first_word`` and ``last_word`` (their
    smallest and largest start, null without any), ``base_labels``, ``labels``
    (notices included; sorted, comma-joined, empty without any), ``score`` (the
    largest share of a phrase or notice found) and ``spans``
    (``label, first_word, end_word, share``). A null text counts as empty.

    The texts are read once and never shuffled: only votes are, together with
    one end mark per document that also carries its word count.
    """
    spark = docs.sparkSession
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                        _words(F.col("text")).alias("words"))
    grams = words.select("row", "doc_id", F.posexplode(
        F.concat(_grams(F.col("words")), F.array(F.lit(_END).cast("long")))).alias("pos", "gram"))
    votes = (grams.join(F.broadcast(_index(spark, phrases, notices)), "gram")
             .select("row", "doc_id", "notice", "label", "exact", "size", "pos",
                     (F.col("pos") - F.col("at")).alias("diagonal"))
             .repartition("row"))
    lines = votes.groupBy("row", "doc_id", "notice", "label", "exact", "size", "diagonal").agg(
        F.count(F.lit(1)).alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last"),
        F.collect_list(F.when(~F.col("exact"), F.struct("pos", (F.col("pos") - F.col("diagonal")).alias("at")))).alias("places"))
    order = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.when(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > MAX_SHIFT), 1)
    runs = lines.withColumn("_new", F.coalesce(apart, F.lit(0))).withColumn(
        "run", F.sum("_new").over(order))
    spans = runs.groupBy("row", "doc_id", "notice", "label", "exact", "size", "run").agg(
        F.sum("votes").alias("votes"), F.min("first").alias("first"),
        (F.max("last") + 2).alias("end"), F.min("diagonal").alias("diagonal"),
        F.flatten(F.collect_list("places")).alias("places"))
    whole = F.array(F.struct(F.col("votes").cast("int").alias("n"), "first", "end"))
    enough = F.col("votes") >= MIN_SHARE * (F.col("size") - 1)
    # The end mark and phrases, which lie on one diagonal, need no verification.
    checked = (F.when(F.col("exact") | (F.col("notice") < 0), whole)
               .when(enough, _verified(F.array_sort("places"), F.col("size"))))
    spans = spans.withColumn("_span", F.explode(checked)).select(
        "row", "doc_id", "notice", "label", "exact", "size", "diagonal",
        F.col("_span.n").alias("votes"), "_span.first", "_span.end")
    share = F.least(F.lit(1.0), F.col("votes") / (F.col("size") - 1))
    spans = spans.withColumn("share", F.when(F.col("notice") >= 0, share))
    found = (F.col("notice") >= 0) & (F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(MIN_SHARE))
    base = found & F.col("exact")
    joined = lambda keep: F.array_join(F.array_sort(F.collect_set(F.when(keep, F.col("label")))), ",")
    span = F.struct("first", "end", "label", "share")
    return spans.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("notice") < 0, F.col("diagonal"))).cast("long").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(found, span))).alias("spans")).drop("row")
