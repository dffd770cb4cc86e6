"""Secrets in texts, with the parts of one credential linked.

Assigned passwords and tokens, access keys and long hex strings are reported
wherever they stand. Weaker candidates, such as a bare 40-character string, an
account name or an address, are common in harmless text; they are reported
only when a complementary part stands close by.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefold.session import shared_dir

SCOPE = 400     # characters between the starts of two parts of one credential
# Kinds in the order that breaks ties; the role each plays in a credential.
KINDS = {"assign": "secret", "access": "id", "hex": "secret",
         "key": "secret", "account": "id", "endpoint": "endpoint"}
STRONG = ("assign", "access", "hex")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_KEY = re.compile(r"(?<![A-Za-z0-9/+_-])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=_-])")
_ACCOUNT = re.compile(r"""(?:client|account|user)[_-]?(?:id|name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
                      re.IGNORECASE | re.ASCII)
_ENDPOINT = re.compile(r"""[A-Za-z][A-Za-z0-9+.-]*://[^\s"'<>]+""")


def find_parts(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every candidate, weak ones included.

    Weak candidates inside a strong one are left out.
    """
    if not text:
        return []
    lower = text.lower()
    strong = []
    if any(word in lower for word in _ASSIGN_WORDS):
        strong += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        strong += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    strong += [("hex", *m.span()) for m in _HEX.finditer(text)]
    weak = []
    if "client" in lower or "account" in lower or "user" in lower:
        weak += [("account", *m.span()) for m in _ACCOUNT.finditer(text)]
    if "://" in text:
        weak += [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]
    if weak or any(kind == "access" for kind, _, _ in strong):
        # Without another part nearby a bare key is never reported.
        weak += [("key", *m.span()) for m in _KEY.finditer(text)]
    if weak and strong:
        taken = sorted((a, z) for _, a, z in strong)
        weak = [w for w in weak if not any(a < w[2] and w[1] < z for a, z in taken)]
    return strong + weak


def _parts(text: Column) -> Column:
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": z} for k, a, z in find_parts(t)] for t in texts],
                         index=texts.index, dtype=object)
    return F.pandas_udf(find, "array<struct<kind:string,start:int,end:int>>")(text)


def scan_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``.

    ``spans`` holds ``(start, rank, kind, end)`` in code points, end exclusive,
    by start and then by the order of ``KINDS``. A weak candidate is reported if
    a part of another role starts within ``scope`` characters and one of the two
    is a secret. Null and empty texts have no spans; repeated rows and rows
    without an id are scanned like any other.
    """
    shared_dir(docs.sparkSession)
    ranks = F.create_map(*[F.lit(x) for kind, at in zip(KINDS, range(len(KINDS))) for x in (kind, at)])
    roles = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    scanned = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                          _parts(F.col("text")).alias("parts")).checkpoint()
    is_weak = ~F.col("kind").isin(*STRONG)
    parts = (scanned.where(F.exists("parts", lambda p: ~p["kind"].isin(*STRONG)))
             .select("row", F.explode("parts").alias("p")).select("row", "p.*")
             .withColumn("role", roles[F.col("kind")]))
    # Interval join: parts meet in cells one scope wide, each also in the next cells.
    cell = F.floor(F.col("start") / scope)
    weak = parts.where(is_weak).withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1)))
    other = parts.select("row", cell.alias("cell"), F.col("start").alias("at"), F.col("role").alias("with"))
    linked = (weak.join(other, ["row", "cell"])
              .where((F.abs(F.col("start") - F.col("at")) <= scope) & (F.col("role") != F.col("with"))
                     & ((F.col("role") == "secret") | (F.col("with") == "secret")))
              .groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("linked")))
    strong = F.filter("parts", lambda p: p["kind"].isin(*STRONG))
    spans = F.transform(F.concat(strong, F.coalesce("linked", F.filter("parts", lambda p: F.lit(False)))),
                        lambda p: F.struct(p["start"].alias("start"), ranks[p["kind"]].alias("rank"),
                                           p["kind"].alias("kind"), p["end"].alias("end")))
    return scanned.join(linked, "row", "left").select("doc_id", F.sort_array(spans).alias("spans"))
