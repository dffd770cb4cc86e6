"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most JSON text of a broadcast table; its rows take a few times as much memory.
MAX_BYTES = 200_000_000


def fits(side: DataFrame, max_rows: int, max_bytes: int = MAX_BYTES) -> bool:
    """Whether ``side`` holds at most ``max_rows`` rows and ``max_bytes`` of JSON text.

    Reads at most one row more than that.
    """
    size = F.octet_length(F.to_json(F.struct(*side.columns)))
    rows, taken = side.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= max_rows and (taken or 0) <= max_bytes


def bounded_broadcast(side: DataFrame, max_rows: int, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Hint a broadcast of ``side`` only when it is small in rows and bytes (see :func:`fits`).

    Beyond the bounds the side is returned unhinted, so Spark plans a shuffle
    join (or broadcasts it anyway if adaptive execution measures it small
    enough).
    """
    if fits(side, max_rows, max_bytes):
        return F.broadcast(side)
    return side
