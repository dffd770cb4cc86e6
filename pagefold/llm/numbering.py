"""Gapless row numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CELL = 20_000
MIN_CELLS = 256


def number_within(df: DataFrame, group: str, by: str, name: str, rows: int) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group`` (nulls form one group).

    Groups may hold any share of the ``rows`` of ``df``: each is dealt over
    cells by a hash of ``by``, rows are numbered inside their cell, and running
    totals of the cells' counts give the offsets. Rows with equal ``by`` share
    a cell and get different numbers.
    """
    cells = max(MIN_CELLS, -(-rows // ROWS_PER_CELL))
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(by), F.lit(cells)))
    counts = dealt.groupBy(F.col(group).alias("_group"), F.col("_cell").alias("_at")).agg(
        F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_group").orderBy("_at")
    offsets = counts.withColumn("_offset", F.sum("_n").over(before) - F.col("_n")).drop("_n")
    inside = Window.partitionBy(group, "_cell").orderBy(by)
    numbered = dealt.withColumn("_row", F.row_number().over(inside) - 1)
    same = numbered[group].eqNullSafe(offsets["_group"]) & (numbered["_cell"] == offsets["_at"])
    return (numbered.join(offsets, same)
            .select(*df.columns, (F.col("_offset") + F.col("_row")).alias(name)))
