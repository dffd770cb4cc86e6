"""Reading the named tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def utc_timestamps(df: DataFrame) -> DataFrame:
    """Read zone-less timestamp columns as UTC instants (``TIMESTAMP``).

    Stored tables keep UTC wall-clock times without a zone; the library works
    with instants so that time arithmetic and windows do not depend on how a
    file was written, nor on the session's time zone.
    """
    cols = [F.concat(F.col(f.name).cast("string"), F.lit("Z")).cast("timestamp").alias(f.name)
            if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet in ``folder``."""
    return utc_timestamps(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The page records of a folder: one row per ``<page>`` a parser handed over."""
    return read_table(spark, folder, "page_records")
