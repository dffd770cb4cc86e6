"""Session defaults and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing, skew splitting and size-checked broadcast joins) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pagefold",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def grouped_listing(spark: SparkSession, tasks: int = 64) -> AbstractContextManager[None]:
    """List folders in at most ``tasks`` tasks; Spark would start one for each folder."""
    return setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or stage intermediate tables
    write below it, so every executor can reach the files and a lost executor
    never takes data with it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
        # A single-machine session has no shared storage to name; a private
        # scratch folder is then as good as any.
        path = tempfile.mkdtemp(prefix="pagefold-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below the shared folder for one run."""
    return f"{shared_dir(spark)}/pagefold-{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back, to cut its lineage in loops.

    checkpoint() would keep the planner's size estimate. Every join multiplies that
    estimate, so after some rounds it has millions of digits and planning never ends.
    Here it starts again from the size of the files.
    """
    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
