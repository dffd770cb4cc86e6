"""Turns the documents of a folder into token ids for training.

``STAGES`` run in order. Each takes ``(spark, docs, sf_dir)``; what it returns is
written as Parquet in the shared folder and read back as the next stage's
``docs``. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagefold.llm import language_id, line_dedup, near_dedup, piece_encoding, source_mix
from pagefold.session import new_work_dir
from pagefold.tables import read_table

TEXTS_PER_BATCH = 500
BYTES_PER_BATCH = 8 << 20


def _pass_few_texts(spark: SparkSession) -> None:
    """Let Spark hand texts to Python in small batches, so that long ones fit into an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a recognisable language and fill in missing labels.

    With too few labels to learn from, only texts without letters are dropped.
    """
    _pass_few_texts(spark)
    model = language_id.learn(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model)
    kept = found.where(F.col("lang_pred") != language_id.UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line shared between documents only in the first of them."""
    kept = line_dedup.dedup_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    _pass_few_texts(spark)
    gone = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents so that any stretch holds the sources by target weight."""
    placed = source_mix.interleave(docs)
    return placed.repartitionByRange("place").sortWithinPartitions("place").select(docs.columns)


def number_as_written(docs: DataFrame) -> DataFrame:
    """Add ``place``: 0, 1, 2, ... in the order in which Spark wrote the rows of ``docs``.

    Reading does not keep that order, as Spark starts with the largest files.
    """
    rows = docs.select(*docs.columns, F.col("_metadata.file_name").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    # A longer name of the same part has a higher file number.
    part = F.regexp_extract("_file", r"^part-(\d+)", 1).try_cast("long")
    order = Window.orderBy(part, F.length("_file"), "_file")
    files = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("_file").alias("_name"), (F.sum("_n").over(order) - F.col("_n")).alias("_before"))
    return rows.join(F.broadcast(files), F.col("_file") == F.col("_name")).select(
        *docs.columns, (F.col("_before") + F.col("_row")).alias("place"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number and the document's place in the mix."""
    _pass_few_texts(spark)
    model = piece_encoding.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = piece_encoding.encode_pieces(
        number_as_written(docs).select("doc_id", "source", "lang", "place", "text"), model)
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near-duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
