"""Jobs of ``(spark, folder)`` that apply each operator to a folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefold.llm import (
    fill_middle, language_id, license_scan, line_dedup, near_dedup, piece_encoding, quality_ledger, secret_scan,
    sharding, source_mix, top_products, vector_dedup)
from pagefold.session import new_work_dir
from pagefold.tables import read_table


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document, from a stored ledger."""
    ledger = quality_ledger.store_ledger(read_table(spark, folder, "documents"), new_work_dir(spark, "quality-ledger"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_ledger.passes(quality_ledger.LENGTH_AND_REPEATS)).alias("base_failed"),
        quality_ledger.passes(quality_ledger.STANDARD).alias("kept"), "fail_bits",
        quality_ledger.sole_rule(quality_ledger.STANDARD).alias("sole_rule"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices found in every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def line_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines repeated across documents are gone."""
    kept = line_dedup.dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a mix of the sources, weighted by the root of their sizes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return source_mix.interleave(docs)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards near equal in bytes, with equal texts in one shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).alias("bytes"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("same_text"))
    placed = sharding.shard_documents(docs, F.col("bytes"), F.col("same_text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings that carry the same label."""
    return vector_dedup.near_vectors(read_table(spark, folder, "embeddings"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document and whether it is the one to keep."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.learn(docs.where(~held_out))
    guessed = language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return guessed.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def piece_digests(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    model = piece_encoding.read_model(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return piece_encoding.encode_pieces(docs, model, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the certain ones, all spans."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.STRONG))
    return found.select("doc_id", *[count(kind) for kind in secret_scan.STRONG],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts and order of every document's parts, with digests of the result and of the text it gives back."""
    moved = fill_middle.fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    restored = fill_middle.restore_text(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others.

    Embeddings are rounded down to 64ths, which makes the products whole numbers.
    """
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"),
        F.forall("embedding", lambda x: F.abs(x) < float("inf")).alias("finite")).where("finite")
    found = top_products.top_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))
    return found.withColumn("score", F.col("score").cast("long"))
