"""Delivery reports from bulk-endpoint replies.

A reply log holds one row per item reply; some replies are logged twice as
identical rows, and failed items are retried in later rows. The final reply
of an item is the one with the greatest ``(attempt, replied, reply_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = (200, 201)
REJECTED = (400, 409)
RETRYABLE = (429, 500, 503)


def unique_replies(replies: DataFrame) -> DataFrame:
    """Drop replies logged more than once (rows repeated whole)."""
    return replies.distinct()


def _is_ok(status: Column) -> Column:
    return status.isin(*OK)


def delivery_by_batch(replies: DataFrame) -> DataFrame:
    """Delivery counters per request batch."""
    status = F.col("status")
    return unique_replies(replies).groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(_is_ok(status)).alias("ok"),
        F.count_if(status.isin(*REJECTED)).alias("rejected"),
        F.count_if(status.isin(*RETRYABLE)).alias("retryable"),
        F.count_if(status.isNull()).alias("timed_out"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.min("replied").alias("first_reply"),
        F.max("replied").alias("last_reply"),
    )


def final_replies(replies: DataFrame) -> DataFrame:
    """Per document: its final reply, distinct replies and failed replies."""
    status = F.col("status")
    order = F.struct("attempt", "replied", "reply_id")
    failed = status.isNull() | ~_is_ok(status)
    return unique_replies(replies).groupBy("doc_key").agg(
        F.max_by(F.struct("status", "error"), order).alias("final"),
        F.count_distinct("reply_id").alias("attempts"),
        F.count_distinct(F.when(failed, F.col("reply_id"))).alias("failures"),
    )


def delivery_report(replies: DataFrame) -> DataFrame:
    """Whether each document was finally delivered, and why not."""
    fin = final_replies(replies)
    return fin.select(
        "doc_key", "attempts", "failures",
        F.coalesce(_is_ok(F.col("final.status")), F.lit(False)).alias("delivered"),
        F.col("final.status").alias("final_status"),
        F.col("final.error").alias("final_error"),
    )


def retry_queue(replies: DataFrame) -> DataFrame:
    """Documents whose final reply failed in a way worth resending.

    Timeouts and throttling or server errors are retried; rejections (400,
    409) are permanent and left out.
    """
    fin = final_replies(replies)
    status = F.col("final.status")
    return fin.where(status.isNull() | status.isin(*RETRYABLE)).select(
        "doc_key", status.alias("status"), F.col("final.error").alias("error"), "attempts")
