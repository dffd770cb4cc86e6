"""Jobs that profile page records, stored articles and bulk replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagefold.operators import delivery, pages, profile, sketches
from pagefold.plans.merge_jobs import KEPT_PAGES_SQL
from pagefold.tables import read_pages, read_table


def namespace_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pages per namespace: what the main-namespace filter drops."""
    return profile.namespace_summary(read_pages(spark, folder))


def duplicate_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages delivered more than once, before they reach the merge."""
    return profile.duplicate_pages(read_pages(spark, folder))


def body_length_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Article body sizes per dump file."""
    return profile.body_length_summary(read_pages(spark, folder))


def hot_key_share(spark: SparkSession, folder: str) -> DataFrame:
    """The ten document keys holding the largest shares of page rows."""
    return profile.hot_key_share(pages.keyed_pages(read_pages(spark, folder), False))


def alias_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Document keys per band of distinct alias counts, to size lists and spot hubs."""
    return profile.alias_fanout(pages.keyed_pages(read_pages(spark, folder), False))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows arriving more than a day after the rest of their dump file."""
    return profile.late_arrivals(read_pages(spark, folder))


def typed_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Revision timestamps as real UTC timestamps, invalid text flagged."""
    return profile.typed_timestamps(read_pages(spark, folder))


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every revision of every page version as its own row."""
    return profile.revision_history(read_pages(spark, folder))


def stale_last_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Page versions whose last revision is not their newest."""
    return profile.stale_last_revision(read_pages(spark, folder))


def articles_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Stored articles per month of their revision timestamp."""
    return profile.articles_by_month(read_table(spark, folder, "prior_articles"))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct documents per dump file."""
    return sketches.approx_distinct_keys(pages.keyed_pages(read_pages(spark, folder), False))


def approx_top_aliased(spark: SparkSession, folder: str) -> DataFrame:
    """Targets drawing at least one percent of all redirect pages."""
    return sketches.top_aliased(read_pages(spark, folder))


def approx_body_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and tail quantiles of article body length."""
    return sketches.approx_body_quantiles(read_pages(spark, folder))


def approx_term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each stop-word candidate in article bodies."""
    return sketches.approx_term_frequency(read_pages(spark, folder),
                                          read_table(spark, folder, "stop_words"))


def delivery_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery counters per bulk request batch."""
    return delivery.delivery_by_batch(read_table(spark, folder, "bulk_replies"))


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Final delivery state per article."""
    return delivery.delivery_report(read_table(spark, folder, "bulk_replies"))


def retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Articles to resend in the next export."""
    return delivery.retry_queue(read_table(spark, folder, "bulk_replies"))


# Reference SQL (DuckDB) for the results above.
NAMESPACE_SUMMARY_SQL = """
SELECT ns, count(*) AS rows, count(DISTINCT page_id) AS pages,
       count(redirect._title) AS redirects, count(*) FILTER (WHERE title IS NULL) AS no_title
FROM page_records GROUP BY ns
"""

BODY_LENGTH_SUMMARY_SQL = """
WITH a AS (
  SELECT dump, CASE WHEN regexp_matches(revision[-1].text, '^\\s*$') THEN NULL
                    ELSE length(revision[-1].text) END AS chars
  FROM page_records WHERE ns = 0 AND redirect._title IS NULL)
SELECT dump, count(*) AS pages, count(*) FILTER (WHERE chars IS NULL) AS null_bodies,
       CAST(coalesce(sum(chars), 0) AS BIGINT) AS total_chars, CAST(max(chars) AS BIGINT) AS max_chars
FROM a GROUP BY dump
"""

LATE_ARRIVALS_SQL = """
WITH s AS (SELECT dump, min(arrived) AS start FROM page_records GROUP BY dump)
SELECT p.page_id, p.revision_id, p.dump,
       CAST(floor((epoch_us(p.arrived) - epoch_us(s.start)) / 1000000) AS BIGINT) AS delay_seconds
FROM page_records p JOIN s USING (dump)
WHERE epoch_us(p.arrived) - epoch_us(s.start) > 86400000000
"""

DUPLICATE_PAGES_SQL = """
SELECT page_id, count(*) AS rows,
       count(DISTINCT (page_id, title, ns, redirect, revision, revision_id, dump, arrived))
         AS distinct_rows,
       count(DISTINCT revision_id) AS versions, count(DISTINCT title) AS titles
FROM page_records GROUP BY page_id HAVING count(*) > 1
"""

HOT_KEY_SHARE_SQL = """
WITH kept AS (
  SELECT lower(replace(coalesce(redirect._title, title), 'İ', 'i' || chr(775))) AS doc_key
  FROM page_records WHERE ns = 0 AND coalesce(redirect._title, title) IS NOT NULL),
c AS (SELECT doc_key, count(*) AS rows FROM kept GROUP BY doc_key)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, doc_key) AS INTEGER) AS rank, doc_key, rows,
       rows / (SELECT count(*) FROM kept) AS share
FROM c ORDER BY rows DESC, doc_key LIMIT 10
"""

ARTICLES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, count(*) AS articles,
       count(body) AS with_body, avg(length(body)) AS avg_body_chars
FROM prior_articles WHERE has_article GROUP BY 1
"""

DELIVERY_BY_BATCH_SQL = """
WITH r AS (SELECT DISTINCT * FROM bulk_replies)
SELECT batch_no, count(*) AS items,
       count(*) FILTER (WHERE status IN (200, 201)) AS ok,
       count(*) FILTER (WHERE status IN (400, 409)) AS rejected,
       count(*) FILTER (WHERE status IN (429, 500, 503)) AS retryable,
       count(*) FILTER (WHERE status IS NULL) AS timed_out,
       count(*) FILTER (WHERE attempt > 1) AS retries,
       min(replied) AS first_reply, max(replied) AS last_reply
FROM r GROUP BY batch_no
"""

DELIVERY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM bulk_replies),
f AS (
  SELECT doc_key, count(DISTINCT reply_id) AS attempts,
         count(DISTINCT reply_id) FILTER (WHERE status IS NULL OR status NOT IN (200, 201))
           AS failures,
         arg_max({'s': status, 'e': error}, (attempt, replied, reply_id)) AS fin
  FROM r GROUP BY doc_key)
SELECT doc_key, attempts, failures, coalesce(fin.s IN (200, 201), false) AS delivered,
       fin.s AS final_status, fin.e AS final_error
FROM f
"""

RETRY_QUEUE_SQL = """
WITH r AS (SELECT DISTINCT * FROM bulk_replies),
f AS (
  SELECT doc_key, count(DISTINCT reply_id) AS attempts,
         arg_max({'s': status, 'e': error}, (attempt, replied, reply_id)) AS fin
  FROM r GROUP BY doc_key)
SELECT doc_key, fin.s AS status, fin.e AS error, attempts
FROM f WHERE fin.s IS NULL OR fin.s IN (429, 500, 503)
"""

ALIAS_FANOUT_SQL = "WITH" + KEPT_PAGES_SQL + """, per_key AS (
  SELECT doc_key, count(DISTINCT title) FILTER (WHERE rt IS NOT NULL) AS n
  FROM kept GROUP BY doc_key)
SELECT CASE WHEN n = 0 THEN '0' WHEN n = 1 THEN '1' WHEN n <= 10 THEN '2-10'
            WHEN n <= 100 THEN '11-100' ELSE '101+' END AS band,
       min(n) AS min_aliases, max(n) AS max_aliases, count(*) AS keys,
       CAST(sum(n) AS BIGINT) AS aliases
FROM per_key GROUP BY band
"""
