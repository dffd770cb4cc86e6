"""Jobs over page records that explain or perform the per-key merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefold.operators import merge, pages
from pagefold.tables import read_pages


def _kept(spark: SparkSession, folder: str, with_content: bool = True) -> DataFrame:
    return pages.keyed_pages(read_pages(spark, folder), with_content)


def most_aliased_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Which articles have the most aliases: title, distinct aliases, body length."""
    return merge.most_aliased(_kept(spark, folder))


def stub_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that only redirects point to, so their document has no text."""
    return merge.stub_documents(_kept(spark, folder, with_content=False))


def case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose titles differ only in case, and the spelling that wins."""
    return merge.case_collisions(_kept(spark, folder, with_content=False))


def build_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The merged documents of one simultaneous load in raw list mode."""
    return merge.build_articles(_kept(spark, folder), lists="raw")


def collect_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Alias titles per key."""
    return merge.collect_redirects(_kept(spark, folder, with_content=False))


def collect_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Autocomplete inputs per key and the label fixed by the first page."""
    return merge.collect_suggestions(_kept(spark, folder, with_content=False))


def last_article_wins(spark: SparkSession, folder: str) -> DataFrame:
    """The article whose content each key keeps."""
    return merge.last_article_wins(_kept(spark, folder))


def document_key(spark: SparkSession, folder: str) -> DataFrame:
    """How many pages and spellings meet under each lower-cased key."""
    return merge.document_key_counts(_kept(spark, folder, with_content=False))


def resolve_target(spark: SparkSession, folder: str) -> DataFrame:
    """The title each main-namespace page is filed under (one hop)."""
    return pages.resolve_target(pages.filter_namespace(read_pages(spark, folder)))


def filter_namespace(spark: SparkSession, folder: str) -> DataFrame:
    """Main-namespace page rows."""
    kept = pages.filter_namespace(read_pages(spark, folder))
    return kept.select("page_id", "revision_id", "title",
                       F.col("redirect._title").alias("redirect_title"))


def extract_redirect(spark: SparkSession, folder: str) -> DataFrame:
    """Redirect target and flag of every page row."""
    return pages.extract_redirect(read_pages(spark, folder))


def extract_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Content fields of the last revision of every page row."""
    return pages.extract_revision(read_pages(spark, folder))


def page_updates(spark: SparkSession, folder: str) -> DataFrame:
    """One change record per kept page with the seed document it would create."""
    return pages.page_updates(read_pages(spark, folder))


def phased_load(spark: SparkSession, folder: str, phases: str = "full,redirects") -> DataFrame:
    """What an ordered multi-pass load files under each key, from one scan."""
    names = pages.parse_phases(phases)
    return merge.phased_summary(_kept(spark, folder, with_content=False), names)


def raw_list_reload(spark: SparkSession, folder: str) -> DataFrame:
    """How raw lists grow when the same pages load twice."""
    return merge.raw_list_growth(_kept(spark, folder, with_content=False))


# Reference SQL (DuckDB) for the results above, over tables registered under
# their names. ``İ`` is expanded first so DuckDB's lower() gives the full
# Unicode lower case the library uses.
KEPT_PAGES_SQL = """
kept AS (
  SELECT *, redirect._title AS rt, coalesce(redirect._title, title) AS target,
         lower(replace(coalesce(redirect._title, title), 'İ', 'i' || chr(775))) AS doc_key,
         (arrived, page_id, revision_id) AS seq
  FROM page_records
  WHERE ns = 0 AND coalesce(redirect._title, title) IS NOT NULL)
"""

MOST_ALIASED_ARTICLES_SQL = "WITH" + KEPT_PAGES_SQL + """
SELECT doc_key,
       coalesce(arg_max(title, seq) FILTER (WHERE rt IS NULL), arg_min(target, seq)) AS doc_title,
       count(DISTINCT title) FILTER (WHERE rt IS NOT NULL) AS n_redirects,
       CAST(length((arg_max({'t': revision[-1].text}, seq) FILTER (WHERE rt IS NULL)).t)
            AS BIGINT) AS body_chars
FROM kept GROUP BY doc_key
"""

STUB_DOCUMENTS_SQL = "WITH" + KEPT_PAGES_SQL + """
SELECT doc_key, arg_min(target, seq) AS title, count(*) AS n_redirect_pages,
       coalesce(bool_or(lower(replace(title, 'İ', 'i' || chr(775))) = doc_key), false)
         AS self_loop
FROM kept GROUP BY doc_key HAVING bool_and(rt IS NOT NULL)
"""

CASE_COLLISIONS_SQL = "WITH" + KEPT_PAGES_SQL + """
SELECT doc_key, list_sort(list(DISTINCT title)) AS titles, arg_max(title, seq) AS winner,
       count(*) AS n_pages
FROM kept WHERE rt IS NULL GROUP BY doc_key HAVING count(DISTINCT title) >= 2
"""

COLLECT_REDIRECTS_SQL = "WITH" + KEPT_PAGES_SQL + """
SELECT doc_key,
       coalesce(list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)), [])
         AS redirects,
       count(*) AS n_redirect_pages
FROM kept WHERE rt IS NOT NULL GROUP BY doc_key
"""

COLLECT_SUGGESTIONS_SQL = "WITH" + KEPT_PAGES_SQL + """
SELECT doc_key,
       coalesce(list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)), []) AS input,
       arg_min(target, seq) AS output,
       1 + count(*) FILTER (WHERE rt IS NOT NULL) + 2 * count(*) FILTER (WHERE rt IS NULL)
         AS n_inputs_raw
FROM kept GROUP BY doc_key
"""

LAST_ARTICLE_WINS_SQL = "WITH" + KEPT_PAGES_SQL + """, w AS (
  SELECT doc_key, count(*) AS n_articles,
         arg_max({'page_id': page_id, 'revision_id': revision_id, 'title': title,
                  'ts': revision[-1].timestamp, 'format': revision[-1].format,
                  'text': revision[-1].text}, seq) AS w
  FROM kept WHERE rt IS NULL GROUP BY doc_key)
SELECT doc_key, w.page_id, w.revision_id, w.title, w.ts, w.format,
       CASE WHEN regexp_matches(w.text, '^\\s*$') THEN NULL ELSE w.text END AS body, n_articles
FROM w
"""

DOCUMENT_KEY_SQL = "WITH" + KEPT_PAGES_SQL + """
SELECT doc_key, count(*) AS n_pages, count(DISTINCT target) AS n_spellings
FROM kept GROUP BY doc_key
"""

RESOLVE_TARGET_SQL = """
SELECT page_id, revision_id, title, coalesce(redirect._title, title) AS target_title
FROM page_records WHERE ns = 0
"""

FILTER_NAMESPACE_SQL = """
SELECT page_id, revision_id, title, redirect._title AS redirect_title
FROM page_records WHERE ns = 0
"""

EXTRACT_REDIRECT_SQL = """
SELECT page_id, revision_id, redirect._title AS redirect_title,
       redirect._title IS NOT NULL AS is_redirect
FROM page_records
"""

EXTRACT_REVISION_SQL = """
SELECT page_id, revision_id, CAST(coalesce(len(revision), 0) AS INTEGER) AS n_revisions,
       revision[-1].timestamp AS ts, revision[-1].format AS format,
       CASE WHEN regexp_matches(revision[-1].text, '^\\s*$') THEN NULL
            ELSE revision[-1].text END AS body
FROM page_records
"""

RAW_LIST_RELOAD_SQL = "WITH" + KEPT_PAGES_SQL + """, k AS (
  SELECT doc_key, arg_min(rt IS NOT NULL, seq) AS first_red,
         count(*) FILTER (WHERE rt IS NOT NULL) AS n_red,
         count(*) FILTER (WHERE rt IS NULL) AS n_art
  FROM kept GROUP BY doc_key)
SELECT doc_key, n_red + CASE WHEN first_red THEN 1 ELSE 0 END AS redirects_after_1,
       2 * n_red + CASE WHEN first_red THEN 1 ELSE 0 END AS redirects_after_2,
       1 + n_red + 2 * n_art AS inputs_after_1, 1 + 2 * n_red + 4 * n_art AS inputs_after_2,
       true AS distinct_same
FROM k
"""


def redirect_text_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Redirect pages whose wikitext target disagrees with their redirect element."""
    return pages.redirect_text_mismatch(read_pages(spark, folder))
