"""Document keys: where a page is filed.

A redirect is filed under the title it points to and an article under its
own title (one hop only; chains are not followed). The key is the lower-cased
target, so titles that differ only in case share one document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Capital letters whose lower case differs between locales in Java (Turkish,
# Azeri, Lithuanian), with their lower case under no locale. Mapping them
# first makes ``lower`` give the same result on every JVM.
LOCALE_SENSITIVE_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZÌÍĨĮ"
LOCALE_SENSITIVE_LOWER = "abcdefghijklmnopqrstuvwxyzìíĩį"
DOTTED_CAPITAL_I = "İ"
DOTTED_CAPITAL_I_LOWER = "i\u0307"


def unicode_lower(c: Column) -> Column:
    """Unicode full lower case without locale and without context rules.

    Spark's ``lower`` applies the full mappings (``İ`` becomes ``i`` plus a
    combining dot), but it follows the JVM's default locale, where Turkish
    lower-cases ``I`` to ``ı``, and it turns a word-final capital sigma into
    ``ς``. The letters a locale treats specially are mapped to their lower
    case under no locale first, and capital sigma to ``σ``, so a key never
    depends on the JVM's settings or on a letter's position.
    """
    fixed = F.translate(c, LOCALE_SENSITIVE_UPPER, LOCALE_SENSITIVE_LOWER)
    fixed = F.replace(fixed, F.lit(DOTTED_CAPITAL_I), F.lit(DOTTED_CAPITAL_I_LOWER))
    return F.lower(F.replace(fixed, F.lit("Σ"), F.lit("σ")))


def redirect_title(page_redirect: str = "redirect") -> Column:
    """The redirect target; null for an article and for a bare ``<redirect/>``."""
    return F.col(f"{page_redirect}._title")


def is_redirect(page_redirect: str = "redirect") -> Column:
    """A page is a redirect when its redirect element names a target."""
    return redirect_title(page_redirect).isNotNull()


def target_title(title: Column | None = None, redirect: Column | None = None) -> Column:
    """The title a page is filed under: its redirect target, else its own title."""
    title = F.col("title") if title is None else title
    redirect = redirect_title() if redirect is None else redirect
    return F.coalesce(redirect, title)


def doc_key_of(target: Column) -> Column:
    """The document key of a target title (untrimmed, no accent folding)."""
    return unicode_lower(target)
