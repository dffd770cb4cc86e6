"""Revision fields of a page.

A page's content is taken from the last ``<revision>`` element in file order,
which is not always the newest one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text form of a revision timestamp, read as UTC.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def last_revision(revisions: Column | None = None) -> Column:
    """The last element of the revision list; null when the list is null or empty."""
    revisions = F.col("revision") if revisions is None else revisions
    return F.try_element_at(revisions, F.lit(-1))


def blank_to_null(c: Column) -> Column:
    """Empty or whitespace-only text becomes null; other text is kept exactly."""
    return F.when(~c.rlike(r"(?U)^\s*$"), c)


def iso_utc_timestamp(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` text as a UTC timestamp; anything else is null.

    The strict parser rejects impossible dates such as February 30.
    """
    return F.when(text.rlike(ISO_UTC_PATTERN),
                  F.try_to_timestamp(text, F.lit(ISO_UTC_FORMAT)))
