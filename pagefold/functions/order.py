"""Arrival order of page records.

Merging is order dependent: the last article wins and the first page fixes
the autocomplete label. Order is a sortable struct so it can drive
``max_by``/``min_by`` and ``array_sort`` without a global sort. Title and
target break the remaining ties; rows equal in all of these are in practice
exact copies, for which the choice does not matter. The order never reads
revision text, so jobs that need no content never scan it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def arrival_seq() -> Column:
    """Order of page records: ``(arrived, page_id, revision_id)`` plus tie-breakers."""
    return F.struct(
        F.col("arrived").alias("arrived"),
        F.col("page_id").alias("page_id"),
        F.col("revision_id").alias("revision_id"),
        F.col("title").alias("tie_title"),
        F.col("redirect._title").alias("tie_redirect"),
    )


def phase_seq(phase_pos: Column) -> Column:
    """Order of a multi-phase load: phase position first, then arrival order."""
    return F.struct(phase_pos.alias("phase_pos"), arrival_seq().alias("arrival"))
