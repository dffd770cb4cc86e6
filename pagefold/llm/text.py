"""Column helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
# Characters outside ASCII that lower() would change: capitals, title-case
# letters, letter numbers and circled letters.
_CASED_BEYOND_ASCII = r"[\p{Lu}\p{Lt}\p{Nl}\p{So}&&[^\x00-\x7F]]"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Inside a lambda an outer expression would be evaluated for every element;
    binding it as a lambda variable of its own avoids that.
    """
    return F.transform(F.array(value), use)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return (F.when(text.rlike(_CASED_BEYOND_ASCII),
                   F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
            .otherwise(F.lower(text)))


def split_words(text: Column, separators: str = BLANKS) -> Column:
    """The parts of ``text`` between runs of separators (null: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")
