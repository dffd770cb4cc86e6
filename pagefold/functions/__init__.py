"""Column expressions shared by all jobs. Everything here stays JVM-side."""

from pagefold.functions.keys import (doc_key_of, is_redirect, redirect_title,
                                     target_title, unicode_lower)
from pagefold.functions.order import arrival_seq, phase_seq
from pagefold.functions.revisions import (blank_to_null, iso_utc_timestamp,
                                          last_revision)

__all__ = [
     "arrival_seq", "blank_to_null", "doc_key_of",
    "is_redirect", "iso_utc_timestamp", "last_revision",
    "phase_seq", "redirect_title", "target_title", "unicode_lower",
]
