"""pagefold: turn MediaWiki XML dumps into search-ready tables with Spark.

The library is a set of ``DataFrame -> DataFrame`` steps that compose with
``df.transform``:

* ``sources``    scan dump files in parallel and parse ``<page>`` elements.
* ``functions``  column expressions shared by every step (keys, revisions, terms).
* ``operators``  page filters, the per-key merge, redirect graphs, profiles,
  delivery reports and the search tables derived from stored articles.
* ``sinks``      versioned article tables and bulk-export files.
* ``streaming``  Structured Streaming loads and per-batch statistics.
* ``plans``      whole jobs that read named tables from a folder and return the
  result of one analysis.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
