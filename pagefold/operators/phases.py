"""Load phases: which pages each pass of a load takes.

``simultaneous`` takes every page, ``redirects`` only redirects and ``full``
only non-redirects. A load runs a comma-separated list of phases in order.
Requested loads are checked before anything runs, so an unknown phase name
is rejected up front instead of failing part-way through a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefold.operators.joins import bounded_broadcast
from pagefold.operators.pages import PHASES

# Requested runs are a small control table; their phase rows are broadcast
# when there are at most this many.
MAX_PLAN_ROWS = 1_000_000


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def plan_runs(load_runs: DataFrame) -> DataFrame:
    """Parse each requested run: ``run_id, phase_list, lists_mode, valid``."""
    names = F.transform(F.split(F.col("phases"), ","), _strip)
    allowed = F.array(*[F.lit(p) for p in PHASES])
    all_known = F.forall(names, lambda n: F.array_contains(allowed, n))
    phase_list = F.when(F.col("phases").isNotNull() & all_known, names)
    mode = F.lower(_strip(F.col("lists")))
    lists_mode = (F.when(F.col("lists").isNull(), F.lit("distinct"))
                  .when(mode.isin("distinct", "raw"), mode))
    planned = load_runs.select("run_id", phase_list.alias("phase_list"),
                               lists_mode.alias("lists_mode"))
    return planned.withColumn("valid", F.col("phase_list").isNotNull()
                              & F.col("lists_mode").isNotNull())


def require_valid_runs(plan: DataFrame) -> None:
    """Raise ``ValueError`` if a run's phases or list mode are invalid.

    The message names the first such run and their number; the rows of
    :func:`plan_runs` that are not ``valid`` are the full list.
    """
    n, first = plan.where(~F.col("valid")).agg(F.count(F.lit(1)), F.min("run_id")).first()
    if n:
        raise ValueError(f"{n} load runs have an unknown phase or list mode, the first is run {first}")


def run_phases(plan: DataFrame) -> DataFrame:
    """``run_id, phase_pos, phase`` for every valid run."""
    ok = plan.where(F.col("phase_list").isNotNull())
    return ok.select("run_id", F.posexplode("phase_list").alias("i", "phase")).select(
        "run_id", (F.col("i") + 1).cast("int").alias("phase_pos"), "phase")


def filter_phase(pages: DataFrame, load_runs: DataFrame, strict: bool = False) -> DataFrame:
    """Main-namespace pages each phase of each valid run takes.

    Every page is tagged with the two phases that can take it (``simultaneous``
    and ``redirects`` or ``full``), so matching runs is an equi-join against
    the broadcast plan rather than a nested loop.
    """
    plan = plan_runs(load_runs)
    if strict:
        require_valid_runs(plan)
    phases = bounded_broadcast(run_phases(plan), MAX_PLAN_ROWS)
    main = pages.where(F.col("ns") == 0)
    kind = F.when(F.col("redirect._title").isNotNull(), F.lit("redirects")).otherwise(F.lit("full"))
    tagged = main.select("page_id", "revision_id",
                         F.explode(F.array(F.lit("simultaneous"), kind)).alias("phase"))
    return tagged.join(phases, "phase").select("run_id", "phase_pos", "phase",
                                               "page_id", "revision_id")
