"""Tables stored between the rounds of a loop."""

from __future__ import annotations

from pagefold.session import stored


def test_stored_rows_stay_and_size_estimates_do_not_pile_up(spark):
    df = spark.range(20)
    for _ in range(5):
        df = df.join(df.select("id"), "id").transform(stored)
    assert sorted(r.id for r in df.collect()) == list(range(20))
    assert len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 9
    assert stored(df.where("id < 0")).schema == df.schema
