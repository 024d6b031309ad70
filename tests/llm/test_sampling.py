"""A bounded sample equals the one drawn from all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from rangefit.llm.sampling import few_texts


def test_sample_is_that_of_all_rows(spark):
    rows = [(f"text {k} {'x' * (k % 7 == 0)}",) for k in range(3000)] + [(None,), ("text 1 ",), ("text 1 ",)]
    docs = spark.createDataFrame(rows, "text string")
    for telling in (None, F.col("text").endswith("x")):
        every = docs.where("text is not null") if telling is None else docs.where(telling)
        want = [r.text for r in every.orderBy(F.xxhash64("text"), "text").limit(40).collect()]
        assert few_texts(docs, "text", 40, telling) == want
    assert len(few_texts(docs, "text", 5000)) == 3002
    assert few_texts(docs.limit(0), "text", 5) == []
