"""A few rows to learn from, without sending many to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that may leave the tasks for each row wanted.
SPARE = 4


def few_texts(rows: DataFrame, column: str, wanted: int, telling: Column | None = None) -> list[str]:
    """The ``wanted`` texts with the least hashes, of those that are ``telling``; all if there are fewer.

    Only a share of the hashes is looked at first, so that about ``SPARE * wanted`` texts at most
    reach the driver however many tasks there are. The share grows until enough texts are found.
    """
    texts = rows.where(F.col(column).isNotNull()).select(F.col(column).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    share = min(1.0, SPARE * wanted / max(rows.count(), 1))
    while True:
        few = texts if share == 1 else texts.where(F.col("hash") < int((share - 0.5) * 2**64))
        few = few if telling is None else few.where(telling)
        found = few.orderBy("hash", "text").limit(wanted).collect()
        if len(found) == wanted or share == 1:
            return [r["text"] for r in found]
        share = min(1.0, SPARE * share)
