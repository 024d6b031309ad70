"""Document fingerprints: every hashed five-word run below a fixed fraction of the hash range.

The retained share is fixed, so a longer text has a longer fingerprint. Fingerprints of parts
merge by union, and a short text's containment in a very long one is as measurable as the
likeness of equals.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangefit.llm.words import shingle_hashes, word_hashes

#: One run in so many is retained.
SCALE = 4

FOLLOWED_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def sketch(text: str | None, scale: int = SCALE) -> np.ndarray:
    """The distinct retained hashes, ascending, by their upper 32 bits."""
    runs = shingle_hashes(word_hashes(text))
    kept = runs[runs < np.uint64((1 << 64) // scale)]
    return np.unique((kept >> np.uint64(32)).astype(np.uint32))


def encode(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode("ascii")


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def merge(*sketches: np.ndarray) -> np.ndarray:
    """The sketch of several texts together."""
    return np.unique(np.concatenate(sketches)) if sketches else np.empty(0, np.uint32)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of runs that two texts have in common; 0 if neither retains any."""
    common = _common(a, b)
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 0.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of a's runs that b has too; 0 if a retains none."""
    return _common(a, b) / len(a) if len(a) else 0.0


def edited_text(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(doc_id: int | None, text: str, following: str) -> tuple:
    edited = edited_text(text, following)
    own, changed, other = sketch(text), sketch(edited), sketch(following)
    return (
        doc_id,
        len(text),
        hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
        encode(own),
        encode(changed),
        1.0 if edited == text else likeness(own, changed),
        1.0 if following == text else likeness(own, other),
    )


def fingerprint_with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every document and its half-edited text, and compare it with both.

    The next document is that of the next larger doc_id, and after the last the first. Rows that
    share a doc_id follow one another in order of their text; rows without one come first. Null
    text counts as empty.

    The texts are shuffled once, into ranges of doc_id. The first document of each range is also
    sent to the range before, so a document and the next are always in one task.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    shares = [k / parts for k in range(parts)]
    starts = docs.agg(F.min(place), F.percentile_approx(place, shares, 100 * parts)).first()
    if starts[0] is None:
        return spark.createDataFrame([], FOLLOWED_SCHEMA)
    first = F.array(*[F.lit(x) for x in sorted({starts[0], *starts[1]})])
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), place.alias("at")
    )
    rows = rows.withColumn("part", F.size(F.filter(first, lambda x: x <= F.col("at"))) - 1)
    own = F.struct("part", F.lit(0).alias("ahead"))
    before = F.struct(
        F.pmod(F.col("part") - 1, F.size(first)).alias("part"), F.lit(1).alias("ahead")
    )
    starts_part = F.array_contains(first, F.col("at"))
    sent = rows.withColumn(
        "to", F.explode(F.when(starts_part, F.array(own, before)).otherwise(F.array(own)))
    ).select("doc_id", "text", "at", "to.part", "to.ahead")
    sent = sent.repartition(parts, "part").sortWithinPartitions("part", "ahead", "at", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            out = []
            ids = batch["doc_id"].astype("object").where(batch["doc_id"].notna(), None)
            for doc_id, text, ahead in zip(ids, batch["text"], batch["ahead"], strict=True):
                if waiting is not None:
                    out.append(_compare(*waiting, text))
                waiting = None if ahead else (doc_id, text)
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in FOLLOWED_SCHEMA.split(", ")])
            yield frame.astype({"doc_id": "Int64"})

    return sent.mapInPandas(run, FOLLOWED_SCHEMA)
