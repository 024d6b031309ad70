"""Quality scores from a naive Bayes support vector machine over character n-grams.

Each text is the set of its hashed byte n-grams, plus one indicator for how often a word follows
itself. An indicator weighs the log of how much commoner it is among good texts than among bad
ones; a linear model with hinge loss is then fitted on these scaled indicators by dual coordinate
descent, and its margins are mapped to 0..1.

The model is fitted on at most ``MAX_EXAMPLES`` labelled texts, drawn by a hash of their id, so
fitting costs the same at every corpus size. Scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangefit.llm.words import word_hashes

MAX_EXAMPLES = 6000
THRESHOLD = 0.3

_BITS = 17
_ORDERS = (1, 2, 3)
#: Slots after those of the n-grams: eighths of the word pairs that repeat one word.
_ECHOES = 9
_SLOTS = (1 << _BITS) + _ECHOES
_SLICE = 1 << 20


def text_grams(text: str | None) -> np.ndarray:
    """The distinct indicator slots of a text, ascending; empty for null or empty text."""
    if not text:
        return np.empty(0, np.int64)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    seen = np.zeros(_SLOTS, bool)
    for start in range(0, len(data), _SLICE):
        part = data[start : start + _SLICE + max(_ORDERS) - 1].astype(np.uint32)
        run = np.zeros(len(part), np.uint32)
        for order in range(1, max(_ORDERS) + 1):
            run = run[: len(part) - order + 1] * np.uint32(257) + part[order - 1 :] + np.uint32(1)
            if order in _ORDERS and len(run):
                seen[(run * np.uint32(2654435761)) >> np.uint32(32 - _BITS)] = True
    words = word_hashes(text)
    if len(words) > 1:
        echoes = int(np.ceil(8 * np.mean(words[1:] == words[:-1])))
        seen[(1 << _BITS) + echoes] = True
    return np.flatnonzero(seen)


@dataclass
class QualityModel:
    """Weights per n-gram slot, the slots' log-count ratios, and the margin-to-score mapping."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, grams: np.ndarray) -> float:
        norm = float(np.sqrt(np.square(self.ratios[grams]).sum())) if len(grams) else 0.0
        return (float(self.weights[grams].sum()) / norm if norm else 0.0) + self.bias

    def score(self, text: str | None) -> float:
        at = self.slope * self.margin(text_grams(text)) + self.shift
        return float(1.0 / (1.0 + np.exp(-np.clip(at, -30, 30))))


def fit(texts: list[str], good: list[bool], passes: int = 12, cost: float = 4.0) -> QualityModel:
    """Fit on labelled texts. With one class only, every text scores that class's share."""
    grams = [text_grams(t) for t in texts]
    y = np.where(np.asarray(good, bool), 1.0, -1.0)
    size = _SLOTS
    share = float((np.sum(y > 0) + 1) / (len(y) + 2))
    prior = float(np.log(share / (1 - share)))
    if not len(y) or abs(y.sum()) == len(y):
        return QualityModel(np.zeros(size), np.zeros(size), 0.0, 0.0, prior)
    counts = {s: np.ones(size) for s in (1.0, -1.0)}
    for g, label in zip(grams, y, strict=True):
        counts[label][g] += 1
    ratios = np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())
    rows = []
    for g in grams:
        x = ratios[g]
        norm = np.sqrt(np.square(x).sum())
        rows.append(x / norm if norm else x)

    order = np.random.default_rng(7).permutation(len(y))
    held = order[: max(1, len(y) // 5)]
    weights, bias = _descend(grams, rows, y, order[len(held) :], passes, cost, size)
    margins = np.array([weights[grams[i]] @ rows[i] + bias for i in held])
    slope, shift = _calibrate(margins, y[held] > 0, prior)
    weights, bias = _descend(grams, rows, y, order, passes, cost, size)
    return QualityModel(weights * ratios, ratios, bias, slope, shift)


def _descend(grams, rows, y, order, passes, cost, size) -> tuple[np.ndarray, float]:
    """Dual coordinate descent on the hinge loss; rarer classes cost more, so both count alike."""
    weights, bias = np.zeros(size), 0.0
    alpha = np.zeros(len(y))
    good = max(1, int(np.sum(y[order] > 0)))
    bad = max(1, len(order) - good)
    limit = {1.0: cost * len(order) / (2 * good), -1.0: cost * len(order) / (2 * bad)}
    rng = np.random.default_rng(11)
    for _ in range(passes):
        for i in rng.permutation(order):
            gap = y[i] * (weights[grams[i]] @ rows[i] + bias) - 1.0
            new = min(max(alpha[i] - gap / 2.0, 0.0), limit[y[i]])  # rows and bias have length 1
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                weights[grams[i]] += step * rows[i]
                bias += step
                alpha[i] = new
    return weights, bias


def _calibrate(margins: np.ndarray, good: np.ndarray, prior: float) -> tuple[float, float]:
    """Logistic fit of labels on margins, by Newton steps with a weak pull to slope 1."""
    at = np.array([1.0, prior])
    x = np.column_stack([margins, np.ones(len(margins))])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        pull = 0.1 * (at - np.array([1.0, prior]))
        hess = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        at = at - np.linalg.solve(hess, x.T @ (p - good) + pull)
    return float(max(at[0], 1e-3)), float(at[1])


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int = MAX_EXAMPLES) -> pd.DataFrame:
    """Up to ``limit`` (text, quality) rows, chosen by a hash of the id.

    Ids labelled both ways, and rows without an id or a label, teach nothing and are left out.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .where(F.col("quality") == F.col("other"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
        .select("doc_id", "quality")
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # an id may recur in the documents; one of its texts is enough
    rows = texts.orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).limit(limit)
    return rows.select("text", "quality").toPandas()


def train(docs: DataFrame, labels: DataFrame, limit: int = MAX_EXAMPLES) -> QualityModel:
    """Fit a model on documents(doc_id, text) and labels(doc_id, quality 0 or 1)."""
    rows = labelled_texts(docs, labels, limit)
    return fit([t or "" for t in rows["text"]], [q == 1 for q in rows["quality"]])


def score_texts(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """Score every row: the columns ``keep`` (default doc_id), then score and predicted.

    ``predicted`` is 1 from a score of 0.3 up. Null and empty texts get the score of an empty
    text; repeated rows are scored alike.
    """
    names = keep or ["doc_id"]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*names, F.col("text").alias("_scored_text"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[: len(names)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[names].copy()
            out["score"] = [shared.value.score(t) for t in batch["_scored_text"]]
            out["predicted"] = (out["score"] >= THRESHOLD).astype("int32")
            yield out

    return rows.mapInPandas(run, f"{types}, score double, predicted int")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents predicted good, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) >= THRESHOLD for t in texts], dtype=bool)

    return docs.where(good("text"))
