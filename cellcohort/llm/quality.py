"""Document quality learned from preferences: a Bradley-Terry model over measures of the whole text.

Each labelled good document is set against some bad ones. The probability that the first is preferred is
the logistic function of the difference of the two scores, and a score is a weighted sum of
measures, so the weights come from a logistic regression without intercept on differences of measures.
The cut between good and bad is a quantile of the sample's scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from cellcohort.llm.batches import add_columns

KINDS = np.zeros(256, np.int64)  # of a UTF-8 byte: 0 lower case, 1 upper case, 2 digit, 3 space, 4 comma or stop, 5 other sign, 6 beyond ASCII
KINDS[:] = [
    1 if 65 <= b <= 90 else 0 if 97 <= b <= 122 else 2 if 48 <= b <= 57 else 3 if b <= 32 else 4 if b in b",." else
    6 if b > 127 else 5 for b in range(256)
]


def measures(text: str | None) -> np.ndarray:
    """What a text looks like: shares of kinds of characters, and how much its words and lines repeat."""
    text = text or ""
    words, lines = text.split(), [x for x in text.split("\n") if x]
    n = max(1, len(words))
    data = np.frombuffer(text.encode(), np.uint8)
    kinds = np.bincount(KINDS[data], minlength=7) / max(1, len(data))
    return np.array([
        *kinds[1:],
        len(set(words)) / n,
        len(set(zip(words, words[1:], words[2:], strict=False))) / n,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        sum(not w[-1].isalnum() and w[-1] not in ".,;:?!" for w in words) / n,
        len(set(lines)) / max(1, len(lines)),
        np.log1p(len(text) / n),
        np.log1p(n) / 10,
        n < 5,
    ])


@dataclass(frozen=True)
class QualityModel:
    """``cut`` is the score at which a document counts as good with probability ``at_cut``."""

    weights: np.ndarray
    cut: float
    at_cut: float

    def probability(self, rows: np.ndarray | list[np.ndarray]) -> np.ndarray:
        odds = np.log(self.at_cut / (1 - self.at_cut)) + np.asarray(rows) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(sample: DataFrame, at_cut: float = 0.3, rivals: int = 4, seed: int = 0) -> QualityModel:
    """Learn from ``sample`` (``label`` 1 for good, 0 for bad; ``text``), which must be bounded.

    Every good document meets ``rivals`` bad ones. With one kind of label only, every document gets
    that label's side of the cut.
    """
    def make():
        return lambda texts: [pa.array([measures(t).tolist() for t in texts.to_pylist()], pa.list_(pa.float64()))]

    rows = add_columns(sample, "text", "measures array<double>", make, keep=["label"]).collect()
    good, bad = (np.array([r.measures for r in rows if r.label == k]) for k in (1, 0))
    if not len(good) or not len(bad):
        return QualityModel(np.zeros(len(measures(""))), -1.0 if len(good) else 1.0, at_cut)
    scale = np.concatenate([good, bad]).std(axis=0) + 1e-3
    draw = np.random.default_rng(seed)
    first, second = np.repeat(good, rivals, axis=0), bad[draw.integers(0, len(bad), rivals * len(good))]
    pairs = [(float(k), Vectors.dense(sign * d)) for d in (first - second) / scale for k, sign in ((1, 1), (0, -1))]
    frame = sample.sparkSession.createDataFrame(pairs, ["label", "features"]).coalesce(4)
    weights = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=50).fit(frame).coefficients.toArray() / scale
    scores = [np.sort(x @ weights) for x in (good, bad)]
    # The quantile of good scores up to which fewer good documents are lost than bad ones let through.
    shares = np.linspace(0, 1, 401)
    cuts = np.quantile(scores[0], shares)
    let_through = 1 - np.searchsorted(scores[1], cuts) / len(bad)
    cut = cuts[np.argmin(shares + let_through)]
    below = scores[1][scores[1] < cut]
    # Between the two labels' neighbouring scores, so that unseen documents have room on both sides.
    return QualityModel(weights, float((cut + below[-1]) / 2 if len(below) else cut), at_cut)


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that a document is good; null counts as empty."""

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            return [pa.array(model.probability(np.array([measures(t) for t in texts.to_pylist()])))]

        return compute

    return add_columns(docs, text_col, "score double", make, keep)
