"""Language identification in two steps: the family first, then the language within it.

Both steps decide by linear support vector machines, one for each pair of classes, over the shares
of a text's byte sequences. Related languages are told apart by machines that saw nothing else.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.llm.batches import add_columns

#: Language families by ISO 639-1 code; a language without an entry is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
#: A letter, or a word character that may be one: numerals such as "²" count as word characters as well.
LETTER = re.compile(r"[^\W\d_]")
BUCKETS = 4096
#: Lower-case letters and bytes beyond ASCII stand for themselves, all else for a space.
LETTERS = np.array([b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)


def has_letter(text_col: str = "text") -> Column:
    """Whether a text has a letter; false for a null text."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def family(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def shares(text: str | None) -> np.ndarray:
    """The shares of hashed sequences of three and four bytes in the whole lower-cased text."""
    b = LETTERS[np.frombuffer(f"  {(text or '').lower()}  ".encode(), np.uint8)]
    three = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16
    grams = np.concatenate([three, three | b[3:] << 24])
    return np.bincount((grams * np.uint32(2654435761)) >> 20, minlength=BUCKETS) / len(grams)


@dataclass(frozen=True)
class PairwiseMachines:
    """One linear machine per pair of ``classes``; positive margins speak for the pair's first."""

    classes: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    def decide(self, row: np.ndarray) -> tuple[str, float]:
        """The class with most votes (ties: the larger sum of margins) and its confidence, 0.5 to 1."""
        votes = dict.fromkeys(self.classes, 0.0)
        for (a, b), margin in zip(combinations(self.classes, 2), row @ self.weights + self.offsets):
            side = 1 / (1 + np.exp(-np.clip(2 * margin, -30, 30)))
            votes[a] += (margin > 0) + side / 1e3
            votes[b] += (margin <= 0) + (1 - side) / 1e3
        best = max(votes, key=votes.get)
        rivals = len(self.classes) - 1
        return best, (votes[best] % 1 * 1e3 / rivals if rivals else 1.0)


def _machines(sample: DataFrame, column: str, classes: list[str]) -> PairwiseMachines:
    found = []
    for a, b in combinations(classes, 2):
        rows = sample.where(F.col(column).isin(a, b)).select(
            (F.col(column) == a).cast("double").alias("label"), "features"
        )
        found.append(LinearSVC(regParam=1e-3, maxIter=20, standardization=False).fit(rows))
    return PairwiseMachines(
        classes,
        np.array([m.coefficients.toArray() for m in found]).T.reshape(BUCKETS, -1),
        np.array([m.intercept for m in found]),
    )


@dataclass(frozen=True)
class LanguageModel:
    families: PairwiseMachines
    members: dict[str, PairwiseMachines]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(m[0].isalpha() for m in LETTER.finditer(text)) or not self.families.classes:
            return UNKNOWN, 0.0
        row = shares(text) * SCALE
        group, sure = self.families.decide(row)
        language, within = self.members[group].decide(row)
        return language, float(sure * within)


#: Shares are small; scaled, the machines' regularisation suits them.
SCALE = 100.0
#: The sample is small, and each step of a fit is a job over it.
FIT_PARTITIONS = 4


def fit(sample: DataFrame) -> LanguageModel:
    """Learn from ``sample`` (``label``: the language; ``text``), which must be bounded."""

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            # One flat array of all rows' shares; a Python number for each would take eight times the memory.
            flat = np.empty((len(texts), BUCKETS), np.float32)
            for row, text in zip(flat, texts):
                row[:] = shares(text.as_py()) * SCALE
            return [pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * BUCKETS, flat.ravel())]

        return compute

    rows = add_columns(sample, "text", "shares array<float>", make, keep=["label"]).select(
        "label", array_to_vector(F.col("shares").cast("array<double>")).alias("features")
    ).coalesce(FIT_PARTITIONS).cache()
    try:
        languages = sorted(r.label for r in rows.select("label").distinct().collect())
        groups = sorted({family(x) for x in languages})
        names = [F.lit(x) for n in languages for x in (n, family(n))] or [F.lit(""), F.lit("")]
        by_family = rows.withColumn("family", F.create_map(*names)[F.col("label")])
        return LanguageModel(
            _machines(by_family, "family", groups),
            {g: _machines(rows, "label", [x for x in languages if family(x) == g]) for g in groups},
        )
    finally:
        rows.unpersist()


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); null texts and texts without a letter are ``und``."""

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            found = [model.predict(t) for t in texts.to_pylist()]
            return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

        return compute

    return add_columns(docs, text_col, "lang_pred string, score double", make, keep)
