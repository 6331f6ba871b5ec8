"""Toxicity by a weighted lexicon, matched in one pass over the whole folded text.

Folding undoes disguises: accents and styled letters, letters of other scripts that look Latin, digits or signs
that stand for letters, and words spelled letter by letter. The lexicon holds stems that open a word. Stems,
weights and exception phrases are learned from labelled documents, in whatever languages these are. The sum of
weights is set against the text's length; matches inside an exception phrase do not count.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcohort.llm.batches import add_columns

#: Greek and Cyrillic letters, digits and signs by the Latin letter they are used for.
LOOKALIKES = {
    "a": "аα4@", "b": "вβ8", "c": "сϲ", "d": "ԁ", "e": "еε3", "g": "ɡ9", "h": "һ", "i": "іι1", "j": "ј", "k": "кκ",
    "l": "ӏ", "m": "м", "n": "п", "o": "оο0", "p": "рρ", "s": "ѕ5", "t": "тτ7", "u": "υ", "v": "ν", "x": "хχ", "y": "уγ",
}
FOLD = str.maketrans(
    {x: latin for latin, signs in LOOKALIKES.items() for x in signs}
    | dict.fromkeys("\t\n\r!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~«»„“”‘’¡¿…–—", " ")
    | dict.fromkeys("­​‌‍﻿")
)
#: Accents, once they are apart from their letters.
ACCENTS = dict.fromkeys(range(0x300, 0x370))
#: Three or more single letters with the same sign or space between them.
SPELLED = re.compile(r"\b\w([\W_])(?:\w\1)+\w\b")
#: Stems have this many letters.
LEAST, LONGEST = 4, 10


def fold(text: str | None) -> str:
    """Lower case, plain letters with their accents, signs as spaces, spelled words joined; a space before the first word."""
    plain = unicodedata.normalize("NFKC", text or "").lower()
    return " " + SPELLED.sub(lambda m: m[0].replace(m[1], ""), plain).translate(FOLD)


def _stems(word: str) -> list[str]:
    return [word[:k] for k in range(LEAST, min(LONGEST, len(word)) + 1)]


@dataclass
class ToxicityModel:
    """``weights`` by stem; ``middle``: the weight per length at which the score is 0.5."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ()
    middle: float = 0.05

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        found.add_word("\0", (1, 0.0))  # a matcher needs an entry
        for stem, weight in self.weights.items():
            found.add_word(f" {stem}", (len(stem), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase}", (len(phrase), 0.0))
        found.make_automaton()
        return found

    def density(self, text: str | None, matcher: ahocorasick.Automaton) -> float:
        """The summed weights over the square root of the number of words.

        Accents part words in many languages, and disguise them in others: the text is judged with and without them.
        """
        folded = fold(text)
        found = self._density(folded, matcher)
        if folded.isascii():
            return found
        return max(found, self._density(unicodedata.normalize("NFD", folded).translate(ACCENTS), matcher))

    def _density(self, folded: str, matcher: ahocorasick.Automaton) -> float:
        hits, free = [], -1
        for end, (length, weight) in matcher.iter(folded):
            hits.append((end - length + 1, -length, weight))
        total = 0.0
        for start, length, weight in sorted(hits):  # at one place, the longest entry comes first
            if start >= free:
                total += weight
                free = start - length
        return total / math.sqrt(10 + folded.count(" ")) if total else 0.0

    def score(self, density: float) -> float:
        return density / (density + self.middle)


def fit(sample: DataFrame) -> ToxicityModel:
    """Learn stems, weights and exception phrases from ``sample`` (``label`` 1 or 0, ``text``), which must be bounded.

    Texts are counted in tasks; only stems and numbers reach the driver. A stem is taken up if chance would
    explain it less than once in a hundred fits. Near copies of a text count as one there, so that
    they do not make its words toxic. A phrase of two words around a stem is an exception if clean documents
    hold it and toxic ones do not, again beyond chance. Without both labels nothing is learned, and all texts score 0.
    """
    rows = sample.where(F.col("label").isin(0, 1)).dropna().distinct().cache()
    try:
        sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
        n, m = sizes.get(1, 0), sizes.get(0, 0)
        if not n or not m:
            return ToxicityModel()
        counts = {r.stem: (r.toxic, r.clean) for r in _stem_counts(rows).where("toxic >= 5").collect()}
        telling = _telling(counts, n, m)
        uses = _uses(rows, set(telling)).cache()
        try:
            # Near copies share the surroundings of a stem's use with the smallest hash, so they count once together.
            places = uses.groupBy("stem", "label", "number").agg(F.min(F.xxhash64("previous", "word", "next")).alias("place"))
            apart = places.groupBy("stem").agg(*[
                F.count_distinct(F.when(F.col("label") == k, F.col("place"))).alias(name) for k, name in ((1, "toxic"), (0, "clean"))
            ])
            evidence = {r.stem: _evidence(r.toxic, r.clean, n, m) for r in apart.where("toxic >= 5").collect()}
            chosen: dict[str, float] = {}
            for s in sorted(evidence, key=lambda s: (-evidence[s], -len(s), s)):
                if evidence[s] >= _bound(counts) and not any(s.startswith(c) or c.startswith(s) for c in chosen):
                    chosen[s] = telling[s]
            model = ToxicityModel(chosen, _exceptions(uses.where(F.col("stem").isin(*chosen)), counts) if chosen else ())
        finally:
            uses.unpersist()
        found = _densities(rows, model, "text", ["label"]).select("density", "label").collect()
        model.middle = _parting(sorted((r.density, r.label) for r in found), model.middle)
        return model
    finally:
        rows.unpersist()


def _stem_counts(rows: DataFrame) -> DataFrame:
    """By stem, the number of toxic and of clean texts that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[label].update({s for w in set(fold(text.as_py()).split()) for s in _stems(w)})
        stems = list(held[0] | held[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), *(pa.array([held[k][s] for s in stems], pa.int64()) for k in (1, 0))],
            names=["stem", "toxic", "clean"],
        )

    parts = rows.select(F.col("label").cast("int"), "text").mapInArrow(run, "stem string, toxic bigint, clean bigint")
    return parts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _telling(counts: dict[str, tuple[int, int]], n: int, m: int) -> dict[str, float]:
    """Weights of the stems that toxic texts hold far more often than clean ones."""
    weights = {s: math.log((t + 0.5) / (n + 1)) - math.log((c + 0.5) / (m + 1)) for s, (t, c) in counts.items()}
    return {s: w for s, w in weights.items() if w >= 2 and _evidence(*counts[s], n, m) >= _bound(counts)}


def _bound(counts: dict[str, tuple[int, int]]) -> float:
    """The evidence that chance gives to any of the stems once in a hundred fits."""
    return math.log(100 * max(1, len(counts)))


def _evidence(toxic: int, clean: int, n: int, m: int) -> float:
    """Nats by which a stem's share of toxic texts departs from that of all texts; 0 if it is lower."""
    p, q = toxic / (toxic + clean), n / (n + m)
    return 0.0 if p <= q else (toxic + clean) * (p * math.log(p / q) + ((1 - p) * math.log((1 - p) / (1 - q)) if p < 1 else 0.0))


def _uses(rows: DataFrame, stems: set[str]) -> DataFrame:
    """Each use of a stem: its text's label and number, and the word with its neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for label, number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = ["", *fold(text.as_py()).split(), ""]
                found += {
                    (label, number, s, *words[i - 1 : i + 2])
                    for i, w in enumerate(words) for s in _stems(w) if s in stems
                }
            columns = zip(*found) if found else [[]] * 6
            types = [pa.int32(), pa.int64(), *[pa.string()] * 4]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["label", "number", "stem", "previous", "word", "next"]
            )

    numbered = rows.select(F.col("label").cast("int"), F.xxhash64("text").alias("number"), "text")
    return numbered.mapInArrow(run, "label int, number bigint, stem string, previous string, word string, next string")


def _exceptions(uses: DataFrame, counts: dict[str, tuple[int, int]]) -> tuple[str, ...]:
    """Phrases that only clean texts hold, too often for chance given how toxic their stem is."""
    phrases = uses.select(
        "stem", "label", "number",
        F.explode(F.array(
            F.when(F.col("next") != "", F.concat_ws(" ", "word", "next")),
            F.when(F.col("previous") != "", F.concat_ws(" ", "previous", "word")),
        )).alias("phrase"),
    ).dropna()
    found = phrases.groupBy("stem", "phrase").agg(
        F.count_distinct(F.when(F.col("label") == 0, F.col("number"))).alias("clean"), F.max("label").alias("toxic")
    ).where("toxic = 0 and clean >= 3").collect()

    def beyond_chance(stem: str, clean: int) -> bool:
        toxic, other = counts[stem]
        return clean * math.log((toxic + other + 1) / (other + 0.5)) >= math.log(100 * len(found))

    return tuple(sorted({r.phrase for r in found if beyond_chance(r.stem, r.clean)}))


def _parting(found: list[tuple[float, int]], default: float) -> float:
    """The middle between the two neighbouring densities that part the labels best."""
    above = [(d, k) for d, k in found if d > 0]
    if not above:
        return default
    wrong = best = sum(k == 0 for _, k in above)
    middle = above[0][0] / 2
    for i, (d, k) in enumerate(above):
        wrong += 1 if k else -1
        following = above[i + 1][0] if i + 1 < len(above) else d
        if wrong < best and (following > d or i + 1 == len(above)):
            best, middle = wrong, (d + following) / 2
    return middle


def _densities(
    docs: DataFrame, model: ToxicityModel, text_col: str, keep: list[str] | None, name: str = "density",
    judge: Callable[[float], float] = float,
) -> DataFrame:
    def make():
        matcher = model.matcher()
        return lambda texts: [pa.array([judge(model.density(t.as_py(), matcher)) for t in texts], pa.float64())]

    return add_columns(docs, text_col, f"{name} double", make, keep)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, 0 to 1; null and empty texts score 0."""
    return _densities(docs, model, text_col, keep, "score", model.score)
