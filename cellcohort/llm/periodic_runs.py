"""Periodic runs: stretches of a text that repeat the same words over and over.

Two places of a document that share their next words, but neither the word before nor the one after those, are a
maximal pair. If the shared words reach over several times the distance between the places, the pair is a
run: it starts at the first place, its period is the distance, and nothing can extend it. Maximal pairs meet in the
tree of a suffix array's LCP intervals, which is walked from the leaves up. Each interval hands on its places in lists by the word
before them. Places of one list never form a pair, and among the others only neighbours can be close enough.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellcohort.llm.batches import add_columns
from cellcohort.llm.hashing import Stretches, mix

#: ASCII white space parts words.
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _suffix_order(words: np.ndarray) -> np.ndarray:
    """The places of ``words``, ordered by what follows them, by sorting twice as many words in each round."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.append(True, words[order[1:]] != words[order[:-1]])
    rank = np.full(n + 1, -1)  # the first place in the order of a suffix's group; the end comes before all words
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    tied, step = order[~(new & np.append(new[1:], True))], 1
    while len(tied):
        group = rank[tied]
        key = group * (n + 1) + rank[np.minimum(tied + step, n)] + 1
        by_key = np.argsort(key, kind="stable")
        tied, key, group = tied[by_key], key[by_key], group[by_key]
        new, first = np.append(True, key[1:] != key[:-1]), np.append(True, group[1:] != group[:-1])
        at = np.arange(len(tied))
        rank[tied] = group + at[new][np.cumsum(new) - 1] - at[first][np.cumsum(first) - 1]
        tied, step = tied[~(new & np.append(new[1:], True))], 2 * step
    found = np.empty(n, np.int64)
    found[rank[:n]] = np.arange(n)
    return found


def _shared_words(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from places ``a`` on equal those from places ``b`` on."""
    stretches, length = Stretches(words), np.zeros(len(a), np.int64)
    for step in 1 << np.arange(int(len(words)).bit_length())[::-1]:
        inside = np.flatnonzero(np.maximum(a, b) + length + step <= len(words))
        x, y = a[inside] + length[inside], b[inside] + length[inside]
        length[inside] += step * (stretches.between(x, x + step) == stretches.between(y, y + step))
    return length


@dataclass
class _Interval:
    """Places in ascending order, and the word before them; -1 if they have different ones."""

    before: int
    places: list[int]


def _close_pairs(order: list[int], shared: list[int], before: list[int], least: int, repeats: int) -> list[tuple[int, int, int]]:
    """Maximal pairs (place, distance, shared words) that share at least ``repeats`` times their distance.

    ``shared`` holds the words that each place of ``order`` shares with the one ahead of it.
    """
    found: list[tuple[int, int, int]] = []

    def joined(a: _Interval, b: _Interval, length: int) -> _Interval:
        large, small = (a, b) if len(a.places) >= len(b.places) else (b, a)
        if large.before != small.before or large.before < 0:
            for place in small.places:
                k = bisect_left(large.places, place)
                for near in large.places[max(0, k - 1) : k + 1]:
                    if repeats * abs(near - place) <= length and before[near] != before[place]:
                        found.append((min(near, place), abs(near - place), length))
            if large.before != small.before:
                large.before = -1
        if large.places[-1] < small.places[0]:
            large.places += small.places
        elif 16 * len(small.places) < len(large.places):
            for place in small.places:
                insort(large.places, place)
        else:
            large.places = sorted(large.places + small.places)
        return large

    opened: list[tuple[int, _Interval]] = []
    last: _Interval | None = None
    for place, length in zip([*order, 0], [*shared, 0]):
        while opened and opened[-1][0] > length:
            inner, interval = opened.pop()
            last = joined(interval, last, inner)
        if length >= least:
            if opened and opened[-1][0] == length:
                last = joined(opened.pop()[1], last, length)
            opened.append((length, last))
        elif opened:
            opened.clear()
        last = _Interval(before[place], [place])
    return found


def find_runs(words: np.ndarray, repeats: int = 4, least_words: int = 6) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words`` (64-bit hashes), by start and then period.

    A run has at least ``least_words`` words and ``repeats`` times its period, which is its smallest one.
    """
    nothing = np.empty((0, 3), np.int64)
    #: What the two places of a run share at least, whatever its period.
    least = min(max((repeats - 1) * q, least_words - q) for q in range(1, least_words + 1))
    grams = Stretches(words).of_length(least)
    by_gram = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[by_gram[1:]] == grams[by_gram[:-1]])
    if not len(same):
        return nothing
    near = np.full(len(words), len(words))
    for side in (0, 1):
        at = by_gram[same + side]
        near[at] = np.minimum(near[at], by_gram[same + 1] - by_gram[same])

    order = _suffix_order(words)
    order = order[near[order] < len(words)]
    shared = np.append(0, _shared_words(words, order[1:], order[:-1]))
    # A place whose next words recur only far away is in no run.
    kept = np.flatnonzero((repeats - 1) * near[order] <= np.maximum(shared, np.append(shared[1:], 0)))
    if not len(kept):
        return nothing
    shared = np.minimum.reduceat(shared, np.append(0, kept[:-1] + 1))
    shared[0] = 0
    numbers = np.unique(words, return_inverse=True)[1]
    before = np.append(len(words), numbers[:-1]).tolist()
    pairs = np.array(_close_pairs(order[kept].tolist(), shared.tolist(), before, least, repeats - 1), np.int64).reshape(-1, 3)
    runs = np.column_stack([pairs[:, 0], pairs[:, 1] + pairs[:, 2], pairs[:, 1]])
    runs = runs[runs[:, 1] >= least_words]
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]  # by start, length and period; a multiple of a period gives the same stretch
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, different in each text, and the number of words up to each text's end."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    edge = np.diff(SPACE[data].view(np.int8))
    starts, ends = np.flatnonzero(edge < 0) + 1, np.flatnonzero(edge > 0) + 1
    text_ends = np.searchsorted(starts, np.cumsum([1 + len(t) for t in texts]))
    text = np.repeat(np.arange(1, len(texts) + 1, dtype=np.uint64), np.diff(text_ends, prepend=0))
    return mix(Stretches(data).between(starts, ends) ^ mix(text)), text_ends


def collapse_runs(
    docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, repeats: int = 4, least_words: int = 6
) -> DataFrame:
    """``docs`` with the ``runs`` of each whole text and the text ``collapsed`` to one period of each run.

    Runs are given by their first word's number from 0, their length and their smallest period in words, by start and
    then period; runs may overlap. ``collapsed`` holds the remaining words with one space between them. Null and blank texts have no
    runs and collapse to ''. Columns of ``docs`` with these names are replaced.
    """

    def make():
        def compute(values: pa.Array) -> list[pa.Array]:
            texts = [t or b"" for t in values.cast(pa.binary()).to_pylist()]
            hashes, ends = _word_hashes(texts)
            runs = find_runs(hashes, repeats, least_words)
            text = np.searchsorted(ends, runs[:, 0], side="right")
            first = np.append(0, ends)[text]
            words = [t.split() for t in texts]
            for k in np.unique(text).tolist():
                spare = np.zeros(len(words[k]) + 1, np.int64)
                for start, length, period in (runs[text == k] - [first[text == k][0], 0, 0]).tolist():
                    spare[start + period] += 1
                    spare[start + length] -= 1
                words[k] = [w for w, gone in zip(words[k], np.cumsum(spare).tolist()) if not gone]
            columns = [pa.array(c) for c in (runs - np.column_stack([first, 0 * first, 0 * first])).T.copy()]
            offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
            return [
                pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
                pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string()),
            ]

        return compute

    return add_columns(docs, text_col, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", make, keep)
