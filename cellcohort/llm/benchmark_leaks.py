"""Finding benchmark items inside training documents.

The items are indexed by word with BM25 weights, in blocks that know the largest weight each word has in
them. Every passage of every document is a query. Each item's weights are divided by its own full
score, so a passage's score says which share of the item it holds, and one threshold fits all items.
Block-max WAND skips the items and blocks that cannot reach it. What is retrieved is then verified: the
question by its five-word sequences, the answer by its words in order.

Words are runs of letters and digits; in scripts written without spaces, every character is a word.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcohort.llm.batches import add_columns, quoted
from cellcohort.llm.hashing import Stretches, mix
from cellcohort.session import work_dir

#: Blocks of scripts without spaces between words: Thai, Lao, Myanmar, Khmer, Tai, Javanese, kana, and Han characters.
UNSPACED = [
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x3005, 0x3007), (0x3040, 0x312F),
    (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF),
]
#: A sentence that ends before the item's last sentence, or the line before its last line.
LAST_SENTENCE = re.compile(r"(?s)^(.*\w.*?(?:[.?!:]\s+|\n))(\s*\S.*)$")
K1, B = 1.2, 0.75
SHINGLE = 5
TEXTS_AT_ONCE = 50


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: 0 between words, 1 in a word, 2 for a word of its own; and a hash."""
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        c = chr(code)
        # Accents and vowel signs belong to their letters; variation selectors follow symbols as well.
        if c.isalnum() or c == "_" or unicodedata.category(c) in ("Mn", "Mc") and not (0xFE00 <= code <= 0xFE0F or code >= 0xE0100):
            kinds[code] = 1
    for first, last in UNSPACED:
        kinds[first : last + 1] *= 2
    return kinds, mix(np.arange(1, 0x110001, dtype=np.uint64))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and end of each word."""
    kinds = np.concatenate([[0], _characters()[0][codes], [0]])
    edge = (kinds[1:] != kinds[:-1]) | (kinds[1:] == 2)
    return np.flatnonzero(edge[:-1] & (kinds[1:-1] > 0)), np.flatnonzero(edge[1:] & (kinds[1:-1] > 0)) + 1


def words(text: str | None) -> list[str]:
    text = (text or "").lower()
    return [text[a:b] for a, b in zip(*(x.tolist() for x in _spans(_codes(text))))]


def question_and_answer(text: str) -> tuple[str, str]:
    """An item given as one text: its last sentence is the answer; a single sentence is all question."""
    parts = LAST_SENTENCE.match(text.strip())
    return (parts[1], parts[2]) if parts else (text, "")


@dataclass
class ItemIndex:
    """An inverted index of benchmark items, small enough to send to every task.

    ``items``: (id, question, answer). Items without a word are never found.
    """

    items: list[tuple[int, str, str]]
    threshold: float = 0.7
    overlap: float = 0.8
    blocks: int = 32
    texts: list[tuple[int, list[str], list[str]]] = field(init=False)

    def __post_init__(self) -> None:
        self.texts = [(i, q, a) for i, question, answer in self.items for q, a in [(words(question), words(answer))] if q or a]
        longest = max((len(q) + len(a) for _, q, a in self.texts), default=0)
        #: A passage holds any item whole: neighbours share as many words as the longest item has.
        self.step = max(64, longest)
        counts = [Counter(q + a) for _, q, a in self.texts]
        spread = Counter(w for c in counts for w in c)
        mean = sum(c.total() for c in counts) / max(1, len(counts))
        idf = {w: math.log(1 + (len(counts) - n + 0.5) / (n + 0.5)) for w, n in spread.items()}
        #: Word -> number, and by number the items that hold it with their weights.
        self.numbers = {w: n for n, w in enumerate(idf)}
        self.postings: list[tuple[list[int], list[float]]] = [([], []) for _ in idf]
        for item, c in enumerate(counts):
            own = {w: idf[w] * n * (K1 + 1) / (n + K1 * (1 - B + B * c.total() / mean)) for w, n in c.items()}
            for w, weight in own.items():
                places, weights = self.postings[self.numbers[w]]
                places.append(item)
                weights.append(weight / sum(own.values()))
        self.block = max(1, -(-len(counts) // self.blocks))
        #: The largest weight of each word in each block of items; the last row is for all other words.
        self.block_most = np.zeros((len(idf) + 1, self.blocks), np.float32)
        for n, (places, weights) in enumerate(self.postings):
            np.maximum.at(self.block_most[n], np.array(places) // self.block, weights)
        self.most = self.block_most.max(axis=1).tolist()

        known = np.array([Stretches(_characters()[1][_codes(w)]).of_length(len(w))[0] for w in idf], np.uint64)
        #: Words by hash, with one entry above all others.
        self.hashed = np.append(np.argsort(known), -1)
        self.word_hashes = np.append(np.sort(known), np.uint64(2**64 - 1))

    @cached_property
    def sequences(self) -> list[set[tuple[str, ...]]]:
        return [_shingles(q) for _, q, _ in self.texts]

    def search(self, terms: list[int]) -> list[int]:
        """Items of which the distinct ``terms`` hold at least the threshold, by block-max WAND."""
        found, at = [], dict.fromkeys(terms, 0)
        live = [t for t in terms if self.postings[t][0]]
        while live:
            live.sort(key=lambda t: self.postings[t][0][at[t]])
            bound, pivot = 0.0, None
            for n, t in enumerate(live):
                bound += self.most[t]
                if bound >= self.threshold - 1e-6:
                    pivot = self.postings[t][0][at[t]]
                    break
            if pivot is None:
                break
            # Only terms at or before the pivot can add to it; their blocks give a closer bound.
            upto = [t for t in live if self.postings[t][0][at[t]] <= pivot]
            block = pivot // self.block
            if self.block_most[live, block].sum() < self.threshold - 1e-6:
                target = (block + 1) * self.block
                moved = live
            else:
                score = 0.0
                for t in upto:
                    places, weights = self.postings[t]
                    k = bisect_left(places, pivot, at[t])
                    if k < len(places) and places[k] == pivot:
                        score += weights[k]
                if score >= self.threshold - 1e-6:
                    found.append(pivot)
                target, moved = pivot + 1, upto
            for t in moved:
                at[t] = bisect_left(self.postings[t][0], target, at[t])
            live = [t for t in live if at[t] < len(self.postings[t][0])]
        return found

    def leaks(self, texts: list[str | None]) -> list[list[int]]:
        """For each whole text the ids of the items that it holds, in ascending order."""
        hits: list[set[int]] = [set() for _ in texts]
        lowered = [(t or "").lower() for t in texts]
        joined = "\n".join(lowered)
        data = _codes(joined)
        starts, ends = _spans(data)
        if not len(starts) or not self.texts:
            return [[] for _ in texts]
        hashes = Stretches(_characters()[1][data]).between(starts, ends)
        place = np.searchsorted(self.word_hashes, hashes)
        at = np.flatnonzero(self.word_hashes[place] == hashes)
        numbers = self.hashed[place[at]]
        # Each text is cut into steps. A passage is a step and the next one, and no text's last step has a next.
        text_ends = np.cumsum([len(t) + 1 for t in lowered])
        first_word = np.concatenate([[0], np.searchsorted(starts, text_ends)])
        first_step = np.concatenate([[0], np.cumsum(np.diff(first_word) // self.step + 2)])
        text = np.searchsorted(first_word, at, side="right") - 1
        step = first_step[text] + 1 + (at - first_word[text]) // self.step
        # A word counts once in a passage, and passages are judged by the best block of items at first.
        size = len(self.most)
        keys = np.sort(np.concatenate([step * size + numbers, (step - 1) * size + numbers]))
        keys = keys[np.flatnonzero(np.diff(keys, prepend=-1))]
        if not len(keys):
            return [[] for _ in texts]
        first = np.flatnonzero(np.diff(keys // size, prepend=-1))
        bounds = np.add.reduceat(self.block_most[keys % size], first, axis=0).max(axis=1)
        for n in np.flatnonzero(bounds >= self.threshold - 1e-6):
            passage = keys[first[n]] // size
            text = int(np.searchsorted(first_step, passage, side="right")) - 1
            terms = keys[first[n] : first[n + 1] if n + 1 < len(first) else None] % size
            candidates = [i for i in self.search(terms.tolist()) if i not in hits[text]]
            if candidates:
                start = first_word[text] + max(0, passage - first_step[text] - 1) * self.step
                end = min(first_word[text + 1], first_word[text] + (passage - first_step[text] + 1) * self.step)
                found = [joined[a:b] for a, b in zip(starts[start:end].tolist(), ends[start:end].tolist())]
                sequences = _shingles(found) | {tuple(found[i : i + n]) for n in range(1, SHINGLE) for i in range(len(found))}
                hits[text].update(i for i in candidates if self._verified(i, sequences))
        return [sorted({self.texts[i][0] for i in found}) for found in hits]

    def _verified(self, item: int, sequences: set[tuple[str, ...]]) -> bool:
        """Whether the passage holds most of the question's sequences, and of the answer's words in order."""
        wanted, answer = self.sequences[item], self.texts[item][2]
        if len(wanted & sequences) < self.overlap * len(wanted):
            return False
        parts = _shingles(answer)
        return len(parts & sequences) >= self.overlap * len(parts)


def _shingles(found: list[str]) -> set[tuple[str, ...]]:
    """Distinct sequences of five words; fewer words form one sequence."""
    if not found:
        return set()
    return {tuple(found[i : i + SHINGLE]) for i in range(max(1, len(found) - SHINGLE + 1))}


#: Characters of benchmark text in one index, which goes to every task; a larger benchmark is searched in parts.
MOST_CHARACTERS = 64_000_000


def build_index(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", **options) -> ItemIndex:
    """Index all items of ``benchmark``, which must be bounded; null ids and null texts are left out, as nothing can match them."""
    rows = benchmark.select(benchmark[id_col], benchmark[text_col]).dropna().toLocalIterator()
    return ItemIndex(sorted((i, *question_and_answer(text)) for i, text in rows), **options)


def _with_leaks(docs: DataFrame, index: ItemIndex, text_col: str, keep: list[str] | None) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def make():
        found = shared.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            parts = (texts.slice(k, TEXTS_AT_ONCE).to_pylist() for k in range(0, len(texts), TEXTS_AT_ONCE))
            return [pa.array([x for part in parts for x in found.leaks(part)], pa.list_(pa.int64()))]

        return compute

    return add_columns(docs, text_col, "leaked_items array<bigint>", make, keep)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", keep: list[str] | None = None, id_col: str = "item_id",
    item_text_col: str = "text", most: int = MOST_CHARACTERS,
) -> DataFrame:
    """``docs`` with ``leaked_items``, the ids of the ``benchmark`` items found in each whole text; none for a null text.

    A benchmark of more than ``most`` characters is dealt into parts by a hash of the ids, and the documents are searched
    for one part after the other, so an executor holds one index at a time. Words are then weighted by how common they are in their
    part. A document's own ``leaked_items`` is replaced.
    """
    size = benchmark.agg(F.sum(F.length(item_text_col))).first()[0] or 0
    parts = 1 if size <= most else math.ceil(2 * size / most)  # parts differ in size; on average they are half full
    if parts == 1:
        return _with_leaks(docs, build_index(benchmark, id_col, item_text_col), text_col, keep)
    folder = work_dir(docs.sparkSession, "leaks")
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "leaked_items"]
    # Columns travel by number, so that no name clashes with the lists.
    rows = docs.select(*[docs[quoted(c)].alias(f"c{n}") for n, c in enumerate(kept)], docs[quoted(text_col)].alias("text"))
    rows = rows.withColumn("found", F.array().cast("array<bigint>"))
    for n in range(parts):
        part = benchmark.where(F.pmod(F.xxhash64(id_col), F.lit(parts)) == n)
        more = _with_leaks(rows, build_index(part, id_col, item_text_col), "text", None)
        more.withColumn("found", F.concat("found", "leaked_items")).drop("leaked_items").write.parquet(f"{folder}/{n}")
        rows = docs.sparkSession.read.parquet(f"{folder}/{n}")
    return rows.select(*[F.col(f"c{n}").alias(c) for n, c in enumerate(kept)], F.array_sort("found").alias("leaked_items"))
