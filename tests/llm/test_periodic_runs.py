"""Periodic runs against a plain search of all periods and starts."""

from __future__ import annotations

import random
import re

import pytest

from cellcohort.llm import periodic_runs


def _plain_runs(words: list[str], repeats: int, least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _texts() -> list[str | None]:
    # Made-up texts: random ones over few words, repeated phrases with a changed word, nested runs, odd white space.
    draw, texts = random.Random(11), [None, "", " \t", "a", "a " * 5, "a " * 6, "x" * 9, "é\x0bé\té\né\x0cé\ré é\x1cé", "a " * 30_000]
    for _ in range(400):
        words = draw.choices("abcdefghijkl"[: draw.randrange(1, 12)], k=draw.randrange(80))
        for _ in range(draw.randrange(4)):
            at, n = draw.randrange(len(words) + 1), draw.randrange(1, 9)
            words[at:at] = words[at : at + n] * draw.randrange(2, 7)
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    texts.append(" ".join(f"{k} ha ha ha ha ha ha ha" for k in range(300)))
    texts.append("one two three four five six seven eight nine ten " * 40 + "end")
    return texts


@pytest.mark.parametrize(("repeats", "least"), [(4, 6), (2, 2), (3, 10)])
def test_runs_equal_a_plain_search(spark, repeats, least):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "x", k) for k, t in enumerate(texts)], "doc_id bigint, text string, runs string, start int")
    found = periodic_runs.collapse_runs(docs.repartition(3), repeats=repeats, least_words=least).collect()
    assert len(found) == len(texts)
    for row in found:
        words = re.findall("[^\x20\x09-\x0d]+", texts[row.doc_id] or "")
        want = _plain_runs(words, repeats, least) if len(words) < 5_000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row.runs] == want, texts[row.doc_id]
        gone = {i for s, n, p in want for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row.start == row.doc_id


def test_no_documents_give_no_rows(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
