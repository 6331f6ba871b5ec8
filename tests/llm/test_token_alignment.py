"""Aligned tokenizers against a plain comparison of token ends, document by document."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellcohort.llm import sentencepiece_table, token_alignment


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    # Made-up texts; the mark stands for a space in one of the vocabularies, so texts that hold it have no alignment.
    draw = random.Random(4)
    parts = ["unbelievable", "Haus", "été", " ", " ", "  ", "\n", "123", "中文", "😀", "<|endoftext|>", "<0x41>", "▁", "x" * 90, ", ", "the"]
    odd = [None, "", " ", "a", "▁", "\x00", "ab " * 3_000, "y" * 20_000]
    return odd + ["".join(draw.choices(parts, [9] * 12 + [1] + [9] * 3, k=draw.randrange(40))) for _ in range(300)]


def _plain(texts, files):
    """By document: ids of both sides, groups and links; and the documents by linked pair."""
    library = Tokenizer.from_file(files[0])
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    of = {chr(b): b for b in range(33, 127)} | {chr(b): b for b in range(161, 256) if b != 173}
    of |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in of.values())}
    rows, pairs = [], Counter()
    for t in texts:
        a = library.encode(" " + t, add_special_tokens=False).ids if t else []
        b = model.encode(t) if t else []
        bytes_a = [bytes(of[c] for c in library.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [model.id_to_piece(i)]]
        if not t or b"".join(bytes_a) != (" " + t).encode() or b"".join(bytes_b) != (" " + t).encode():
            a = b = bytes_a = bytes_b = []
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        links, i, j = [], 0, 0
        while i < len(a):
            links.append((a[i], b[j]))
            x, y = ends_a[i], ends_b[j]
            i, j = i + (x <= y), j + (y <= x)
        rows.append((len(a), len(b), len(groups), ";".join(groups), links))
        pairs.update(set(links))
    return rows, pairs


def test_alignment_and_counts_equal_a_plain_comparison(spark, files, texts, scratch):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id bigint, text string, links string, n_a int")
    token_alignment.align(docs.repartition(3), *files, chunk_links=5_000).write.parquet(f"{scratch}/aligned")
    aligned = spark.read.parquet(f"{scratch}/aligned")
    rows, pairs = _plain(texts, files)
    assert sum(r[0] > 0 for r in rows) > 200 and sum(r[0] == 0 for r in rows) > 5
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups, [(x >> 32, x & 0xFFFFFFFF) for x in r.links]) for r in aligned.collect()}
    assert found == dict(enumerate(rows))

    highest: dict[int, int] = {}
    for (a, _), n in pairs.items():
        highest[a] = max(n, highest.get(a, 0))
    counted = {(r.a, r.b): (r.n_docs, r.best) for r in token_alignment.count_links(aligned).collect()}
    assert counted == {(a, b): (n, n == highest[a]) for (a, b), n in pairs.items()}
    rated = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in token_alignment.rate_links(aligned).collect()}
    assert rated == {
        k: (len(r[4]), sum(pairs[x] == highest[x[0]] for x in r[4]), sum(pairs[x] for x in r[4])) for k, r in enumerate(rows)
    }


def test_common_ends_are_all_found():
    draw = np.random.default_rng(2)
    for size in [2, 3, 10, 100, 5000] * 20:
        a, b = (np.append(0, np.unique(np.append(draw.integers(1, 3 * size, size), 3 * size))) for _ in range(2))
        outer = [np.array([0, len(x) - 1]) for x in (a, b)]
        i, j = token_alignment.common_ends(a, b, *outer)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def test_a_worker_keeps_a_bounded_number_of_words(files):
    table = sentencepiece_table.WordTable(files[1], token_alignment.TABLE_WORDS)
    for n in range(15):  # made-up words
        table.encode([" ".join(f"w{n}x{k}" for k in range(10_000))])
        assert len(table) <= 100_000


def test_no_documents_give_no_rows(spark, files):
    aligned = token_alignment.align(spark.createDataFrame([], "doc_id bigint, text string"), *files)
    assert token_alignment.rate_links(aligned).count() == 0 and token_alignment.count_links(aligned).agg(F.count("a")).first()[0] == 0
