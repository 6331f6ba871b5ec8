"""Encoding to compressed token files, against the tokenizers library and plain searches."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellcohort.llm import token_files
from cellcohort.llm.byte_bpe import Coder, WordTable


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Made-up texts: odd white space, special tokens written out, long words, several scripts.
PARTS = ["a", "The", "'ll", "1234", " ", " ", "  ", "\n", "\t", "\xa0", "\x1c", "é", "中文", "😀", "<|endoftext|>", "...", "x" * 70, " ", ""]


def _texts(n: int) -> list[str | None]:
    draw = random.Random(3)
    return [None, "", " ", " a", "a ", "x" * 30_000, *("".join(draw.choices(PARTS, k=draw.randrange(30))) for _ in range(n))]


@pytest.mark.parametrize("specials", [True, False])
def test_word_table_equals_the_library(tokenizer_path, specials, monkeypatch):
    monkeypatch.setattr("cellcohort.llm.byte_bpe.TABLE_WORDS", 50)
    library = Tokenizer.from_file(tokenizer_path)
    library.encode_special_tokens = not specials
    table, texts = WordTable(tokenizer_path, specials), _texts(3000)
    for k in range(0, len(texts), 100):
        some = texts[k : k + 100]
        want = [x.ids for x in library.encode_batch([t or "" for t in some], add_special_tokens=False)]
        assert [np.frombuffer(x, np.int32).tolist() for x in table.encode(some)] == want
    assert len(table) <= 50
    ids = np.frombuffer(table.encode(["é 中文 b"])[0], np.int32)
    assert b"".join(table.tokens[i] for i in ids).decode() == "é 中文 b"


@pytest.mark.parametrize("specials", [True, False])
def test_coder_equals_the_library_and_keeps_no_words(tokenizer_path, specials):
    library = Tokenizer.from_file(tokenizer_path)
    library.encode_special_tokens = not specials
    coder, texts = Coder(tokenizer_path, specials), [*_texts(3000), "a" + " " * 1_500_000 + "b"]
    want = [x.ids for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    tracemalloc.start()
    for n in range(20):  # made-up words, new ones in each round
        coder.encode([" ".join(f"w{n}x{k}" for k in range(5_000))])
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 1_000_000
    assert [np.frombuffer(x, np.int32).tolist() for x in coder.encode(texts)] == want


@pytest.mark.parametrize(("n", "alphabet"), [(1, 1), (9, 1), (1000, 2), (70_000, 5), (200_000, 3000)])
def test_packed_tokens_answer_questions_like_the_plain_ones(n, alphabet):
    draw = np.random.default_rng(n)
    plain = np.sort(draw.integers(0, 50_000, alphabet)).astype(np.uint32)[draw.integers(0, alphabet, n) ** 2 % alphabet]
    ends = np.unique(np.append(draw.integers(0, n, 5), n))
    file = token_files.TokenFile(pa.BufferReader(token_files.pack(plain, np.arange(len(ends)), ends)))
    assert (file.all_tokens() == plain).all()
    for _ in range(20):
        a, b = np.sort(draw.integers(0, n + 1, 2))
        token = int(plain[draw.integers(n)])
        assert (file.tokens(a, min(b, a + 500)) == plain[a : min(b, a + 500)]).all()
        assert file.count(token, a, b) == (plain[a:b] == token).sum()
        assert file.occurrences(token, a, b).tolist() == (a + np.flatnonzero(plain[a:b] == token)).tolist()
    assert file.count(60_000) == 0 and not len(file.occurrences(60_000))
    assert (file.document(len(ends) - 1) == plain[ends[-2] if len(ends) > 1 else 0 :]).all()


def test_documents_come_back_whole_and_in_order(spark, tokenizer_path, scratch):
    texts = _texts(300)
    rows = [(7 * k % 997, t, k, "x") for k, t in enumerate(texts)] + [(None, "no id", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int, tokens string").repartition(5)
    files = token_files.write_documents(docs, tokenizer_path, f"{scratch}/tokens", end_id=2, file_tokens=2_000)
    assert files.count() > 5 and files.agg(F.sum("n_docs")).first()[0] == len(rows)
    library, at = Tokenizer.from_file(tokenizer_path), 0
    found = sorted(token_files.read_documents(files).collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    for row, want in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = library.encode(want[1] or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (want[0], at, ids)
        at += len(ids)


def test_no_documents_give_no_files(spark, tokenizer_path, scratch):
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    files = token_files.write_documents(nothing, tokenizer_path, f"{scratch}/none")
    assert files.count() == 0 and token_files.read_documents(files).count() == 0
