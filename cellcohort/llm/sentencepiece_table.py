"""SentencePiece encoding and decoding with a table of distinct words.

In vocabularies whose pieces never run across a white-space marker, the marked words of a text are
segmented independently of each other. So each task segments a distinct marked word once, keeps its
ids in a table, and joins the ids of a text's words in their order. The result equals the
library's own ``encode`` for every text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from cellcohort.llm.batches import add_columns

MARK = "▁"
#: A marked word: its leading spaces and what follows up to the next space.
WORD = re.compile(" +[^ ]*")
#: Words a worker keeps (about 250 bytes each); beyond that it starts a new table, which changes no result.
TABLE_WORDS = 100_000
#: Longer words are segmented each time they occur, so that the table stays small.
LONGEST_KEPT = 64


def words(text: str) -> list[str]:
    """The marked words of ``text``, each without its first marker; the library adds one before the text."""
    if not text:
        return []
    text = text.replace(MARK, " ")
    if "  " not in text and text[0] != " ":
        return text.split(" ")
    return [w[1:] for w in WORD.findall(" " + text)]


class WordTable(dict):
    """Marked word (without its first marker) -> its ids, as the bytes of 32-bit integers."""

    def __init__(self, model_file: str, most_words: int = TABLE_WORDS) -> None:
        super().__init__()
        self.most_words = most_words
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces) or self.model.decode(self.model.encode("a  ﬁ ")) != "a  ﬁ ":
            raise ValueError("pieces of this vocabulary cross white space, or its normaliser alters it")
        self.mark = np.int32(self.model.piece_to_id(MARK)).tobytes()

    def __missing__(self, word: str) -> bytes:
        # Long words, and the marker alone, before which the library would put no other.
        return np.array(self.model.encode(word), np.int32).tobytes() if word else self.mark

    def learn(self, found: set[str]) -> None:
        """Segment the words that the table lacks, in one call."""
        new = [w for w in found if w and w not in self and len(w) <= LONGEST_KEPT]
        if len(self) + len(new) > self.most_words:
            self.clear()
            new = [w for w in found if w and len(w) <= LONGEST_KEPT]
        for word, ids in zip(new, self.model.encode(new, num_threads=1)):
            self[word] = array("i", ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null is encoded as the empty text."""
        split = [words(t or "") for t in texts]
        self.learn(set(chain.from_iterable(split)))
        return [b"".join(map(self.__getitem__, s)) for s in split]


@cache
def word_table(model_file: str, most_words: int = TABLE_WORDS) -> WordTable:
    """One table per Python worker, shared by the tasks that it runs."""
    return WordTable(model_file, most_words)


def _encoder(model_file: str) -> Callable[[pa.Array], list[pa.Array]]:
    """From a column of texts to one of their ids."""
    table = word_table(model_file)

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = table.encode(texts.to_pylist())
        ends = np.cumsum([0, *map(len, rows)]) // 4
        ids = pa.array(np.frombuffer(b"".join(rows), np.int32))
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)]

    return compute


def _decoder(model_file: str) -> Callable[[pa.Array], list[pa.Array]]:
    """From a column of ids to one of the texts that they stand for."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = range(model.vocab_size())
    plain = {
        i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
        else model.id_to_piece(i).replace(MARK, " ").encode()
        for i in size if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    }

    def text_of(ids: list) -> str:
        try:
            text = b"".join(map(plain.__getitem__, ids)).decode()
            return text[1:] if text[:1] == " " else text
        except (KeyError, UnicodeDecodeError):
            return model.decode(ids)

    def compute(rows: pa.Array) -> list[pa.Array]:
        ids = rows.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()])
        return [pa.array([text_of(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())]

    return compute


def encode(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids",
           keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the piece ids of each whole text as ``array<int>``; null and empty texts have none.

    ``keep`` names the columns to keep (default: all); an existing ``ids_col`` is replaced.
    """
    return add_columns(docs, text_col, f"`{ids_col}` array<int>", lambda: _encoder(model_file), keep)


def decode(docs: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "decoded",
           keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the text that the ids stand for, as the library decodes them; null ids give ''.

    Bytes are looked up per id. Ids that no text encodes to (broken byte runs, unknown or control
    ids) go to the library itself.
    """
    return add_columns(docs, ids_col, f"`{text_col}` string", lambda: _decoder(model_file), keep)


def round_trip(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str = "decoded",
               keep: list[str] | None = None) -> DataFrame:
    """``docs`` with both the columns of ``encode`` and ``decode``.

    One Python worker per task does both; two steps in a row would hold two workers and send the ids through the JVM.
    """

    def make():
        to_ids, to_texts = _encoder(model_file), _decoder(model_file)

        def compute(texts: pa.Array) -> list[pa.Array]:
            ids = to_ids(texts)
            return ids + to_texts(ids[0])

        return compute

    return add_columns(docs, text_col, f"`{ids_col}` array<int>, `{decoded_col}` string", make, keep)
