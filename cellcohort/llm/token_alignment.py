"""Aligning two tokenizers on the same texts, and counting over a corpus which tokens stand for which.

Both encode a text to the same bytes, cut at different places. Where tokens of both end together, the text is cut
into groups. The cuts are found by halving: bisect both lists of token ends for a common one near the middle, then
go on in both halves; a stretch without a common end is a group. All texts of a batch are halved together.

Two tokens whose bytes overlap are linked. Counts of linked ids are gathered for the whole corpus, by way of chunks of
documents, so that a pair found in every document is joined once per chunk.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcohort.llm import byte_bpe, sentencepiece_table
from cellcohort.llm.batches import add_columns
from cellcohort.session import work_dir

#: Links after which a new chunk of documents begins (8 bytes each).
CHUNK_LINKS = 2_000_000
TEXTS_AT_ONCE = 200
#: SentencePiece words a worker keeps.
TABLE_WORDS = 100_000
#: What may follow an id in the text form of groups: another of its side, the other side, the next group, nothing.
AFTER = (",", "|", ";", "")


def common_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where values of ``a`` and ``b`` (both ascending and distinct) are equal: their places in each.

    ``first`` and ``second`` hold the known ones, the outermost included.
    """
    cuts = [(first, second)]
    low, high, low_b, high_b = first[:-1], first[1:], second[:-1], second[1:]
    while len(low):
        wide = (high - low > 1) & (high_b - low_b > 1)  # a single token can't be cut
        low, high, low_b, high_b = low[wide], high[wide], low_b[wide], high_b[wide]
        middle = (low + high) // 2
        at, at_b = _nearest_common(a, b, middle, "left")
        none = np.flatnonzero(at == high)
        at[none], at_b[none] = _nearest_common(a, b, middle[none] - 1, "right")
        cut, above = at > low, np.ones(len(at), bool)
        above[none] = False  # nothing more to find there
        cuts.append((at[cut], at_b[cut]))
        halves = np.column_stack([cut, cut & above]).ravel()  # both halves side by side keep the order
        low, high, low_b, high_b = (
            np.column_stack(x).ravel()[halves] for x in ((low, at), (at, high), (low_b, at_b), (at_b, high_b))
        )
    return np.sort(np.concatenate([c[0] for c in cuts])), np.sort(np.concatenate([c[1] for c in cuts]))


def _nearest_common(a: np.ndarray, b: np.ndarray, start: np.ndarray, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Places of the nearest common value from ``start`` in ``a`` upwards (``left``) or downwards (``right``)."""
    at, at_b, open_, back = start.copy(), np.zeros_like(start), np.arange(len(start)), int(side == "right")
    while len(open_):
        k = np.searchsorted(b, a[at[open_]], side) - back
        at_b[open_] = k
        apart = b[k] != a[at[open_]]
        open_ = open_[apart]
        at[open_] = np.searchsorted(a, b[k[apart]], side) - back
    return at, at_b


@cache
def _pieces(model_file: str) -> pa.Array:
    """The bytes of each SentencePiece id."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return pa.array([
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
        else model.id_to_piece(i).replace(sentencepiece_table.MARK, " ").encode()
        for i in range(model.vocab_size())
    ], pa.binary())


@cache
def _numerals(size: int) -> pa.Array:
    return pa.array([f"{i}{end}" for i in range(size) for end in AFTER], pa.string())


def _joined(tokens: pa.Array, ids: list[np.ndarray]) -> list[memoryview]:
    """The bytes that each list of ids stands for."""
    parts = tokens.take(pa.array(np.concatenate(ids)))
    ends = np.frombuffer(parts.buffers()[1], np.int32)[np.cumsum([0, *map(len, ids)]) + parts.offset].tolist()
    data = memoryview(parts.buffers()[2] or b"").cast("B")
    return [data[x:y] for x, y in zip(ends, ends[1:])]


def align(docs: DataFrame, byte_file: str, piece_file: str, text_col: str = "text", keep: list[str] | None = None,
          chunk_links: int = CHUNK_LINKS) -> DataFrame:
    """``docs`` with the alignment of a byte-level tokenizer (A) and a SentencePiece model (B) on each whole text.

    New columns: ``n_a`` and ``n_b`` (tokens), ``n_groups``; ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``; ``links``, each
    pair of overlapping tokens as A id * 2**32 + B id; ``chunk``, a number shared by neighbouring documents. Both encode the text after a
    space, as B adds one. Null and empty texts, and those that either tokenizer alters, have no tokens. Special tokens
    written in a text are plain text. Columns of ``docs`` with these names are replaced.
    """

    def make():
        coder_a, table_b = byte_bpe.coder(byte_file, specials=False), sentencepiece_table.word_table(piece_file, TABLE_WORDS)
        tokens_a, tokens_b = pa.array(coder_a.tokens, pa.binary()), _pieces(piece_file)
        lengths = [np.diff(np.frombuffer(t.buffers()[1], np.int32)) for t in (tokens_a, tokens_b)]
        numerals = _numerals(max(len(tokens_a), len(tokens_b)))
        part, chunk, held = TaskContext.get().partitionId() << 32, 0, 0

        def compute(values: pa.Array) -> list[pa.Array]:
            parts = [aligned(values.slice(k, TEXTS_AT_ONCE)) for k in range(0, len(values), TEXTS_AT_ONCE)]
            return [pa.concat_arrays(columns) for columns in zip(*parts)]

        def aligned(values: pa.Array) -> list[pa.Array]:
            nonlocal chunk, held
            texts = [" " + t if t else "" for t in values.to_pylist()]
            a = [np.frombuffer(x, np.int32) for x in coder_a.encode(texts)]
            b = [np.frombuffer(x, np.int32) for x in table_b.encode([t[1:] for t in texts])]
            whole = [x == y == t.encode() for t, x, y in zip(texts, _joined(tokens_a, a), _joined(tokens_b, b))]
            n_a, n_b = (np.array([len(x) if ok else 0 for x, ok in zip(side, whole)]) for side in (a, b))
            ids_a, ids_b = (np.concatenate([np.zeros(0, np.int32), *[x for x, ok in zip(side, whole) if ok]]) for side in (a, b))
            ends_a, ends_b = (np.append(0, np.cumsum(n[ids])) for n, ids in zip(lengths, (ids_a, ids_b)))
            last_a, last_b = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_b))
            cut_a, cut_b = common_ends(ends_a, ends_b, np.unique(last_a), np.unique(last_b))

            # Ids of both sides in the order of groups, each with what follows it.
            n, written = len(ids_a) + len(ids_b), np.zeros(len(ids_a) + len(ids_b), np.int64)
            after_a, after_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
            after_a[cut_a[1:] - 1], after_b[cut_b[1:] - 1] = 1, 2
            after_b[last_b[1:][n_b > 0] - 1] = 3
            written[np.arange(len(ids_a)) + np.repeat(cut_b[:-1], np.diff(cut_a))] = ids_a * len(AFTER) + after_a
            written[np.arange(len(ids_b)) + np.repeat(cut_a[1:], np.diff(cut_b))] = ids_b * len(AFTER) + after_b
            text = numerals.take(pa.array(written))
            offsets = np.frombuffer(text.buffers()[1], np.int32)[last_a + last_b] if n else np.zeros(len(texts) + 1, np.int32)
            groups = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), text.buffers()[2] or pa.py_buffer(b""))

            # Between two neighbouring ends of either side lies one link.
            ends = np.sort(np.concatenate([2 * ends_a[1:], 2 * ends_b[1:] + 1]), kind="stable")
            of_b = ends & 1
            new = np.flatnonzero(np.diff(ends >> 1, prepend=0))
            before_b = np.cumsum(of_b)[new] - of_b[new]
            links = ids_a[new - before_b].astype(np.int64) << 32 | ids_b[before_b]
            n_groups = np.diff(np.searchsorted(cut_a, last_a))
            n_links = n_a + n_b - n_groups
            chunks = part + chunk + (held + np.cumsum(n_links)) // chunk_links
            chunk, held = chunk + (held + int(n_links.sum())) // chunk_links, (held + int(n_links.sum())) % chunk_links
            return [
                pa.array(n_a), pa.array(n_b), pa.array(n_groups), groups,
                pa.ListArray.from_arrays(np.append(0, np.cumsum(n_links)).astype(np.int32), links), pa.array(chunks),
            ]

        return compute

    return add_columns(
        docs, text_col, "n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>, chunk bigint", make, keep
    )


def _counted(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents by linked pair: within each chunk, and in all with ``best`` (the A id's highest count)."""
    chunks = aligned.select("chunk", F.explode(F.array_distinct("links")).alias("link")).groupBy("chunk", "link").agg(
        F.count(F.lit(1)).alias("n")
    )
    folder = work_dir(aligned.sparkSession, "links")
    chunks.write.parquet(f"{folder}/chunks")
    chunks = aligned.sparkSession.read.parquet(f"{folder}/chunks")
    chunks.groupBy("link").agg(F.sum("n").alias("n_docs")).withColumn("a", F.shiftright("link", 32)).write.parquet(f"{folder}/pairs")
    pairs = aligned.sparkSession.read.parquet(f"{folder}/pairs")
    highest = pairs.groupBy("a").agg(F.max("n_docs").alias("highest"))
    return chunks, pairs.join(highest, "a").withColumn("best", F.col("n_docs") == F.col("highest"))


def count_links(aligned: DataFrame) -> DataFrame:
    """Over all rows of ``align``: ``a`` and ``b`` (linked ids), ``n_docs`` that hold them linked, and whether that is a's ``best``."""
    return _counted(aligned)[1].select("a", F.col("link").bitwiseAND(0xFFFFFFFF).alias("b"), "n_docs", "best")


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without ``links`` and ``chunk``, with ``n_links``, ``n_best`` and ``count_sum``.

    A link counts as many documents as hold its pair of ids linked. ``count_sum`` adds that up over a document's links,
    and ``n_best`` says how many of them have the highest count of their A id, ties included. ``aligned`` is read twice, so
    it should be stored; a chunk's documents meet in one task.
    """
    chunks, pairs = _counted(aligned)
    known = chunks.select("chunk", "link").join(pairs.select("link", "n_docs", "best"), "link")
    kept = [f for f in aligned.schema if f.name not in ("links", "chunk", "n_links", "n_best", "count_sum")]
    names = [f.name for f in kept]
    schema = T.StructType([*kept, *(T.StructField(c, T.LongType()) for c in ("n_links", "n_best", "count_sum"))])

    def rate(docs: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("link")
        links = docs["links"].combine_chunks()
        at = np.searchsorted(counts["link"].to_numpy(), links.flatten().to_numpy())
        ends = np.cumsum([0, *links.value_lengths().to_pylist()])
        found = docs.select(names).append_column("n_links", pa.array(np.diff(ends)))
        for name, column in (("n_best", "best"), ("count_sum", "n_docs")):
            sums = np.append(0, np.cumsum(counts[column].to_numpy()[at], dtype=np.int64))
            found = found.append_column(name, pa.array(sums[ends[1:]] - sums[ends[:-1]]))
        return found

    return aligned.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(rate, schema)
