"""Token ids of a corpus in compressed files that can be searched as they are.

A file holds the ids of consecutive documents as a wavelet matrix: one plane of bits for each bit of a
token's number, where each plane is ordered by the planes above it. Counting ones up to a place (rank) leads from
a plane to the next one, and finding the n-th one (select) leads back. So a token at any place, the number
of a token's occurrences in any stretch, and their places are found without unpacking the file. Planes are compressed in
blocks, and only the blocks that a question touches are read.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcohort.llm.byte_bpe import coder

MAGIC = b"WMTOKEN1"
#: Bits of a plane that are compressed together.
BLOCK = 1 << 16
#: Tokens after which a new file begins; a document is never split.
FILE_TOKENS = 8_000_000
TEXTS_AT_ONCE = 1_000
CODEC = "zstd"


def pack(tokens: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> bytes:
    """The file of documents ``ids``, whose tokens (unsigned, 32 bits) lie one after another up to ``ends``."""
    counts = np.bincount(tokens)
    symbols = np.flatnonzero(counts)
    symbols = symbols[np.argsort(-counts[symbols], kind="stable")]  # frequent tokens first: upper planes are mostly zero
    numbers = np.zeros(len(counts), np.uint16 if len(symbols) <= 1 << 16 else np.uint32)
    numbers[symbols] = np.arange(len(symbols))
    values = numbers[tokens]
    blocks, ones = [], []
    for level in reversed(range(max(0, len(symbols) - 1).bit_length())):
        bits = (values & values.dtype.type(1 << level)) != 0
        packed = np.packbits(bits)
        blocks += [pa.compress(packed[k : k + BLOCK // 8], CODEC, asbytes=True) for k in range(0, len(packed), BLOCK // 8)]
        ones.append(np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK // 8), dtype=np.int64))
        values = np.concatenate([values.take(np.flatnonzero(~bits)), values.take(np.flatnonzero(bits))])
    directory = io.BytesIO()
    for part in (symbols.astype(np.uint32), ids, ends, np.cumsum([0, *map(len, blocks)]), np.array(ones, np.int64)):
        np.save(directory, part)
    tail = zlib.compress(directory.getvalue())
    return b"".join([*blocks, tail, len(tail).to_bytes(8, "little"), MAGIC])


class TokenFile:
    """Questions to one file; ``source`` is an opened pyarrow file. Places count tokens from the file's start."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        end = source.size() - len(MAGIC) - 8
        size = int.from_bytes(source.read_at(8, end), "little")
        if source.read_at(len(MAGIC), end + 8) != MAGIC:
            raise ValueError("not a token file")
        directory = io.BytesIO(zlib.decompress(source.read_at(size, end - size)))
        self.symbols, self.ids, self.ends, self.offsets, ones = (np.load(directory) for _ in range(5))
        self.size = int(self.ends[-1])
        self.planes = len(ones)
        #: By plane, the ones before each block and in all.
        self.before = np.zeros((self.planes, 1 + -(-self.size // BLOCK)), np.int64)
        if self.planes:
            np.cumsum(ones, axis=1, out=self.before[:, 1:])
        self.zeros = self.size - self.before[:, -1]
        self._bits = lru_cache(maxsize=64)(self._read_bits)

    def _read_bits(self, plane: int, block: int) -> np.ndarray:
        at = plane * (self.before.shape[1] - 1) + block
        n = min(BLOCK, self.size - block * BLOCK)
        data = self.source.read_at(self.offsets[at + 1] - self.offsets[at], self.offsets[at])
        return np.unpackbits(np.frombuffer(pa.decompress(data, -(-n // 8), CODEC), np.uint8), count=n)

    def _follow(self, plane: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits at ``places`` of a plane, and the number of ones before each place."""
        bits, ones = np.zeros(len(places), np.uint8), self.before[plane][np.minimum(places // BLOCK, self.before.shape[1] - 1)]
        for block in np.unique(places // BLOCK):
            if block * BLOCK < self.size:
                data, here = self._bits(plane, int(block)), np.flatnonzero(places // BLOCK == block)
                inside = places[here] - block * BLOCK
                sums = np.concatenate([[0], np.cumsum(data, dtype=np.int64)])
                ones[here] += sums[inside]
                bits[here] = data[np.minimum(inside, len(data) - 1)]
        return bits, ones

    def tokens(self, first: int, last: int) -> np.ndarray:
        """The tokens from place ``first`` up to, not including, ``last``."""
        places, values = np.arange(first, last), np.zeros(last - first, np.int64)
        for plane in range(self.planes):
            bits, ones = self._follow(plane, places)
            places = np.where(bits, self.zeros[plane] + ones, places - ones)
            values = values << 1 | bits
        return self.symbols[values]

    def document(self, number: int) -> np.ndarray:
        """The tokens of the file's document ``number``, from 0."""
        return self.tokens(int(self.ends[number - 1]) if number else 0, int(self.ends[number]))

    def _range(self, token: int, first: int, last: int) -> tuple[int, int, int] | None:
        """A token's number, and the stretch behind the last plane that holds its occurrences."""
        found = np.flatnonzero(self.symbols == token)
        if not len(found):
            return None
        places = np.array([first, last])
        for plane in range(self.planes):
            _, ones = self._follow(plane, places)
            places = self.zeros[plane] + ones if found[0] >> (self.planes - 1 - plane) & 1 else places - ones
        return int(found[0]), int(places[0]), int(places[1])

    def count(self, token: int, first: int = 0, last: int | None = None) -> int:
        """How often ``token`` occurs from ``first`` up to ``last`` (default: in the whole file)."""
        found = self._range(token, first, self.size if last is None else last)
        return found[2] - found[1] if found else 0

    def occurrences(self, token: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """The places of ``token``, in ascending order."""
        found = self._range(token, first, self.size if last is None else last)
        if not found:
            return np.zeros(0, np.int64)
        number, low, high = found
        places = np.arange(low, high)
        for plane in reversed(range(self.planes)):
            one = number >> (self.planes - 1 - plane) & 1
            wanted = places - self.zeros[plane] if one else places
            before = self.before[plane] if one else np.minimum(np.arange(self.before.shape[1]) * BLOCK, self.size) - self.before[plane]
            block = np.searchsorted(before, wanted, side="right") - 1
            for b in np.unique(block):
                here = block == b
                places[here] = b * BLOCK + np.flatnonzero(self._bits(plane, int(b)) == one)[wanted[here] - before[b]]
        return places

    def all_tokens(self) -> np.ndarray:
        """All tokens in order: the planes are undone from the last one up, each read once."""
        values = np.zeros(self.size, np.uint16 if self.planes <= 16 else np.uint32)
        for plane in reversed(range(self.planes)):
            bits = np.concatenate([self._read_bits(plane, b) for b in range(self.before.shape[1] - 1)]).view(bool)
            zeros, above = self.zeros[plane], np.empty_like(values)
            above[np.flatnonzero(~bits)] = values[:zeros]
            above[np.flatnonzero(bits)] = values[zeros:] | values.dtype.type(1 << (self.planes - 1 - plane))
            values = above
        return self.symbols[values]


def write_documents(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text",
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Encode every whole text and write the ids, by ascending document id, to new files in ``folder``.

    ``end_id`` is added to each document; null and empty texts have no other ids. Documents without an id come first. Returns
    one row per file, in the order of ``first_token``, the number of tokens in the files before it: ``path``, ``n_docs``, ``n_tokens``.
    The list of files is written last, so what a lost or repeated task leaves behind is never read.
    ``folder`` must be shared by all executors and open to pyarrow.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    end = np.array([] if end_id is None else [end_id], np.int32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_to_ids, part, number = coder(tokenizer_file), TaskContext.get().partitionId(), 0
        ids, rows, held = [], [], 0

        def written() -> pa.RecordBatch:
            store, root = fs.FileSystem.from_uri(folder)
            store.create_dir(root, recursive=True)
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
            tokens = np.frombuffer(b"".join(rows), np.uint32)
            with store.open_output_stream(f"{root}/{name}") as file:
                file.write(pack(tokens, np.array(ids, np.int64), np.cumsum([len(r) // 4 for r in rows])))
            return pa.RecordBatch.from_pydict(
                {"part": [part], "number": [number], "path": [f"{folder}/{name}"], "n_docs": [len(rows)], "n_tokens": [len(tokens)]}
            )

        for batch in (b.slice(k, TEXTS_AT_ONCE) for b in batches for k in range(0, b.num_rows, TEXTS_AT_ONCE)):
            for key, row in zip(batch.column(0).to_pylist(), texts_to_ids.encode(batch.column(1).to_pylist())):
                ids.append(NO_ID if key is None else key)
                rows.append(row + end)
                held += len(rows[-1]) // 4
                if held >= file_tokens:
                    yield written()
                    ids, rows, held, number = [], [], 0, number + 1
        if rows:
            yield written()

    ordered = texts.repartitionByRange(max(1, docs.rdd.getNumPartitions()), "id").sortWithinPartitions("id")
    ordered.mapInArrow(run, "part bigint, number bigint, path string, n_docs bigint, n_tokens bigint").write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")  # a row for each file, not for each document
    before = F.sum("n_tokens").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    return files.select("path", F.coalesce(before, F.lit(0)).alias("first_token"), "n_docs", "n_tokens")


#: Stands in a file for a document without an id.
NO_ID = -(2**63)


def read_documents(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document of ``files``: its id, ``start`` (tokens of all documents before it) and ``tokens``.

    ``tokens`` is binary: unsigned little-endian integers of 32 bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, first in (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as source:
                file = TokenFile(source)
                tokens = file.all_tokens().astype("<u4", copy=False)
            starts = np.concatenate([[0], file.ends])
            for k in range(0, len(file.ids), TEXTS_AT_ONCE):
                ids, some = file.ids[k : k + TEXTS_AT_ONCE], starts[k : k + TEXTS_AT_ONCE + 1]
                data = tokens[some[0] : some[-1]]
                offsets = pa.py_buffer(((some - some[0]) * 4).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(first + some[:-1]),
                     pa.Array.from_buffers(pa.large_binary(), len(ids), [None, offsets, pa.py_buffer(data)]).cast(pa.binary())],
                    names=[id_col, "start", "tokens"],
                )

    spread = files.select("path", "first_token").repartition(max(1, files.count()))
    return spread.mapInArrow(run, f"`{id_col}` bigint, start bigint, tokens binary")
