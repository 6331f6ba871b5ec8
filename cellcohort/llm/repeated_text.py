"""Removing long byte strings that occur more than once, by radix passes over suffixes cut at the threshold.

The windows of ``length`` bytes that start at every position are parted by ever longer digits, the most
significant first, and a window leaves as soon as it stands alone. What shares the last digit is repeated.

1. The first digit of a window is its anchor: the ``GRAM`` bytes inside it with the smallest hash. Neighbouring
   windows have the same anchor, so they move as one run, and about 1 in 80 positions makes a record.
2. The second digit is the text of the whole run. Runs with equal text are repeated in every window.
3. Only runs that share their anchor with a different text are taken apart, first into cells: up to ``CELL``
   windows at fixed places around the anchor. Their digit is the text that all windows of a cell have in common.
4. Only cells that share that text are taken apart into windows, whose last digit is their full ``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcohort.llm.batches import ROWS_AT_ONCE
from cellcohort.llm.hashing import Stretches
from cellcohort.session import work_dir

GRAM = 40
CELL = 16
#: Windows of a text that are handled at once; longer texts are read in overlapping pieces.
PIECE = 1 << 22
PLACE = np.uint64((1 << 24) - 1)


def find_runs(data: np.ndarray, length: int, offset: int = 0) -> list[np.ndarray]:
    """Runs of windows with one anchor: first window, number of windows, way to the anchor, hashes of anchor and whole run."""
    text = Stretches(data)
    grams = text.of_length(GRAM)
    least = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64)  # of equal hashes, the leftmost
    width, wanted = 1, length - GRAM + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < wanted:
        least = np.minimum(least[: width - wanted], least[wanted - width :])
    anchors = (least & PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    count = np.diff(first, append=len(anchors))
    anchor = anchors[first]
    lead = anchor - first
    whole = text.between(first, first + count + length - 1) + lead.astype(np.uint64)
    return [first + offset, count, lead, grams[anchor].view(np.int64), whole.view(np.int64)]


def _runs(docs: DataFrame, length: int) -> DataFrame:
    types = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, found = batch.slice(start, 500), []
                for key, text in zip(part.column(0).to_pylist(), part.column(1)):
                    data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                    for at in range(0, len(data) - length + 1, PIECE):
                        columns = find_runs(data[at : at + PIECE + length - 1], length, at)
                        found.append([np.full(len(columns[0]), key), *columns])
                if found:
                    columns = [np.concatenate(c) for c in zip(*found)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types)],
                        names=["id", "start", "windows", "lead", "anchor", "whole"],
                    )

    return docs.mapInArrow(run, "id bigint, start int, windows int, lead int, anchor bigint, whole bigint")


def _numbered(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts`` of parts: the row that each part belongs to, and its number in that row."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - (np.cumsum(counts) - counts)[row]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, np.ndarray], Stretches, np.ndarray]]:
    """Small batches of runs: their columns, the hashes of their joined texts, and where each text starts."""
    for batch in batches:
        for k in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(k, ROWS_AT_ONCE)
            texts = part.column("text").to_pylist()
            columns = {c: part.column(c).to_numpy(zero_copy_only=False) for c in part.schema.names if c != "text"}
            sizes = np.array([len(t) for t in texts])
            yield columns, Stretches(np.frombuffer(b"".join(texts), np.uint8)), np.cumsum(sizes) - sizes


def _cells(runs: DataFrame, length: int) -> DataFrame:
    """The cells of each run: the run's place, the cell's number and the hash of what its windows have in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r, text, at in _batches(batches):
            low = (r["lead"] - r["windows"] + 1) // CELL
            row, cell = _numbered(r["lead"] // CELL - low + 1)
            cell = cell + low[row]
            last = (at + r["lead"])[row] - cell * CELL
            common = text.between(last, last - CELL + 1 + length) + cell.astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(r["id"][row]), pa.array(r["start"][row]), pa.array(cell, pa.int32()), pa.array(common.view(np.int64))],
                names=["id", "start", "cell", "common"],
            )

    return runs.select("id", "start", "windows", "lead", "text").mapInArrow(run, "id bigint, start int, cell int, common bigint")


def _windows(cells: DataFrame, length: int) -> DataFrame:
    """The windows of each cell, given with its run: their full hash, place and whether the run is single."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r, text, at in _batches(batches):
            last = r["lead"] - r["cell"] * CELL
            low = np.maximum(last - CELL + 1, 0)
            row, first = _numbered(np.minimum(last, r["windows"] - 1) - low + 1)
            first = first + low[row]
            hashes = text.between(at[row] + first, at[row] + first + length)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(r["anchor"][row]), pa.array(hashes.view(np.int64)), pa.array(r["id"][row]),
                    pa.array(r["start"][row] + first, pa.int32()), pa.array(r["single"][row].astype(bool)),
                ],
                names=["anchor", "window", "id", "start", "single"],
            )

    return cells.select("id", "start", "windows", "lead", "anchor", "single", "cell", "text").mapInArrow(
        run, "anchor bigint, window bigint, id bigint, start int, single boolean"
    )


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id_col``, ``n_bytes``, ``removed`` (start and end of each removed stretch) and ``kept`` bytes.

    Every byte goes that lies in a string of ``length`` bytes which also starts anywhere else, in the
    same document or another. Overlapping occurrences count. Null texts count as empty; ids must be
    unique and not null. ``kept`` is binary, as a stretch can end inside a character.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    spark = docs.sparkSession
    folder = work_dir(spark, "repeated-text")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def several(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        """Keys of more than one row; stored, so that a join with them can split its hot keys."""
        return stored(df.groupBy(*keys).count().where("count > 1").select(*keys), name)

    def drop(*names: str) -> None:
        """Remove tables of this run that nothing reads any more."""
        for name in names:
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    texts = docs.select(
        docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("text")
    )
    runs = stored(_runs(texts, length), "runs")
    shared = stored(runs.join(several(runs, ["anchor"], "anchors"), "anchor"), "shared")
    drop("runs", "anchors")

    # One run stands for all of equal text; anchors with a single text need no closer look.
    texts_of_runs = stored(
        shared.groupBy("anchor", "whole").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "start", "windows", "lead")).alias("one")
        ),
        "texts",
    )
    closer = (
        texts_of_runs.join(several(texts_of_runs, ["anchor"], "ambiguous"), "anchor")
        .select("one.*", "anchor", (F.col("copies") == 1).alias("single"))
        .groupBy("id").agg(F.collect_list(F.struct("start", "windows", "lead", "anchor", "single")).alias("runs"))
    )
    apart = stored(
        texts.join(closer, "id").select("id", "text", F.explode("runs").alias("run")).select(
            "id", "run.*", F.expr(f"substring(text, run.start + 1, run.windows + {length - 1})").alias("text")
        ),
        "apart",
    )
    cells = stored(_cells(apart, length), "cells")
    alike = cells.join(several(cells, ["common"], "common"), "common").select("id", "start", "cell")
    windows = stored(_windows(apart.join(alike, ["id", "start"]), length), "windows")
    drop("ambiguous", "apart", "cells", "common")
    repeated = several(windows, ["anchor", "window"], "repeated")
    spans = (
        shared.join(texts_of_runs.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"])
        .select("id", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))
        .unionByName(
            windows.where("single").join(repeated, ["anchor", "window"])
            .select("id", "start", (F.col("start") + length).alias("end"))
        )
        .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    return _cut(texts.join(spans, "id", "left"), id_col)


def _cut(docs: DataFrame, id_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                if not spans.is_valid:
                    removed.append([])
                    kept.append(text)
                    continue
                start, end = (spans.values.field(k).to_numpy() for k in range(2))
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                start, end = start[new].tolist(), end[np.append(new[1:] - 1, len(end) - 1)].tolist()
                removed.append([{"start": a, "end": b} for a, b in zip(start, end)])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *end], [*start, len(text)])))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([len(t) if (t := x.as_buffer()) else 0 for x in batch.column(1)], pa.int64()),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary()),
                ],
                names=[id_col, "n_bytes", "removed", "kept"],
            )

    return docs.mapInArrow(run, f"`{id_col}` bigint, n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary")
