"""Groups of documents that share most of their five-word shingles.

Each document is a point: its shingles are hashed into groups, and the point's coordinates are the
groups' counts. The overlap of two documents is at most the sum of the smaller counts, which also holds
between boxes of points, so an R-tree skips most pairs. What remains is verified on the shingles themselves.

One tree over all documents would compare most pages with each other, as unrelated texts of a length lie
close together in every coordinate. So trees are built within regions: documents connected by equal
bands of min-hashes. At the least similarity that counts, two documents miss all bands once in a billion pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcohort.llm.components import connected_components
from cellcohort.llm.hashing import Stretches, mix
from cellcohort.session import work_dir

SHINGLE = 5
GROUPS = 128
BANDS, ROWS = 40, 4
#: Points of a region that one task compares with as many others; larger regions are split into parts.
PART = 20_000
LEAF = 32
#: Two sets link when overlap / union >= 4 / 5, that is 9 * overlap >= 4 * (sum of sizes).
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_draw = np.random.default_rng(7)
_flip = _draw.integers(0, 2**32, BANDS * ROWS, np.uint32)[:, None]
_times = _draw.integers(0, 2**31, BANDS * ROWS, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)


def shingles(text: pa.Scalar) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; fewer words than a shingle form one together."""
    data = LOWER[np.frombuffer(text.as_buffer() or b"", np.uint8)]
    word = np.concatenate([[False], ~SPACE[data], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    words = Stretches(data).between(edges[::2], edges[1::2])
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    found = np.sort(Stretches(words).of_length(size) + np.uint64(SHINGLE - size))
    return found[np.append(True, found[1:] != found[:-1])]


def _sketches(docs: DataFrame) -> DataFrame:
    """Per text: size and digest of its shingle set, the point, and the keys of its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, points, bands = [], [], [], []
            for text in batch.column(1):
                found = shingles(text)
                sizes.append(len(found))
                digests.append(np.array([found.sum(), mix(found ^ np.uint64(len(found))).sum()], np.uint64).tobytes())
                points.append(np.bincount(found >> np.uint64(57), minlength=GROUPS).astype(np.uint32).tobytes())
                if not len(found):
                    bands.append([])
                    continue
                short, least = found.astype(np.uint32), np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
                for k in range(0, len(short), 2048):
                    least = np.minimum(least, ((short[k : k + 2048] ^ _flip) * _times).min(axis=1))
                keys = least.astype(np.uint64).reshape(BANDS, ROWS)
                key = np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + keys[:, k])
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(points, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "size", "digest", "point", "bands"],
            )

    return docs.mapInArrow(run, "id bigint, size bigint, digest binary, point binary, bands array<bigint>")


class Tree:
    """An R-tree over count vectors, split at the median of the widest coordinate."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, groups: np.ndarray, rows: np.ndarray) -> None:
        self.rows, self.top = rows, points[rows].max(axis=0)
        self.low, self.high = sizes[rows].min(), sizes[rows].max()
        self.group = groups[rows[0]] if (groups[rows] == groups[rows[0]]).all() else None
        self.children = []
        if len(rows) > LEAF:
            keys = np.column_stack([sizes[rows], points[rows]])
            widest = int(np.argmax(keys.max(axis=0).astype(np.int64) - keys.min(axis=0)))
            order = rows[np.argsort(keys[:, widest], kind="stable")]
            self.children = [Tree(points, sizes, groups, part) for part in np.array_split(order, 2)]


def near_pairs(points: np.ndarray, sizes: np.ndarray, groups: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Row pairs of different ``groups`` that can link by their points.

    ``side`` is 0 or 1: with both present, only pairs across sides are sought.
    """
    sides = [Tree(points, sizes, groups, rows) for k in (0, 1) if len(rows := np.flatnonzero(side == k))]
    found, stack = [np.empty((0, 2), np.int64)], [(sides[0], sides[-1])]
    while stack:
        a, b = stack.pop()
        if a.group is not None and a.group == b.group or 5 * a.high < 4 * b.low or 5 * b.high < 4 * a.low:
            continue
        if 9 * np.minimum(a.top, b.top).sum() < 4 * (a.low + b.low):
            continue
        if a is b and a.children:
            stack += [(a.children[0], a.children[0]), (a.children[0], a.children[1]), (a.children[1], a.children[1])]
        elif a.children and (len(a.rows) >= len(b.rows) or not b.children):
            stack += [(child, b) for child in a.children]
        elif b.children:
            stack += [(a, child) for child in b.children]
        else:
            bound = np.minimum(points[a.rows][:, None], points[b.rows]).sum(axis=2)
            near = (9 * bound >= 4 * (sizes[a.rows][:, None] + sizes[b.rows])) & (groups[a.rows][:, None] != groups[b.rows])
            i, j = np.nonzero(np.triu(near, 1) if a is b else near)
            found.append(np.column_stack([a.rows[i], b.rows[j]]))
    return np.concatenate(found)


def _search(members: DataFrame) -> DataFrame:
    """Pairs that can link between components of a region. ``members``: region, id, size, point, component."""
    parts = members.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    spread = (
        members.join(parts, "region").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.frombuffer(b"".join(rows["point"]), np.uint32).reshape(len(rows), GROUPS).astype(np.int32)
        side = (rows["part"] != rows["low"]).to_numpy(np.int64)
        ids = rows["id"].to_numpy()
        if (rows["low"] != rows["high"]).any() and len(set(side)) < 2:
            return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
        found = near_pairs(points, rows["size"].to_numpy(), rows["component"].to_numpy(), side)
        return pd.DataFrame({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return spread.groupBy("region", "low", "high").applyInPandas(search, "a bigint, b bigint")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose shingle sets link, by the texts themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept = None, None
        for batch in batches:
            good = []
            for b, text, other in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                if b != last:
                    last, kept = b, shingles(other)
                found = shingles(text)
                overlap = len(np.intersect1d(found, kept, assume_unique=True))
                good.append(9 * overlap >= 4 * (len(found) + len(kept)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id_col``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two documents link when they share at least 80 % of their shingles' union. Texts without words, and
    null ones, have no shingles and link with nothing. Ids must be unique and not null.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "similar-texts")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    sketches = stored(_sketches(texts), "sketches")

    # Equal sets link; the smallest id stands for them from here on.
    sets = sketches.where("size > 0").groupBy("digest").agg(F.min("id").alias("first"))
    first = stored(
        sketches.select("id", "size", "digest").join(sets, "digest", "left")
        .select("id", "size", F.coalesce("first", "id").alias("first")), "first"
    )
    one = sketches.where("size > 0").join(first.where("id = first").select("id"), "id")

    # Regions: each document hangs on the smallest one with an equal band.
    bands = one.select("id", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    near = stored(bands.join(hubs, "band").where("id != b").select(F.col("id").alias("a"), "b").distinct(), "near")
    regions = stored(connected_components(near, f"{folder}/region-rounds"), "regions")
    texts = stored(texts.join(regions.select("id"), "id"), "texts")

    # Links to the hubs join most of a region; the tree is searched between the components that remain.
    links = stored(_linked(near, texts), "links")
    joined = connected_components(links, f"{folder}/link-rounds")
    members = stored(
        regions.withColumnRenamed("component", "region").join(joined, "id", "left")
        .withColumn("component", F.coalesce("component", "id")), "members"
    )
    open_regions = members.groupBy("region").agg(F.min("component").alias("l"), F.max("component").alias("h")).where("l != h")
    points = members.join(open_regions.select("region"), "region").join(one.select("id", "size", "point"), "id")
    more = stored(_linked(stored(_search(points), "searched"), texts), "more-links")
    found = connected_components(links.union(more), f"{folder}/all-rounds")
    return (
        first.join(found.withColumnRenamed("id", "first"), "first", "left")
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
    )
