"""Python steps over Arrow batches: new columns beside the rows they were computed from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Rows whose new columns are held in memory together.
ROWS_AT_ONCE = 1_000


def add_columns(
    df: DataFrame,
    source: str,
    schema: str,
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with the columns of ``schema`` computed from column ``source``, batch by batch.

    ``make`` runs once per task and returns the function from a batch's values to the new columns. Only
    ``keep`` (default: every column) travels through Python; columns of ``df`` that have a new
    column's name are replaced.
    """
    added = T.StructType.fromDDL(schema)
    names = {f.name.lower() for f in added}
    kept = [c for c in (keep if keep is not None else df.columns) if c.lower() not in names]
    inner = source if source in kept else "__text"  # a kept source travels once
    while inner != source and inner in kept:
        inner += "_"
    sent = kept if inner == source else [*kept, source]
    place = sent.index(source)
    out = T.StructType([df.schema[c] for c in kept] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, b.num_rows, ROWS_AT_ONCE)):
            columns = compute(batch.column(place))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *columns], names=[*kept, *added.names])
        batch = columns = None
        pa.default_memory_pool().release_unused()  # the worker outlives the task

    columns = [df[quoted(c)] for c in kept]
    return df.select(*columns, *([] if inner == source else [df[quoted(source)].alias(inner)])).mapInArrow(run, out)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
