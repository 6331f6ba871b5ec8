"""Keys and integrity rules of the warehouse, as DataFrame jobs.

Parquet tables enforce no primary key, uniqueness, not-null, foreign-key,
width or cascade rule, so each rule is a job: the checks return the
violations as rows, and the deletes return the listing of removed rows plus
the remaining tables, to be written to a new location.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.functions.checks import declared_length, outside_int32
from cellcohort.schema import CASCADES, FOREIGN_KEYS, INT_COLUMNS, PRIMARY_KEYS, TEXT_LIMITS, UNIQUE_NAMES
from cellcohort.session import checkpoint_dir


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL values occurring more than once in a key or unique-name column.

    Columns: table_name, column_name, value (as text), occurrences.
    """
    rules = [(t, k) for t, k in PRIMARY_KEYS.items()] + [(t, c) for t, c in UNIQUE_NAMES.items()]
    frames = [
        tables[t]
        .where(F.col(c).isNotNull())
        .groupBy(c)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), "occurrences")
        for t, c in rules
    ]
    return _union(frames)


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows with a NULL in a required column: table_name, row_id (the key), column_name."""
    frames = []
    for t, key in PRIMARY_KEYS.items():
        required = [key] + ([UNIQUE_NAMES[t]] if t in UNIQUE_NAMES else [])
        for c in required:
            frames.append(
                tables[t]
                .where(F.col(c).isNull())
                .select(F.lit(t).alias("table_name"), F.col(key).cast("bigint").alias("row_id"), F.lit(c).alias("column_name"))
            )
    return _union(frames)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key.

    Columns: table_name, row_id (the child's key), column_name, missing_id.
    NULL references are valid. Each check is an anti-join against the
    parent's distinct keys.
    """
    frames = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
        refs = tables[child].where(F.col(column).isNotNull()).select(
            F.col(PRIMARY_KEYS[child]).cast("bigint").alias("row_id"), F.col(column).cast("bigint").alias("missing_id")
        )
        orphans = refs.join(keys, refs["missing_id"] == keys["_parent_key"], "left_anti")
        frames.append(
            orphans.select(F.lit(child).alias("table_name"), "row_id", F.lit(column).alias("column_name"), "missing_id")
        )
    return _union(frames)


def _domain_rules(table: str) -> dict[str, Column]:
    """Per limited column of ``table``: true where its value is too long or outside 32-bit integers."""
    long = {c: declared_length(c) > limit for t, c, limit in TEXT_LIMITS if t == table}
    return long | {c: outside_int32(c) for t, c in INT_COLUMNS if t == table}


def check_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values too long for their declared width or outside 32-bit integers.

    Columns: table_name, row_id, column_name, value (as text). Widths count
    Unicode characters and ignore trailing spaces; NULL always passes.
    """
    frames = []
    for t in PRIMARY_KEYS:
        # All of a table's rules are tested on one scan of it.
        values = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), bad.alias("bad"))
                for c, bad in _domain_rules(t).items()
            ]
        )
        row_id = F.col(PRIMARY_KEYS[t]).cast("bigint").alias("row_id")
        frames.append(
            tables[t]
            .select(F.lit(t).alias("table_name"), row_id, F.inline(F.filter(values, lambda v: v["bad"])))
            .drop("bad")
        )
    return _union(frames)


def refusal_reasons(table: str, rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` of ``table`` with ``reason``: why a store that enforces the rules refuses the row, or NULL.

    The first that holds: null_name, out_of_domain, no_parent (no such key in ``parents``, the rows
    accepted before), duplicate_name (an accepted row with a smaller key has the name).
    """
    key, name = PRIMARY_KEYS[table], UNIQUE_NAMES.get(table)
    columns = rows.columns
    orphan = F.lit(False)
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child == table:
            keys = parents[parent].select(F.col(parent_key).alias(f"_{column}"))
            rows = rows.join(keys, F.col(column) == F.col(f"_{column}"), "left")
            orphan = orphan | (F.col(column).isNotNull() & F.col(f"_{column}").isNull())
    broken = reduce(lambda a, b: a | b, [F.coalesce(bad, F.lit(False)) for bad in _domain_rules(table).values()])
    reason = F.when(broken, "out_of_domain").when(orphan, "no_parent")
    if name is None:
        return rows.select(*columns, reason.alias("reason"))
    judged = rows.select(*columns, F.when(F.col(name).isNull(), "null_name").otherwise(reason).alias("reason"))
    # The smallest key of each name is unique, so a common name's rows never meet in one task.
    first = judged.where("reason is null").groupBy(name).agg(F.min(key).alias("_first")).select("_first")
    again = F.when(F.col("_first").isNull(), "duplicate_name")
    return judged.join(first, F.col(key) == F.col("_first"), "left").select(
        *columns, F.coalesce("reason", again).alias("reason")
    )


def samples_count_rows(samples: DataFrame, cell_counts: DataFrame) -> DataFrame:
    """Samples that do not have exactly one cell_counts row: sample_id, count_rows (0 or >= 2)."""
    per_sample = (
        cell_counts.where(F.col("sample_id").isNotNull()).groupBy("sample_id").agg(F.count(F.lit(1)).alias("count_rows"))
    )
    joined = samples.select("sample_id").join(per_sample, "sample_id", "left")
    return joined.select("sample_id", F.coalesce("count_rows", F.lit(0)).cast("bigint").alias("count_rows")).where(
        F.col("count_rows") != 1
    )


def cascade_delete(
    tables: Mapping[str, DataFrame], table: str, condition: Column
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the rows of ``table`` matching ``condition`` and, by cascade, their descendants.

    Cascades follow projects -> subjects -> samples -> cell_counts. A row is
    deleted when its key equals a deleted key; NULL references never match.
    Returns the listing of deleted rows (table_name, row_id) and the remaining
    tables; tables outside the cascade are returned unchanged. Runs one job per
    level to write that level's deleted keys to the checkpoint folder.
    """
    key = PRIMARY_KEYS[table]
    checkpoint_dir(tables[table].sparkSession)
    # Each level's deleted keys are written once: the next level, the listing and the remaining
    # table all read them, and a large delete would otherwise recompute the whole chain above it.
    deleted_keys: dict[str, DataFrame] = {
        table: tables[table].where(condition).select(F.col(key).alias("_k")).distinct().checkpoint(eager=True)
    }
    removed = {table: tables[table].where(F.coalesce(condition, F.lit(False)))}
    for parent, parent_key, child, ref in CASCADES:
        if parent not in deleted_keys or child not in tables:
            continue
        gone = deleted_keys[parent]
        rows = tables[child].join(gone, tables[child][ref] == gone["_k"], "left_semi")
        removed[child] = rows
        deleted_keys[child] = rows.select(F.col(PRIMARY_KEYS[child]).alias("_k")).distinct().checkpoint(eager=True)
    remaining = dict(tables)
    listing = []
    for t, rows in removed.items():
        k = PRIMARY_KEYS[t]
        listing.append(rows.select(F.lit(t).alias("table_name"), F.col(k).cast("bigint").alias("row_id")))
        gone = deleted_keys[t]
        remaining[t] = tables[t].join(gone, tables[t][k].eqNullSafe(gone["_k"]), "left_anti")
    return _union(listing).distinct(), remaining


def delete_set_null(
    tables: Mapping[str, DataFrame], condition: Column
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete matching treatments; their samples stay with treatment_id set to NULL.

    Returns the listing (table_name, row_id, action 'deleted' or 'nulled')
    and the updated treatments and samples.
    """
    treatments, samples = tables["treatments"], tables["samples"]
    gone = treatments.where(F.coalesce(condition, F.lit(False))).select(F.col("treatment_id").alias("_k")).distinct()
    kept_treatments = treatments.join(gone, treatments["treatment_id"].eqNullSafe(gone["_k"]), "left_anti")
    flagged = samples.join(gone.withColumn("_hit", F.lit(True)), samples["treatment_id"] == gone["_k"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    updated_samples = flagged.select(
        *[F.when(hit, F.lit(None).cast("bigint")).otherwise(F.col(c)).alias(c) if c == "treatment_id" else F.col(c) for c in samples.columns]
    )
    listing = (
        treatments.join(gone, treatments["treatment_id"] == gone["_k"], "left_semi")
        .select(F.lit("treatments").alias("table_name"), F.col("treatment_id").cast("bigint").alias("row_id"), F.lit("deleted").alias("action"))
        .unionByName(
            flagged.where(hit).select(
                F.lit("samples").alias("table_name"), F.col("sample_id").cast("bigint").alias("row_id"), F.lit("nulled").alias("action")
            )
        )
    )
    updated = dict(tables)
    updated["treatments"] = kept_treatments
    updated["samples"] = updated_samples
    return listing, updated
