"""Integrity checks and rule-following deletes over the stored tables.

Deletes never modify the input: the listing of removed rows is returned and
the remaining tables are written as Parquet to a new folder (by default under
the session's checkpoint folder), one sub-folder per table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcohort.operators import integrity
from cellcohort.schema import PRIMARY_KEYS, WAREHOUSE_TABLES
from cellcohort.session import work_dir
from cellcohort.sources.tables import read_table, warehouse


def write_tables(tables: Mapping[str, DataFrame], out_dir: str) -> str:
    """Write each table as Parquet under ``out_dir/<name>``; returns ``out_dir``."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}")
    return out_dir


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate keys and names in the stored tables."""
    return integrity.check_unique(warehouse(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in required stored columns."""
    return integrity.check_not_null(warehouse(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored references that point to no parent row."""
    return integrity.check_foreign_keys(warehouse(spark, tables_dir))


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored values too long or too large for their declared columns."""
    return integrity.check_domains(warehouse(spark, tables_dir))


def samples_count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored samples without exactly one cell_counts row."""
    return integrity.samples_count_rows(read_table(spark, tables_dir, "samples"), read_table(spark, tables_dir, "cell_counts"))


def _cascade(spark: SparkSession, tables_dir: str, table: str, condition, names, out_dir: str | None) -> DataFrame:
    tables = {n: read_table(spark, tables_dir, n) for n in names}
    listing, remaining = integrity.cascade_delete(tables, table, condition)
    write_tables(remaining, out_dir or work_dir(spark, f"delete-{table}"))
    return listing


def cascade_delete_projects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete project 1 (the largest) with its subjects, samples and counts; write what remains."""
    return _cascade(
        spark, tables_dir, "projects", F.col("project_id") == 1, ["projects", "subjects", "samples", "cell_counts"], out_dir
    )


def cascade_delete_subjects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete healthy subjects with their samples and counts; write what remains."""
    return _cascade(
        spark, tables_dir, "subjects", F.col("condition") == "healthy", ["subjects", "samples", "cell_counts"], out_dir
    )


def cascade_delete_samples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete bone-marrow samples with their counts; write what remains."""
    return _cascade(spark, tables_dir, "samples", F.col("sample_type") == "bone_marrow", ["samples", "cell_counts"], out_dir)


def delete_treatments_set_null(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete treatment 'tr2'; its samples stay with a NULL treatment_id. Writes both tables."""
    tables = {n: read_table(spark, tables_dir, n) for n in ("treatments", "samples")}
    listing, updated = integrity.delete_set_null(tables, F.col("treatment_name") == "tr2")
    write_tables(updated, out_dir or work_dir(spark, "delete-treatments"))
    return listing


def migrate_warehouse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the stored tables to a new location that keeps every rule, setting aside the rows that break one.

    Parents go before children, so a refused row takes those that refer to it along. Copied rows go to
    ``out_dir/<table>``, refused ones with their ``reason`` to ``out_dir/refused/<table>``; returned is one
    row per refused row: table_name, row_id and reason.
    """
    out = (out_dir or work_dir(spark, "migrated")).rstrip("/")
    copied, refused = {}, []
    for name, rows in warehouse(spark, tables_dir).items():
        judged = integrity.refusal_reasons(name, rows.select(*[c for c, _ in WAREHOUSE_TABLES[name]]), copied)
        judged = judged.checkpoint(eager=True)
        write_tables({name: judged.where("reason is null").drop("reason")}, out)
        write_tables({name: judged.where("reason is not null")}, f"{out}/refused")
        copied[name] = spark.read.parquet(f"{out}/{name}")
        row_id = F.col(PRIMARY_KEYS[name]).cast("bigint").alias("row_id")
        refused.append(spark.read.parquet(f"{out}/refused/{name}").select(F.lit(name).alias("table_name"), row_id, "reason"))
    return reduce(DataFrame.unionByName, refused)
