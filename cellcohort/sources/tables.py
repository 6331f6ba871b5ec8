"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir``, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def sample_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows of uploaded sample sheets, one per sheet line, replays included."""
    return read_table(spark, tables_dir, "sample_sheet")


def warehouse(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five stored warehouse tables, by name."""
    return {
        name: read_table(spark, tables_dir, name)
        for name in ("projects", "treatments", "subjects", "samples", "cell_counts")
    }


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet files at ``path``, or None when the path does not exist; other failures are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
