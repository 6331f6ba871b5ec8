"""Uploaded CSV files taken as they come: load them into the stored tables, or analyse each by itself.

Each upload is one row of ``sheet_files``. Files are parsed once and their typed rows written before
any other step reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcohort.operators import composition, stats
from cellcohort.operators.cohort import select_cohort
from cellcohort.plans.load import ledger, load_sheets
from cellcohort.schema import POPULATIONS
from cellcohort.session import work_dir
from cellcohort.sources.csv_files import write_csv
from cellcohort.sources.sheet_files import file_errors, parse_files, spread_files, with_header
from cellcohort.sources.tables import read_table, warehouse

UPLOAD = "file_id bigint"


def load_uploads(spark: SparkSession, files: DataFrame, stored: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Load each upload as one batch, in order of arrival then id, and report what became of it.

    ``status`` is 'unreadable' (empty, or columns missing), 'resent' (an earlier upload has the same name and
    content), 'rejected' (a line breaks a load rule or holds a number that is none) or 'accepted'. Rows go
    below ``out_dir``, laid out as by ``load_sheets``; a run there continues where an earlier one stopped.
    """
    uploads = with_header(files).select(
        "file_id", "file_name", "received_at", F.sha2("content", 256).alias("digest"),
        ((F.col("content") != "") & (F.size("_missing") == 0)).alias("readable"),
        F.size("_data").cast("bigint").alias("lines"),
    ).checkpoint(eager=True)
    first = uploads.groupBy("file_name", "digest").agg(F.min(F.struct("received_at", "file_id")).alias("first"))
    uploads = uploads.join(first.select("first.file_id", F.lit(True).alias("is_first")), "file_id", "left")

    fresh = files.join(uploads.where("readable and is_first").select("file_id"), "file_id", "left_semi")
    rows = work_dir(spark, "upload-rows")
    parse_files(fresh, keep=["received_at"], misread="misread").withColumnRenamed("row_no", "line_no").write.parquet(rows)
    lines = spark.read.parquet(rows)
    load_sheets(spark, lines.drop("misread"), stored, out_dir, UPLOAD, lines.where("misread").select("file_id"))

    status = (
        F.when(~F.col("readable"), "unreadable").when(F.col("is_first").isNull(), "resent")
        .when(~F.col("accepted"), "rejected").otherwise("accepted")  # a file without lines has no ledger entry
    )
    added = ["new_projects", "new_treatments", "new_subjects", "new_samples"]
    return uploads.join(ledger(spark, out_dir, UPLOAD).drop("lines"), "file_id", "left").select(
        "file_id", "file_name", status.alias("status"),
        F.when(F.col("readable"), F.col("lines")).otherwise(0).alias("lines"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in added],
    )


def load_sheet_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all uploaded files on top of the stored tables; one report row per upload."""
    files = spread_files(read_table(spark, tables_dir, "sheet_files"))
    return load_uploads(spark, files, warehouse(spark, tables_dir), out_dir or work_dir(spark, "uploads"))


def analyze_uploads(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Relative frequencies and the responder comparison of the default cohort, for each upload by itself.

    Writes ``relative_frequencies`` (CSV), ``comparison``, ``unreadable_files`` (with the reason) and the
    parsed ``rows`` under ``out_dir``. Every readable file has a row per population in the comparison.
    """
    file_errors(files).write.mode("overwrite").parquet(f"{out_dir}/unreadable_files")
    parse_files(files).write.mode("overwrite").parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    write_csv(composition.relative_frequencies(rows, ["file_id", "sample"]), f"{out_dir}/relative_frequencies")

    readable = files.select("file_id").join(spark.read.parquet(f"{out_dir}/unreadable_files"), "file_id", "left_anti")
    cohort = select_cohort(rows).select("file_id", "response", *POPULATIONS)
    # A blank line per file belongs to no arm and keeps files without a cohort in the result.
    lines = cohort.unionByName(readable, allowMissingColumns=True)
    stats.compare_response(lines, ["file_id"]).write.mode("overwrite").parquet(f"{out_dir}/comparison")
    return spark.read.parquet(f"{out_dir}/comparison")


def analyze_sheet_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Analyse every uploaded file by itself; returns the comparison table as written."""
    files = spread_files(read_table(spark, tables_dir, "sheet_files"))
    return analyze_uploads(spark, files, (out_dir or work_dir(spark, "upload-analysis")).rstrip("/"))
