"""Jobs over files: uploaded sheet files in, relative frequencies out as CSV and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcohort.operators import composition
from cellcohort.session import work_dir
from cellcohort.sources.csv_files import read_csv, write_csv
from cellcohort.sources.sheet_files import file_errors, parse_files, spread_files
from cellcohort.sources.tables import read_table, sample_sheet

RELATIVE_FREQUENCY_TYPES = {
    "sample": "string",
    "total_count": "bigint",
    "population": "string",
    "count": "bigint",
    "percentage": "double",
}


def ingest_sheet_files(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse every uploaded file into typed rows and write them as a Parquet table.

    Empty files and files lacking columns give no rows; ``sheet_file_errors``
    lists them. Returns the written rows.
    """
    path = out_path or work_dir(spark, "sheet-rows")
    parse_files(spread_files(read_table(spark, tables_dir, "sheet_files"))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sheet_file_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded files that cannot be read into rows, with the reason and the absent columns."""
    return file_errors(spread_files(read_table(spark, tables_dir, "sheet_files")))


def csv_roundtrip(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the relative-frequency table as headed CSV, then read it back by header name.

    Returns the rows read back; they equal the written rows as a multiset.
    """
    path = out_path or work_dir(spark, "relative-frequencies-csv")
    result = composition.relative_frequencies(sample_sheet(spark, tables_dir), ["sample"])
    write_csv(result, path)
    back = read_csv(spark, path, list(RELATIVE_FREQUENCY_TYPES), RELATIVE_FREQUENCY_TYPES, missing_tokens=())
    return back.select(*RELATIVE_FREQUENCY_TYPES)
