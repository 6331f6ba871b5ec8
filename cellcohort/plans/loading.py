"""Jobs that prepare sheet rows for the warehouse: dedup, normalization, keys, pre-load checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcohort.operators import normalize, profiling
from cellcohort.operators.harmonize import harmonize
from cellcohort.operators.repair import repair_lines
from cellcohort.schema import FOREIGN_KEYS, PRIMARY_KEYS, SUBJECT_ATTRIBUTES
from cellcohort.session import work_dir
from cellcohort.sources import catalog
from cellcohort.sources.tables import read_table, sample_sheet, warehouse


def deduplicate_sheet(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Collapse replayed sheet rows to one per (sheet, line_no) and write them as a Parquet table.

    Returns the written table, read back.
    """
    path = out_path or work_dir(spark, "sheet-lines")
    normalize.lines(sample_sheet(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CODED_COLUMNS = ("condition", "sex", "treatment", "response", "sample_type")


def harmonize_sheet(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write all sheet rows with one spelling per coded value, so that cohort filters miss no line; returns the written rows.

    Values are variants of each other if they differ only in case and in white space at their ends.
    """
    path = out_path or work_dir(spark, "harmonized-sheet")
    harmonize(sample_sheet(spark, tables_dir), CODED_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def repair_sheets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mend incoming sheets so that a few bad lines no longer keep whole sheets from loading.

    Writes the lines to load to ``lines`` in ``out_dir``, as sheet rows, and the others to ``quarantine`` with the rules that
    they break. Returns each distinct line's status and subject attributes.
    """
    folder = out_dir or work_dir(spark, "repaired-sheets")
    lines = normalize.lines(sample_sheet(spark, tables_dir))
    repaired = repair_lines(lines, read_table(spark, tables_dir, "subjects"), read_table(spark, tables_dir, "projects"))
    repaired.write.parquet(f"{folder}/repaired")
    repaired = spark.read.parquet(f"{folder}/repaired")
    repaired.where("status != 'set_aside'").select(lines.columns).write.parquet(f"{folder}/lines")
    repaired.where("status = 'set_aside'").drop("status").write.parquet(f"{folder}/quarantine")
    return repaired.select("sheet", "line_no", "status", *SUBJECT_ATTRIBUTES)


def normalize_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects dimension of a fresh load of all sheets."""
    return normalize.projects(sample_sheet(spark, tables_dir))


def normalize_treatments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treatments dimension of a fresh load of all sheets."""
    return normalize.treatments(sample_sheet(spark, tables_dir))


def normalize_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects dimension of a fresh load of all sheets."""
    return normalize.subjects(sample_sheet(spark, tables_dir))


def normalize_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples table of a fresh load: one keyed row per sheet line."""
    return normalize.samples(sample_sheet(spark, tables_dir))


def normalize_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell-counts table of a fresh load: each line's counts keyed to its own sample."""
    return normalize.cell_counts(sample_sheet(spark, tables_dir))


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys for subject names new to the store, after the largest stored subject_id."""
    return normalize.new_subject_keys(sample_sheet(spark, tables_dir), read_table(spark, tables_dir, "subjects"))


def stored_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming names already present in the store, by kind."""
    return profiling.stored_name_matches(sample_sheet(spark, tables_dir), warehouse(spark, tables_dir))


def batch_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet lines that would fail their sheet's load, with each broken rule."""
    return profiling.batch_violations(
        sample_sheet(spark, tables_dir), read_table(spark, tables_dir, "subjects"), read_table(spark, tables_dir, "projects")
    )


def subject_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject names whose attributes disagree across sheet lines and stored subjects."""
    return profiling.subject_conflicts(
        sample_sheet(spark, tables_dir), read_table(spark, tables_dir, "subjects"), read_table(spark, tables_dir, "projects")
    )


def sample_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample names used by different lines with different counts."""
    return profiling.sample_name_collisions(sample_sheet(spark, tables_dir))


def category_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of the categorical sheet columns with row counts and lengths."""
    return profiling.category_profile(sample_sheet(spark, tables_dir))


def sheet_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet: replays, late lines, lines with missing counts and all-zero lines."""
    return profiling.sheet_quality_report(sample_sheet(spark, tables_dir))


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines, samples and subjects per project/condition/treatment/type/response cohort."""
    return profiling.cohort_sizes(sample_sheet(spark, tables_dir))


def approx_cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct samples and subjects per project."""
    return profiling.approx_cohort_sizes(sample_sheet(spark, tables_dir))


def catalog_load(
    spark: SparkSession, tables_dir: str, database: str | None = None, location: str | None = None
) -> DataFrame:
    """Load all sheets as a fresh warehouse into catalog tables, then report on the tables read back by name.

    Creates ``database`` (default: a new name) with the five typed tables under
    ``location`` (default: a new folder under the checkpoint folder), appends
    the normalized tables, and returns per table: ``rows``, ``distinct_keys``
    and ``orphan_references`` (non-NULL references to no parent row).
    """
    location = location or work_dir(spark, "catalog")
    database = database or f"cellcohort_{location.rsplit('-', 1)[-1]}"
    catalog.create_warehouse(spark, database, location)
    catalog.append_all(normalize.fresh_load(sample_sheet(spark, tables_dir)), database)
    stored = catalog.read_warehouse(spark, database)
    zero = F.lit(0).cast("bigint")
    parts = [
        stored[table].agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(key).alias("distinct_keys"),
            zero.alias("orphan_references"),
        )
        for table, key in PRIMARY_KEYS.items()
    ]
    parts += [
        stored[child]
        .where(F.col(column).isNotNull())
        .join(stored[parent].select(F.col(parent_key).alias(column)), column, "left_anti")
        .agg(F.lit(child).alias("table_name"), zero.alias("rows"), zero.alias("distinct_keys"), F.count(F.lit(1)).alias("orphan_references"))
        for child, column, parent, parent_key in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "distinct_keys", "orphan_references")]
    )
