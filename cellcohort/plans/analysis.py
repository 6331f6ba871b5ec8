"""The main analysis run over all sheet rows.

Writes, in order: the long relative-frequency table as headed CSV, the box
statistics and box points of the default cohort, and the responder
comparison on counts with labels and significance flags. Each output is
written before the next step starts, and any failure stops the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcohort.operators import composition, stats
from cellcohort.operators.cohort import select_cohort
from cellcohort.schema import POPULATIONS
from cellcohort.session import work_dir
from cellcohort.sources.csv_files import write_csv
from cellcohort.sources.tables import sample_sheet


def run_analysis(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all analysis outputs under ``out_dir`` and return the comparison table as written.

    Outputs: ``relative_frequencies`` (CSV), ``box_summary``, ``box_points``
    and ``comparison`` (Parquet).
    """
    out = (out_dir or work_dir(spark, "analysis")).rstrip("/")
    sheet = sample_sheet(spark, tables_dir)
    write_csv(composition.relative_frequencies(sheet, ["sample"]), f"{out}/relative_frequencies")

    cohort = select_cohort(sheet)
    long = composition.unpivot_counts(
        cohort.where(cohort["response"].isNotNull()), ["sheet", "line_no", "sample", "response"], value="value"
    )
    stats.box_summary(long).write.mode("overwrite").parquet(f"{out}/box_summary")
    summary = spark.read.parquet(f"{out}/box_summary")
    stats.box_points(long, summary).select(
        "sheet", "line_no", "sample", "population", "response", "value", "is_outlier"
    ).write.mode("overwrite").parquet(f"{out}/box_points")

    comparison = stats.compare_response(cohort.select("response", *POPULATIONS))
    comparison.write.mode("overwrite").parquet(f"{out}/comparison")
    return spark.read.parquet(f"{out}/comparison")
