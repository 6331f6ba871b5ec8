"""Changes in population frequencies over a subject's time points.

Each subject's baseline lines are first reduced to one row of mean
percentages (a map-side-combined ``groupBy``), so joining later lines to
their baseline emits one row per later line, never all pairs of a subject's
lines. The join and aggregation run on wide rows; the long form is made last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcohort.functions.counts import percentage, total_count
from cellcohort.schema import BASELINE_TIME, POPULATIONS

SUBJECT_KEY = ("project", "subject")
LINE_COLUMNS = ("sheet", "line_no", "sample", "treatment", "response")
LINE_KEY = ("sheet", "line_no")


def change_from_baseline(
    sheet: DataFrame,
    subject_key: Sequence[str] = SUBJECT_KEY,
    time_col: str = "time_from_treatment_start",
    baseline_time: int = BASELINE_TIME,
    populations: Sequence[str] = POPULATIONS,
    line_columns: Sequence[str] = LINE_COLUMNS,
    line_key: Sequence[str] = LINE_KEY,
) -> DataFrame:
    """Per line after the baseline time and population: the subject's baseline percentage, the
    line's percentage and their difference.

    ``sheet`` may hold exact replays of a line (equal on ``line_key``); each line counts once.
    Rows are filtered before replays are removed, so the filters reach the scan and only the
    rows in use are shuffled. A subject is identified by ``subject_key`` (all parts non-NULL). Its baseline percentage is
    the mean over its lines at ``baseline_time`` with a percentage; subjects without baseline
    lines give no rows. Percentages are NULL when a count is NULL or the total is 0, and then so
    is the change.
    """
    key = list(subject_key)
    total = total_count(populations)
    known = sheet
    for c in key:
        known = known.where(F.col(c).isNotNull())
    def wide(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates(list(line_key)).select(
            *key, *line_columns, time_col, *[percentage(F.col(p), total).alias(p) for p in populations]
        )

    baseline = (
        wide(known.where(F.col(time_col) == baseline_time))
        .groupBy(*key)
        .agg(*[F.avg(p).alias(f"_b_{p}") for p in populations])
    )
    later = wide(known.where(F.col(time_col) > baseline_time))
    joined = later.join(baseline, key)
    ids = [*key, *line_columns, time_col]
    pairs = F.array(
        *[
            F.struct(F.lit(p).alias("population"), F.col(f"_b_{p}").alias("baseline_percentage"), F.col(p).alias("percentage"))
            for p in populations
        ]
    )
    return joined.select(*ids, F.inline(pairs)).withColumn(
        "change", F.col("percentage") - F.col("baseline_percentage")
    )
