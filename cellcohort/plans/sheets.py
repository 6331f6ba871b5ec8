"""Jobs over uploaded sample-sheet rows: composition, cohorts and responder statistics.

Every row of ``sample_sheet`` counts, replays included, unless a job says it
works on distinct lines. Cohort filters are plain equalities, so they reach
the Parquet scan as pushed filters, and only the columns a job names are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcohort.functions.counts import percentage, total_count
from cellcohort.functions.stats import round_half_even, significant
from cellcohort.operators import composition, stats
from cellcohort.operators.longitudinal import change_from_baseline
from cellcohort.operators.cohort import baseline_condition, select_cohort
from cellcohort.operators.outliers import composition_distance
from cellcohort.operators.regression import adjusted_effects
from cellcohort.operators.resampling import resampled_differences
from cellcohort.operators.screening import adjust_p_values
from cellcohort.schema import POPULATIONS
from cellcohort.session import work_dir
from cellcohort.sources.csv_files import write_csv
from cellcohort.sources.tables import sample_sheet

LINE = ["sheet", "line_no"]


def percentage_values() -> dict:
    """Each population's percentage of its row total, as the compared value."""
    total = total_count(POPULATIONS)
    return {p: percentage(F.col(p), total) for p in POPULATIONS}


def distinct_lines(sheet: DataFrame) -> DataFrame:
    """One row per (sheet, line_no): replays of a line are exact copies, so any copy will do."""
    return sheet.dropDuplicates(LINE)


def relative_frequencies(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Long relative frequencies of every sheet row, written as headed CSV.

    Columns: sample, total_count, population, count, percentage. The CSV goes
    to ``out_path`` (default: a new folder under the checkpoint folder),
    replacing earlier output; the computed rows are returned.
    """
    result = composition.relative_frequencies(sample_sheet(spark, tables_dir), ["sample"])
    write_csv(result, out_path or work_dir(spark, "relative-frequencies"))
    return result


def total_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet row: sheet, line_no, sample and the total of the five counts."""
    return composition.total_counts(sample_sheet(spark, tables_dir), ["sheet", "line_no", "sample"])


def wide_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet row: the total and each population's percentage, side by side."""
    return composition.wide_percentages(sample_sheet(spark, tables_dir), ["sheet", "line_no", "sample"])


def unpivot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five rows per sheet row: sheet, line_no, sample, response, population, count."""
    return composition.unpivot_counts(sample_sheet(spark, tables_dir), ["sheet", "line_no", "sample", "response"])


def cohort_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet rows of the default cohort (tr1, melanoma, PBMC), with their counts."""
    return select_cohort(sample_sheet(spark, tables_dir)).select(
        "sheet", "line_no", "sample", "response", "time_from_treatment_start", *POPULATIONS
    )


def group_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per response and population of the default cohort: n, mean and sample variance of the counts."""
    cohort = select_cohort(sample_sheet(spark, tables_dir))
    return stats.group_moments(cohort.select("response", *POPULATIONS))


def two_sample_t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded t-test of non-responders against responders per population, default cohort."""
    cohort = select_cohort(sample_sheet(spark, tables_dir)).select("response", *POPULATIONS)
    return stats.t_test(cohort)


def compare_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The responder comparison of the default cohort on raw counts, with flags and labels."""
    cohort = select_cohort(sample_sheet(spark, tables_dir)).select("response", *POPULATIONS)
    return stats.compare_response(cohort)


def compare_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The responder comparison of the default cohort on each population's percentage."""
    cohort = select_cohort(sample_sheet(spark, tables_dir)).select("response", *POPULATIONS)
    return stats.compare_response(cohort, value=percentage_values())


def response_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per population of the default cohort: how well its percentage alone tells responders apart, and where to cut."""
    cohort = select_cohort(sample_sheet(spark, tables_dir)).select("response", *POPULATIONS)
    return stats.separating_cutoffs(cohort, value=percentage_values()).withColumnsRenamed(
        {"n_a": "n_no", "n_b": "n_yes", "share_a": "no_share", "share_b": "yes_share"}
    ).select("population", "n_no", "n_yes", "auc", "cutoff", "yes_share", "no_share")


def compare_counts_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default-cohort responder comparison on counts with one mean per subject and arm.

    Distinct lines only; a subject is a (project, subject) pair, and missing counts drop out
    of their population's test rather than blanking it.
    """
    cohort = select_cohort(sample_sheet(spark, tables_dir)).where(
        F.col("project").isNotNull() & F.col("subject").isNotNull()
    )
    return stats.compare_subject_means(distinct_lines(cohort))


def compare_percentages_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-subject responder comparison on each population's percentage of its line total:
    one mean percentage per subject and arm, NULL percentages (a missing count or a zero total)
    dropping out of their population only."""
    cohort = select_cohort(sample_sheet(spark, tables_dir)).where(
        F.col("project").isNotNull() & F.col("subject").isNotNull()
    )
    return stats.compare_subject_means(distinct_lines(cohort), value=percentage_values())


def compare_counts_rank_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mann-Whitney rank-sum comparison of non-responders against responders per population,
    default cohort on raw counts: a test that needs no normality and resists count spikes.

    Every row counts, as in ``compare_counts``; NULL counts are left out of their population.
    Adds ``significant``: p below 0.05.
    """
    tested = stats.rank_sum_test(_cohort_long(spark, tables_dir, "count"))
    return tested.select(
        "population",
        F.col("n_a").alias("n_no"),
        F.col("n_b").alias("n_yes"),
        "u_statistic",
        "z_statistic",
        "p_value",
        F.coalesce(F.col("p_value") < F.lit(0.05), F.lit(False)).alias("significant"),
    )


def compare_counts_welch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default-cohort comparison on raw counts with Welch's unequal-variance t-test, for arms
    of very different spread. Every row counts; NULL counts are left out of their population.
    Adds ``significant``: p below 0.05.
    """
    tested = stats.welch_t_test(_cohort_long(spark, tables_dir, "count"))
    return tested.select(
        "population",
        F.col("n_a").alias("n_no"),
        F.col("n_b").alias("n_yes"),
        "df",
        "t_statistic",
        "p_value",
        F.coalesce(F.col("p_value") < F.lit(0.05), F.lit(False)).alias("significant"),
    )


COHORT = ["condition", "treatment", "sample_type"]


def _all_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_sheet(spark, tables_dir).select(*COHORT, "response", *POPULATIONS).dropna(subset=COHORT)


def compare_all_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison on counts for every (condition, treatment, sample_type) cohort in one pass."""
    return stats.compare_response(_all_cohorts(spark, tables_dir), by=COHORT, label=False)


def screen_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Populations that differ between responders and non-responders in any cohort, corrected for the number of tests.

    Cohorts and rows are those of ``compare_all_cohorts``, but a NULL count is left out of its population's test, as it would
    blank a whole cohort. p-values are adjusted over all cohorts and populations and rounded last.
    """
    tested = stats.t_test_from_moments(stats.arm_moments(_all_cohorts(spark, tables_dir), COHORT), COHORT, skip_missing=True)
    return adjust_p_values(tested).select(
        *COHORT,
        "population",
        F.col("n_a").alias("n_no"),
        F.col("n_b").alias("n_yes"),
        "t_statistic",
        *[round_half_even(c).alias(c) for c in ("p_value", "adjusted_p_value")],
    ).withColumn("significant", significant("adjusted_p_value"))


def adjusted_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether responders' percentages still differ once project, age, sex and time are accounted for, default cohort.

    Every row counts that has all of these, a subject and percentages. Standard errors allow for repeated samples of a subject.
    """
    given = ["project", "age", "sex", "time_from_treatment_start", "subject"]
    cohort = select_cohort(sample_sheet(spark, tables_dir)).where(F.col("response").isin("y", "n"))
    rows = cohort.select(*given, (F.col("response") == "y").cast("double").alias("responder"), *[v.alias(p) for p, v in percentage_values().items()])
    found = adjusted_effects(rows.dropna(), POPULATIONS, "responder", ["age"], ["sex", "time_from_treatment_start"], "project", "subject")
    p = round_half_even("p_value").alias("p_value")
    return found.select(
        F.col("outcome").alias("population"), "n", F.col("clusters").alias("subjects"), "effect", "std_error", p
    ).withColumn("significant", significant("p_value"))


def resampled_comparison(spark: SparkSession, tables_dir: str, repeats: int = 2_000, seed: int = 0) -> DataFrame:
    """Whether responders' percentages differ more than when subjects are called responders by chance, default cohort.

    A subject counts once, with the mean of its distinct lines, so neither repeated samples nor single extreme counts
    feign a difference. ``adjusted_p_value`` allows for the five populations being compared at once.
    """
    unit = ["project", "subject", "response"]
    cohort = select_cohort(sample_sheet(spark, tables_dir)).where(F.col("response").isin("y", "n")).dropna(subset=unit)
    subjects = distinct_lines(cohort).groupBy(*unit).agg(*[F.avg(v).alias(p) for p, v in percentage_values().items()])
    found = resampled_differences(
        subjects.withColumn("responder", F.col("response") == "y"), unit, "responder", POPULATIONS, repeats, seed
    )
    return found.select(
        F.col("name").alias("population"), F.col("n_false").alias("n_no"), F.col("n_true").alias("n_yes"), "difference",
        "p_value", "adjusted_p_value",
    ).withColumn("significant", significant("adjusted_p_value"))


def unusual_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each distinct line's whole composition lies from others of its sample type.

    Large distances point to faulty measurements that no single population shows.
    """
    lines = distinct_lines(sample_sheet(spark, tables_dir).select(*LINE, "sample", "sample_type", *POPULATIONS))
    return composition_distance(lines).drop(*POPULATIONS)


def compare_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default-cohort comparison on counts within each project."""
    cohort = select_cohort(sample_sheet(spark, tables_dir)).where(F.col("project").isNotNull())
    return stats.compare_response(cohort.select("project", "response", *POPULATIONS), by=["project"], label=False)


def compare_by_timepoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default-cohort comparison on counts at each time from treatment start."""
    key = "time_from_treatment_start"
    cohort = select_cohort(sample_sheet(spark, tables_dir)).where(F.col(key).isNotNull())
    return stats.compare_response(cohort.select(key, "response", *POPULATIONS), by=[key], label=False)


def _cohort_long(spark: SparkSession, tables_dir: str, measure: str) -> DataFrame:
    cohort = select_cohort(sample_sheet(spark, tables_dir)).where(F.col("response").isNotNull())
    ids = ["sheet", "line_no", "sample", "response"]
    if measure == "percentage":
        return composition.long_percentages(cohort, ids)
    return composition.unpivot_counts(cohort, ids, value="value")


def box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot statistics of the default cohort's counts per population and response."""
    return stats.box_summary(_cohort_long(spark, tables_dir, "count"))


def box_summary_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot statistics of the default cohort's percentages per population and response."""
    return stats.box_summary(_cohort_long(spark, tables_dir, "percentage"))


def approx_box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of the default cohort's counts from approximate quartiles (bounded memory)."""
    return stats.box_summary(_cohort_long(spark, tables_dir, "count"), exact=False)


def box_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every default-cohort observation with its population and response, flagged if an outlier."""
    long = _cohort_long(spark, tables_dir, "count")
    summary = stats.box_summary(long)
    return stats.box_points(long, summary).select(
        "sheet", "line_no", "sample", "population", "response", "value", "is_outlier"
    )


def responder_share_by_treatment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per treatment: responders ('y'), non-responders ('n') and the responder share."""
    sheet = sample_sheet(spark, tables_dir).where(F.col("treatment").isNotNull())
    agg = sheet.groupBy("treatment").agg(
        F.count_if(F.col("response") == "y").alias("responders"),
        F.count_if(F.col("response") == "n").alias("non_responders"),
    )
    return agg.select(
        "treatment",
        "responders",
        "non_responders",
        F.try_divide(F.col("responders").cast("double"), (F.col("responders") + F.col("non_responders")).cast("double")).alias(
            "responder_share"
        ),
    )


def frequency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (condition, treatment, response) and population: n, mean, sd, min and max percentage."""
    keys = ["condition", "treatment", "response"]
    values = percentage_values()
    sheet = sample_sheet(spark, tables_dir).select(*keys, *[values[p].alias(p) for p in POPULATIONS])
    aggs = []
    for p in POPULATIONS:
        aggs += [
            F.count(p).alias(f"{p}__n"),
            F.avg(p).alias(f"{p}__mean_percentage"),
            F.stddev_samp(p).alias(f"{p}__sd_percentage"),
            F.min(p).alias(f"{p}__min_percentage"),
            F.max(p).alias(f"{p}__max_percentage"),
        ]
    wide = sheet.groupBy(*keys).agg(*aggs)
    fields = {
        "n": "bigint",
        "mean_percentage": "double",
        "sd_percentage": "double",
        "min_percentage": "double",
        "max_percentage": "double",
    }
    return stats._explode_populations(wide, keys, fields, POPULATIONS)


def approx_frequency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each population's percentage per condition (bounded memory per group)."""
    sheet = sample_sheet(spark, tables_dir)
    long = composition.long_percentages(sheet.select("condition", *POPULATIONS), ["condition"])
    return stats.approx_quantiles(long, ["condition", "population"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def baseline_from_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline lines (tr1, melanoma, PBMC, time 0) straight from the sheets, one per distinct line."""
    sheet = sample_sheet(spark, tables_dir).where(baseline_condition())
    return distinct_lines(
        sheet.select("sheet", "line_no", "subject", "sample", "age", "sex", "response", "project")
    )


def frequency_change_from_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject's later sheet line and population: the change in percentage since the subject's baseline.

    Distinct lines only; a subject is a (project, subject) pair and its baseline the mean
    percentage over its lines at time 0.
    """
    return change_from_baseline(sample_sheet(spark, tables_dir))


def frequency_change_by_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per time point after baseline and population, Welch's comparison of non-responders against
    responders on the change in percentage since each subject's baseline, default cohort.

    The cohort is selected before baselines are taken, so a change compares like with like
    (same treatment, condition and sample type). Lines whose change is NULL drop out.
    """
    time = "time_from_treatment_start"
    changes = change_from_baseline(select_cohort(sample_sheet(spark, tables_dir)))
    tested = stats.welch_t_test(changes, by=[time, "population"], value="change")
    return tested.select(
        time,
        "population",
        F.col("n_a").alias("n_no"),
        F.col("n_b").alias("n_yes"),
        "df",
        "t_statistic",
        "p_value",
        F.coalesce(F.col("p_value") < F.lit(0.05), F.lit(False)).alias("significant"),
    )
