"""Responder statistics: group moments, the pooled t-test, box-plot statistics.

The t-test and the moments aggregate the wide sample rows directly: one
aggregation computes every population's per-arm size, mean and variance, the
partial aggregates are combined map-side, and only the small result is
reshaped to one row per population. No sample row is expanded or collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.functions.stats import (
    format_p_label,
    normal_two_sided_p,
    pooled_t_test,
    round_half_even,
    significant,
    two_sided_p,
)
from cellcohort.operators.ranking import join_small, ordered_positions
from cellcohort.schema import ALPHA, ARMS, POPULATIONS


def _explode_populations(df: DataFrame, by: Sequence[str], fields: Mapping[str, str], populations: Sequence[str]) -> DataFrame:
    """Turn per-population columns ``<pop>__<field>`` into one row per population."""
    structs = [
        F.struct(F.lit(p).alias("population"), *[F.col(f"{p}__{f}").alias(f) for f in fields])
        for p in populations
    ]
    exploded = df.select(*by, F.inline(F.array(*structs)))
    return exploded.select(*by, "population", *[F.col(f).cast(t).alias(f) for f, t in fields.items()])


def group_moments(
    df: DataFrame,
    group: str = "response",
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Per non-NULL ``group`` value and population: n (non-NULL values), mean, sample variance."""
    aggs = []
    for p in populations:
        aggs += [
            F.count(p).alias(f"{p}__n"),
            F.avg(F.col(p).cast("double")).alias(f"{p}__mean"),
            F.var_samp(F.col(p).cast("double")).alias(f"{p}__variance"),
        ]
    wide = df.where(F.col(group).isNotNull()).groupBy(group).agg(*aggs)
    return _explode_populations(wide, [group], {"n": "bigint", "mean": "double", "variance": "double"}, populations)


def arm_moments(
    df: DataFrame,
    by: Sequence[str] = (),
    arm: str = "response",
    arms: tuple[str, str] = ARMS,
    populations: Sequence[str] = POPULATIONS,
    value: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per ``by`` group: rows per arm and, per population and arm, the non-NULL count, mean and
    population variance and minimum of the compared value (default: the count column). One aggregation,
    combined map-side; this is all the state a t-test needs."""
    a, b = arms
    values = {p: (value or {}).get(p, F.col(p)).cast("double") for p in populations}
    in_a, in_b = F.col(arm) == F.lit(a), F.col(arm) == F.lit(b)
    aggs = [F.count_if(in_a).alias("_rows_a"), F.count_if(in_b).alias("_rows_b")]
    for p, v in values.items():
        for tag, cond in (("a", in_a), ("b", in_b)):
            sel = F.when(cond, v)
            aggs += [
                F.count(sel).alias(f"{p}__nv_{tag}"),
                F.avg(sel).alias(f"{p}__mean_{tag}"),
                F.var_pop(sel).alias(f"{p}__var_{tag}"),
                F.min(sel).alias(f"{p}__min_{tag}"),
            ]
    return df.groupBy(*by).agg(*aggs)


def t_test_from_moments(
    wide: DataFrame, by: Sequence[str] = (), populations: Sequence[str] = POPULATIONS, skip_missing: bool = False
) -> DataFrame:
    """Finish the t-test from ``arm_moments``: one row per group and population.

    With ``skip_missing``, NULL values are left out of their population's test instead of blanking it.
    """
    cols = [*by]
    for p in populations:
        n_a, n_b = (F.col(f"{p}__nv_{arm}" if skip_missing else f"_rows_{arm}") for arm in "ab")
        complete_a = F.col(f"{p}__nv_a") == n_a
        complete_b = F.col(f"{p}__nv_b") == n_b
        mean_a = F.when(complete_a, F.col(f"{p}__mean_a"))
        mean_b = F.when(complete_b, F.col(f"{p}__mean_b"))
        dof, t, pv = pooled_t_test(n_a, mean_a, f"{p}__var_a", n_b, mean_b, f"{p}__var_b",
                                   F.col(f"{p}__min_a") != F.col(f"{p}__min_b"))
        ok = complete_a & complete_b
        cols += [
            dof.alias(f"{p}__df"),
            F.when(ok, t).alias(f"{p}__t_statistic"),
            F.when(ok, pv).alias(f"{p}__p_value"),
            n_a.alias(f"{p}__n_a"),
            n_b.alias(f"{p}__n_b"),
        ]
    tested = wide.select(*cols)
    fields = {"n_a": "bigint", "n_b": "bigint", "df": "bigint", "t_statistic": "double", "p_value": "double"}
    return _explode_populations(tested, list(by), fields, populations)


def t_test(
    df: DataFrame,
    by: Sequence[str] = (),
    arm: str = "response",
    arms: tuple[str, str] = ARMS,
    populations: Sequence[str] = POPULATIONS,
    value: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Pooled two-sample t-test of arm ``arms[0]`` against ``arms[1]``, per ``by`` group and population.

    ``df`` holds wide rows; ``value`` maps a population to the compared value
    (default: its count column). Returns ``by``, population, n_a, n_b (rows per
    arm), df, t_statistic and p_value (unrounded). An empty arm, a NULL value
    in either arm or df < 1 gives NULL t and p; a zero pooled variance gives
    NULL t, and p = 0 when the means differ. Rows of other arms are ignored.
    Rows are independent observations: repeated samples of a subject are not
    paired, and no multiple-test correction is applied.
    """
    return t_test_from_moments(arm_moments(df, by, arm, arms, populations, value), by, populations)


def report_comparison(
    tested: DataFrame, by: Sequence[str] = (), alpha: float = ALPHA, places: int = 4, label: bool = True
) -> DataFrame:
    """Round p half-to-even, flag significance and add the figure label to a ``t_test`` result."""
    p = round_half_even("p_value", places)
    out = tested.select(
        *by,
        "population",
        F.col("n_a").alias("n_no"),
        F.col("n_b").alias("n_yes"),
        "t_statistic",
        p.alias("p_value"),
    ).withColumn("significant", significant("p_value", alpha))
    if label:
        out = out.withColumn("label", format_p_label("population", "p_value"))
    return out


def compare_response(
    df: DataFrame,
    by: Sequence[str] = (),
    arm: str = "response",
    arms: tuple[str, str] = ARMS,
    populations: Sequence[str] = POPULATIONS,
    value: Mapping[str, Column] | None = None,
    alpha: float = ALPHA,
    places: int = 4,
    label: bool = True,
) -> DataFrame:
    """The responder comparison: t-test per population with rounded p, flag and label.

    Columns: ``by``, population, n_no, n_yes, t_statistic, p_value (rounded
    half-to-even to ``places``), significant (rounded p < alpha, false when
    NULL) and, if ``label``, the figure label ``<population>\\np=<p>``.
    """
    tested = t_test(df, by, arm, arms, populations, value)
    return report_comparison(tested, by, alpha, places, label)


def _lerp(lo: Column, hi: Column, frac: Column) -> Column:
    """Linear interpolation between two order statistics, in NumPy's arithmetic form."""
    diff = hi - lo
    return F.when(frac >= 0.5, hi - diff * (F.lit(1.0) - frac)).otherwise(lo + diff * frac)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probs: Mapping[str, float],
) -> DataFrame:
    """Exact quantiles per group, interpolating linearly at position (n - 1) q.

    NULL values are left out. Returns ``group_cols``, n and one double column
    per name in ``probs``. Distinct values are counted first (map-side), then
    ordered across the cluster by range partitioning; no group's values are
    gathered into one task.
    """
    group_cols = list(group_cols)
    distinct = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group_cols, F.col(value).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    placed = ordered_positions(distinct, group_cols, ["_v"], "_c")
    sizes = placed.groupBy(*group_cols).agg(F.max("_last").alias("n"))
    targets = []
    for name, q in probs.items():
        h = (F.col("n") - 1).cast("double") * F.lit(float(q))
        lo = F.floor(h)
        targets += [
            F.struct(F.lit(name).alias("_q"), F.lit("lo").alias("_end"), (lo + 1).cast("bigint").alias("_k")),
            F.struct(F.lit(name).alias("_q"), F.lit("hi").alias("_end"), (F.ceil(h) + 1).cast("bigint").alias("_k")),
        ]
    wanted = sizes.select(*group_cols, "n", F.inline(F.array(*targets)))
    n_groups = sizes.count()
    hits = join_small(placed, wanted, group_cols, rows=n_groups * len(targets)).where(
        (F.col("_first") <= F.col("_k")) & (F.col("_k") <= F.col("_last"))
    )
    picked = hits.groupBy(*group_cols).agg(
        F.first("n").alias("n"),
        *[
            F.max(F.when((F.col("_q") == name) & (F.col("_end") == end), F.col("_v"))).alias(f"{name}__{end}")
            for name in probs
            for end in ("lo", "hi")
        ],
    )
    out = [*group_cols, F.col("n").cast("bigint").alias("n")]
    for name, q in probs.items():
        h = (F.col("n") - 1).cast("double") * F.lit(float(q))
        out.append(_lerp(F.col(f"{name}__lo"), F.col(f"{name}__hi"), h - F.floor(h)).alias(name))
    return picked.select(*out)


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group: each is a value of the group whose rank is
    within about n / accuracy of the exact one. Memory per group is bounded."""
    names = list(probs)
    agg = df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(
        F.count(value).alias("n"),
        F.percentile_approx(
            F.col(value).cast("double"), F.array(*[F.lit(float(probs[k])) for k in names]), accuracy
        ).alias("_qs"),
    )
    return agg.select(*group_cols, "n", *[F.col("_qs")[i].alias(k) for i, k in enumerate(names)])


BOX_PROBS = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def box_fences(quartiles: DataFrame, whis: float = 1.5) -> DataFrame:
    """Add the lower and upper fences ``q1 - whis IQR`` and ``q3 + whis IQR``."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumn("_lo_fence", F.col("q1") - F.lit(whis) * iqr).withColumn(
        "_hi_fence", F.col("q3") + F.lit(whis) * iqr
    )


def box_summary(
    long_df: DataFrame,
    group_cols: Sequence[str] = ("population", "response"),
    value: str = "value",
    whis: float = 1.5,
    exact: bool = True,
    accuracy: int = 10_000,
) -> DataFrame:
    """Box-plot statistics per group: n, whiskers, quartiles and outlier count.

    Rows with a NULL group value or a NULL value are left out. Quartiles
    interpolate linearly (exact) or are ranks within n / accuracy
    (``exact=False``). Each whisker is the most extreme value within its fence
    but never inside the box; values beyond the fences are outliers.
    """
    group_cols = list(group_cols)
    kept = long_df.where(F.col(value).isNotNull())
    for c in group_cols:
        kept = kept.where(F.col(c).isNotNull())
    kept = kept.select(*group_cols, F.col(value).cast("double").alias("_v"))
    quartiles = (
        exact_quantiles(kept, group_cols, "_v", BOX_PROBS)
        if exact
        else approx_quantiles(kept, group_cols, "_v", BOX_PROBS, accuracy)
    )
    fenced = box_fences(quartiles, whis).cache()
    n_groups = fenced.count()
    joined = join_small(kept, fenced.select(*group_cols, "_lo_fence", "_hi_fence"), group_cols, rows=n_groups)
    reach = joined.groupBy(*group_cols).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo_fence"), F.col("_v"))).alias("_low"),
        F.max(F.when(F.col("_v") <= F.col("_hi_fence"), F.col("_v"))).alias("_high"),
        F.count_if((F.col("_v") < F.col("_lo_fence")) | (F.col("_v") > F.col("_hi_fence"))).alias("outliers"),
    )
    result = join_small(fenced, reach, group_cols, rows=n_groups).select(
        *group_cols,
        "n",
        F.least(F.col("_low"), F.col("q1")).alias("low_whisker"),
        "q1",
        "median",
        "q3",
        F.greatest(F.col("_high"), F.col("q3")).alias("high_whisker"),
        F.col("outliers").cast("bigint").alias("outliers"),
    )
    return result


def box_points(
    long_df: DataFrame,
    summary: DataFrame,
    group_cols: Sequence[str] = ("population", "response"),
    value: str = "value",
    whis: float = 1.5,
) -> DataFrame:
    """Every observation with a non-NULL group and value, flagged when beyond its group's fences."""
    group_cols = list(group_cols)
    kept = long_df.where(F.col(value).isNotNull())
    for c in group_cols:
        kept = kept.where(F.col(c).isNotNull())
    fences = box_fences(summary.select(*group_cols, "q1", "q3"), whis).select(*group_cols, "_lo_fence", "_hi_fence")
    joined = join_small(kept, fences, group_cols)
    v = F.col(value).cast("double")
    return joined.withColumn("is_outlier", (v < F.col("_lo_fence")) | (v > F.col("_hi_fence"))).drop(
        "_lo_fence", "_hi_fence"
    )


def compare_subject_means(
    lines: DataFrame,
    subject_key: Sequence[str] = ("project", "subject"),
    arm: str = "response",
    arms: tuple[str, str] = ARMS,
    populations: Sequence[str] = POPULATIONS,
    value: Mapping[str, Column] | None = None,
    alpha: float = ALPHA,
    places: int = 4,
) -> DataFrame:
    """The responder comparison with one observation per subject and arm: the mean of the
    subject's non-NULL values, so repeated samples of a subject do not count as independent.

    ``lines`` holds wide rows, one per distinct line, with ``subject_key`` and ``arm`` set.
    Per population, subjects without a value are left out, so a missing count removes one
    observation instead of blanking the test. Columns as ``compare_response`` with
    n_no and n_yes counting subjects.
    """
    key = list(subject_key)
    values = {p: (value or {}).get(p, F.col(p)).cast("double") for p in populations}
    subjects = (
        lines.where(F.col(arm).isin(*arms))
        .groupBy(*key, arm)
        .agg(*[F.avg(v).alias(p) for p, v in values.items()])
    )
    pairs = F.array(*[F.struct(F.lit(p).alias("_population"), F.col(p).alias("_v")) for p in populations])
    long = subjects.select(arm, F.inline(pairs)).where(F.col("_v").isNotNull())
    tested = t_test(long, ["_population"], arm, arms, ["_v"]).select(
        F.col("_population").alias("population"), "n_a", "n_b", "df", "t_statistic", "p_value"
    )
    return report_comparison(tested, (), alpha, places, label=True)


def rank_sum_test(
    long_df: DataFrame,
    by: Sequence[str] = ("population",),
    arm: str = "response",
    arms: tuple[str, str] = ARMS,
    value: str = "value",
) -> DataFrame:
    """Mann-Whitney rank-sum test of arm ``arms[0]`` against ``arms[1]`` per ``by`` group.

    Ranks are mid-ranks over both arms (ties share their average rank), taken from the
    distributed ordering of each group's distinct values, so no group is sorted in one task.
    Returns ``by``, n_a, n_b, u_statistic (U of arm a), z_statistic (normal approximation with
    tie and continuity correction, sign of U - n_a n_b / 2) and the two-sided p_value. NULL
    values are left out; an empty arm or all-tied values give NULL z and p.
    """
    by = list(by)
    a, b = arms
    kept = long_df.where(F.col(value).isNotNull() & F.col(arm).isin(a, b))
    distinct = kept.groupBy(*by, F.col(value).cast("double").alias("_v")).agg(
        F.count_if(F.col(arm) == a).alias("_ca"), F.count(F.lit(1)).alias("_c")
    )
    placed = ordered_positions(distinct, by, ["_v"], "_c")
    mid_rank = (F.col("_first") + F.col("_last")).cast("double") / F.lit(2.0)
    sums = placed.groupBy(*by).agg(
        F.sum("_ca").cast("double").alias("_na"),
        F.sum("_c").cast("double").alias("_n"),
        F.sum(F.col("_ca") * mid_rank).alias("_ra"),
        F.sum(F.pow(F.col("_c").cast("double"), 3) - F.col("_c")).alias("_ties"),
    )
    n_a, n = F.col("_na"), F.col("_n")
    n_b = n - n_a
    u = F.col("_ra") - n_a * (n_a + 1) / F.lit(2.0)
    shift = u - n_a * n_b / F.lit(2.0)
    variance = n_a * n_b / F.lit(12.0) * ((n + 1) - F.col("_ties") / (n * (n - 1)))
    ok = (n_a > 0) & (n_b > 0) & (variance > 0)
    z = F.when(ok, F.signum(shift) * F.greatest(F.abs(shift) - F.lit(0.5), F.lit(0.0)) / F.sqrt(variance))
    return sums.select(
        *by,
        n_a.cast("bigint").alias("n_a"),
        n_b.cast("bigint").alias("n_b"),
        u.alias("u_statistic"),
        z.alias("z_statistic"),
        normal_two_sided_p(z).alias("p_value"),
    )


def welch_t_test(
    long_df: DataFrame,
    by: Sequence[str] = ("population",),
    arm: str = "response",
    arms: tuple[str, str] = ARMS,
    value: str = "value",
) -> DataFrame:
    """Unequal-variance (Welch) t-test of arm ``arms[0]`` against ``arms[1]`` per ``by`` group.

    One map-side-combined aggregation of each arm's count, mean and sample variance. Degrees
    of freedom follow Welch-Satterthwaite (not an integer). NULL values are left out; an arm
    with fewer than two values, or zero variance in both arms, gives NULL t and p. Returns
    ``by``, n_a, n_b, df, t_statistic and p_value (two-sided, unrounded).
    """
    by = list(by)
    a, b = arms
    v = F.col(value).cast("double")
    kept = long_df.where(v.isNotNull())
    aggs = []
    for tag, name in (("a", a), ("b", b)):
        sel = F.when(F.col(arm) == F.lit(name), v)
        aggs += [F.count(sel).alias(f"_n_{tag}"), F.avg(sel).alias(f"_m_{tag}"), F.var_samp(sel).alias(f"_s2_{tag}")]
    moments = kept.groupBy(*by).agg(*aggs)
    n_a, n_b = F.col("_n_a").cast("double"), F.col("_n_b").cast("double")
    se_a, se_b = F.col("_s2_a") / n_a, F.col("_s2_b") / n_b
    se = se_a + se_b
    ok = (n_a >= 2) & (n_b >= 2) & (se > 0)
    dof = F.when(ok, se * se / (se_a * se_a / (n_a - 1) + se_b * se_b / (n_b - 1)))
    t = F.when(ok, (F.col("_m_a") - F.col("_m_b")) / F.sqrt(se))
    return moments.select(
        *by,
        F.col("_n_a").cast("bigint").alias("n_a"),
        F.col("_n_b").cast("bigint").alias("n_b"),
        dof.alias("df"),
        t.alias("t_statistic"),
        two_sided_p(t, dof).alias("p_value"),
    )


def separating_cutoffs(
    df: DataFrame,
    arm: str = "response",
    arms: tuple[str, str] = ARMS,
    populations: Sequence[str] = POPULATIONS,
    value: Mapping[str, Column] | None = None,
) -> DataFrame:
    """How well each population's value alone tells ``arms[1]`` from ``arms[0]``, and the best cutoff.

    Returns population, n_a, n_b, auc (the share of pairs in which the second arm's value is greater, ties
    counting half), cutoff (the value at or above which the arms' shares differ most, the smallest such) and
    those shares, share_a and share_b. NULL values are left out; without a value in either arm all but the
    sizes are NULL. Distinct values are counted first, then ordered across the cluster.
    """
    sizes = _explode_populations(
        arm_moments(df, (), arm, arms, populations, value), [], {"nv_a": "bigint", "nv_b": "bigint"}, populations
    )
    a, b = arms
    compared = {p: (value or {}).get(p, F.col(p)).cast("double") for p in populations}
    values = [F.struct(F.lit(p).alias("population"), v.alias("v")) for p, v in compared.items()]
    counts = (
        df.where(F.col(arm).isin(a, b)).select(arm, F.inline(F.array(*values))).where(F.col("v").isNotNull())
        .groupBy("population", "v").agg(F.count_if(F.col(arm) == a).alias("a"), F.count_if(F.col(arm) == b).alias("b"))
    )
    for c in ("a", "b"):
        placed = ordered_positions(counts, ["population"], ["v"], c)
        counts = placed.withColumn(f"below_{c}", F.col("_first") - 1).drop("_first", "_last")

    def times(x: Column, y: Column) -> Column:
        return x.cast("decimal(19,0)") * y.cast("decimal(19,0)")  # exact beyond 64 bits

    from_a, from_b = (F.col(f"nv_{c}") - F.col(f"below_{c}") for c in "ab")
    gap = F.abs(times(from_b, F.col("nv_a")) - times(from_a, F.col("nv_b")))
    best = (
        counts.join(F.broadcast(sizes), "population").groupBy("population").agg(
            F.sum(times(F.col("b"), 2 * F.col("below_a") + F.col("a"))).alias("wins"),
            F.max_by(F.struct("v", from_a.alias("a"), from_b.alias("b")), F.struct(gap, -F.col("v"))).alias("best"),
        )
    )
    both = (F.col("nv_a") > 0) & (F.col("nv_b") > 0)
    pairs = F.col("nv_a").cast("double") * F.col("nv_b")
    return sizes.join(best, "population", "left").select(
        "population",
        F.col("nv_a").alias("n_a"),
        F.col("nv_b").alias("n_b"),
        F.when(both, F.col("wins").cast("double") / 2 / pairs).alias("auc"),
        F.when(both, F.col("best.v")).alias("cutoff"),
        F.when(both, F.col("best.a") / F.col("nv_a")).alias("share_a"),
        F.when(both, F.col("best.b") / F.col("nv_b")).alias("share_b"),
    )
