"""Least squares with many group constants, and standard errors for repeated samples of a subject."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.functions.stats import normal_two_sided_p
from cellcohort.operators.ranking import join_small
from cellcohort.session import checkpoint_dir

#: A regressor of which less than this share is its own follows from the others.
LEAST_OWN_SHARE = 1e-10


def adjusted_effects(
    rows: DataFrame, outcomes: Sequence[str], effect_of: str, numbers: Sequence[str], factors: Sequence[str], absorbed: str, cluster: str
) -> DataFrame:
    """Per outcome the coefficient of ``effect_of``, given ``numbers`` and a constant for each value of ``factors`` and ``absorbed``.

    ``rows`` must hold no NULL. Returns ``outcome``, ``n``, ``clusters``, ``effect``, ``std_error`` (robust to likeness within a
    ``cluster``, without small-sample factors) and ``p_value`` (two-sided, as a standard normal ratio). All three are NULL if the rows
    don't determine the effect; without a standard error there is no p-value.

    ``absorbed`` may have any number of values: its constants drop out by comparing rows with their group's means, in Spark. The
    values of ``factors`` must be few, as a table of their products is solved in memory.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    measures = [effect_of, *numbers, *outcomes]
    products = [(a, b) for k, a in enumerate(measures) for b in measures[k:]]
    cells = rows.groupBy(absorbed, *factors).agg(
        F.count(F.lit(1)).cast("double").alias("_n"),
        *[F.sum(F.col(m).cast("double")).alias(f"_s{k}") for k, m in enumerate(measures)],
        *[F.sum(F.col(a).cast("double") * F.col(b)).alias(f"_p{k}") for k, (a, b) in enumerate(products)],
    ).checkpoint(eager=True)
    levels = [(f, r[0]) for f in factors for r in cells.select(f).distinct().orderBy(f).collect()]
    at = {level: len(measures) + k for k, level in enumerate(levels)}
    size = len(measures) + len(levels)

    def apart(group: pd.DataFrame) -> pd.DataFrame:
        """Sums of products of all columns, each less its mean over the group."""
        total, sums, n = np.zeros((size, size)), np.zeros(size), group["_n"].sum()
        for k, (a, b) in enumerate(products):
            i, j = measures.index(a), measures.index(b)
            total[i, j] = total[j, i] = group[f"_p{k}"].sum()
        columns = np.column_stack([[at[f, v] for v in group[f]] for f in factors])
        own = group[[f"_s{k}" for k in range(len(measures))]].to_numpy()
        sums[: len(measures)] = own.sum(axis=0)
        for row, values, weight in zip(columns, own, group["_n"]):
            sums[row] += weight
            total[np.ix_(row, row)] += weight
            total[row, : len(measures)] += values
            total[: len(measures), row] += values[:, None]
        total -= np.outer(sums, sums) / n
        i, j = np.nonzero(np.triu(total))
        return pd.DataFrame({"i": i, "j": j, "v": total[i, j]})

    summed = cells.groupBy(absorbed).applyInPandas(apart, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    total = np.zeros((size, size))
    for i, j, v in summed.collect():  # as many as products of two columns
        total[i, j] = total[j, i] = v
    others = [k for k in range(size) if k and not 1 + len(numbers) <= k < len(measures)]
    results = list(range(1 + len(numbers), len(measures)))
    # Regress the effect's column and the outcomes on all others; what is left of both gives the effect.
    scale = np.sqrt(np.maximum(np.diag(total)[others], 1e-300))
    shares = np.linalg.pinv(total[np.ix_(others, others)] / np.outer(scale, scale), rcond=1e-11, hermitian=True)
    on_others = (shares @ (total[np.ix_(others, [0, *results])] / scale[:, None])) / scale[:, None]
    left = total[0, 0] - total[0, others] @ on_others[:, 0]
    known = left > LEAST_OWN_SHARE * max(total[0, 0], 1e-300)
    effects = [(total[0, r] - total[0, others] @ on_others[:, k + 1]) / left if known else None for k, r in enumerate(results)]

    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(cluster).alias("clusters")).first()
    if not known:
        found = [(o, sizes.n, sizes.clusters, None, None) for o in outcomes]
    else:
        fitted = np.column_stack([on_others[:, 0], *(on_others[:, k + 1] for k in range(len(outcomes)))])
        errors = _cluster_errors(rows, outcomes, effect_of, numbers, factors, absorbed, cluster, dict(zip(others, fitted)), at, effects)
        found = [(o, sizes.n, sizes.clusters, float(e), float(np.sqrt(s) / left)) for o, e, s in zip(outcomes, effects, errors)]
    table = spark.createDataFrame(found, "outcome string, n bigint, clusters bigint, effect double, std_error double")
    return table.withColumn("p_value", normal_two_sided_p(F.col("effect") / F.when(F.col("std_error") > 0, F.col("std_error"))))


def _cluster_errors(
    rows: DataFrame, outcomes: Sequence[str], effect_of: str, numbers: Sequence[str], factors: Sequence[str], absorbed: str, cluster: str,
    fitted: Mapping[int, np.ndarray], at: Mapping[tuple, int], effects: Sequence[float],
) -> list[float]:
    """Per outcome, the sum over clusters of the squared sum of residual times what is left of the effect's column."""
    for f in factors:
        levels = [(value, *map(float, fitted[k])) for (name, value), k in at.items() if name == f]
        columns = [f"_{f}{k}" for k in range(1 + len(outcomes))]
        rows = join_small(rows, rows.sparkSession.createDataFrame(levels, f"`{f}` {rows.schema[f].dataType.simpleString()}, " + ", ".join(
            f"`{c}` double" for c in columns)), [f], rows=len(levels))

    def rest(column: str, k: int) -> Column:
        known = [F.col(m) * float(fitted[1 + i][k]) for i, m in enumerate(numbers)] + [F.col(f"_{f}{k}") for f in factors]
        return F.col(column).cast("double") - reduce(add, known, F.lit(0.0))

    kept = rows.select(absorbed, cluster, *[rest(c, k).alias(f"_r{k}") for k, c in enumerate([effect_of, *outcomes])])
    means = kept.groupBy(absorbed).agg(*[F.avg(f"_r{k}").alias(f"_m{k}") for k in range(1 + len(outcomes))])
    apart = join_small(kept, means, [absorbed])
    left = [F.col(f"_r{k}") - F.col(f"_m{k}") for k in range(1 + len(outcomes))]
    scores = apart.groupBy(cluster).agg(*[F.sum(left[0] * (y - left[0] * float(e))).alias(f"_u{k}") for k, (y, e) in enumerate(zip(left[1:], effects))])
    return list(scores.agg(*[F.sum(F.col(f"_u{k}") * F.col(f"_u{k}")) for k in range(len(outcomes))]).first())
