"""The pooled-variance two-sample t-test and its reporting, as column expressions.

The p-value is the regularized incomplete beta function
``I_x(df/2, 1/2)`` with ``x = df / (df + t^2)``, evaluated in the JVM by the
Commons Math library that ships with Spark, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def two_sided_p(t: Column | str, df: Column | str) -> Column:
    """Two-sided Student-t probability ``2 P(T_df > |t|)``; NULL if t or df is NULL."""
    t, df = _col(t).cast("double"), _col(df).cast("double")
    x = df / (df + t * t)
    beta = F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        df / F.lit(2.0),
        F.lit(0.5),
    )
    return F.when(t.isNotNull() & (df >= 1), beta.cast("double"))


def normal_two_sided_p(z: Column | str) -> Column:
    """Two-sided standard-normal probability ``2 P(Z > |z|) = erfc(|z| / sqrt 2)``, via Commons Math."""
    z = _col(z).cast("double")
    erfc = F.call_function(
        "try_reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), F.abs(z) / F.lit(2.0**0.5)
    )
    return F.when(z.isNotNull(), erfc.cast("double"))


def pooled_t_test(
    n_a: Column | str,
    mean_a: Column | str,
    var_pop_a: Column | str,
    n_b: Column | str,
    mean_b: Column | str,
    var_pop_b: Column | str,
    differ: Column | None = None,
) -> tuple[Column, Column, Column]:
    """``(df, t, p)`` of the pooled-variance t-test of arm a against arm b.

    Takes each arm's size, mean and population variance. ``t`` has the sign
    of ``mean_a - mean_b``. Degenerate groups: df < 1 gives NULL t and p; a
    pooled variance of 0 gives NULL t, and p = 0 when the means differ.
    ``differ`` states the latter exactly, as averages of one constant can
    differ by rounding; by default the means are compared.
    """
    n_a, n_b = _col(n_a).cast("double"), _col(n_b).cast("double")
    mean_a, mean_b = _col(mean_a), _col(mean_b)
    dof = n_a + n_b - F.lit(2.0)
    sp2 = (n_a * _col(var_pop_a) + n_b * _col(var_pop_b)) / dof
    valid = (n_a >= 1) & (n_b >= 1) & (dof >= 1)
    t = F.when(valid & (sp2 > 0), (mean_a - mean_b) / F.sqrt(sp2 * (F.lit(1.0) / n_a + F.lit(1.0) / n_b)))
    p = (
        F.when(~valid, F.lit(None).cast("double"))
        .when(sp2 > 0, two_sided_p(t, dof))
        .when(mean_a != mean_b if differ is None else differ, F.lit(0.0))
    )
    return dof.cast("bigint"), t, p


def round_half_even(x: Column | str, places: int = 4) -> Column:
    """Round a double to ``places`` decimals, ties to even, as NumPy's ``round`` does."""
    scale = float(10**places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def significant(p: Column | str, alpha: float = 0.05) -> Column:
    """True when ``p < alpha``; false when p is NULL."""
    return F.coalesce(_col(p) < F.lit(alpha), F.lit(False))


def format_p_label(name: Column | str, p: Column | str) -> Column:
    """``name``, a newline, then ``p=`` and p in shortest form with one decimal kept.

    Rounded p-values print as Python floats do: ``p=0.05``, ``p=0.0005``,
    ``p=0.0``; a NULL p prints ``p=nan``.
    """
    p = _col(p)
    text = F.when(p.isNotNull(), F.regexp_replace(F.format_string("%.4f", p), "0{1,3}$", ""))
    return F.concat(_col(name), F.lit("\np="), F.coalesce(text, F.lit("nan")))
