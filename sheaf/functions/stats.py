"""Aggregate expressions for correlation and least squares.

Every expression here is a built-in Spark aggregate or arithmetic on them;
none raises on constant or too-short inputs: the result is NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(y: str, x: str) -> Column:
    """Pearson's r over rows where both are non-NULL; NULL when a side is constant or n < 2."""
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def pair_count(y: str, x: str) -> Column:
    """Rows where both ``y`` and ``x`` are non-NULL."""
    return F.regr_count(F.col(y), F.col(x))


def ols_two_regressors(y: str, x1: str, x2: str, min_rows: int = 4) -> list[Column]:
    """Aggregates for ``y = b0 + b1*x1 + b2*x2`` by ordinary least squares.

    Rows with any NULL are expected to be filtered out first.  Returns
    ``n_years, b0, b1, b2, r2`` columns.  Coefficients are NULL when the
    regressors are linearly dependent over the rows, or fewer than
    ``min_rows`` rows are left.  Centred (population) moments keep the
    normal equations well conditioned.
    """
    n = F.count(F.lit(1))
    s11 = F.var_pop(x1)
    s22 = F.var_pop(x2)
    s12 = F.covar_pop(x1, x2)
    s1y = F.covar_pop(x1, y)
    s2y = F.covar_pop(x2, y)
    syy = F.var_pop(y)
    det = s11 * s22 - s12 * s12
    usable = (n >= min_rows) & (s11 > 0) & (s22 > 0) & (det > F.lit(1e-12) * s11 * s22)
    b1 = (s22 * s1y - s12 * s2y) / det
    b2 = (s11 * s2y - s12 * s1y) / det
    b0 = F.avg(y) - b1 * F.avg(x1) - b2 * F.avg(x2)
    explained = b1 * s1y + b2 * s2y
    r2 = F.when(syy > 0, explained / syy)
    return [
        n.cast("bigint").alias("n_years"),
        F.when(usable, b0).alias("b0"),
        F.when(usable, b1).alias("b1"),
        F.when(usable, b2).alias("b2"),
        F.when(usable, r2).alias("r2"),
    ]


def slope_and_level(y: str, x: str, min_rows: int = 2) -> list[Column]:
    """Least-squares slope of ``y`` on ``x`` and the fitted value at the smallest ``x``."""
    n = F.regr_count(F.col(y), F.col(x))
    slope = F.regr_slope(F.col(y), F.col(x))
    level = F.regr_intercept(F.col(y), F.col(x)) + slope * F.min(x)
    ok = n >= min_rows
    return [
        n.cast("bigint").alias("n_years"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, level).alias("intercept_at_first_year"),
    ]
