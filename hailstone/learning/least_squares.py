"""Ordinary least squares with classical standard errors.

Spark ML silently returns an arbitrary solution when the terms are collinear. For coefficients meant
to be interpreted, returning no estimate is safer. Spark therefore only aggregates the covariances,
and the resulting small linear system is checked and solved on the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstone.functions.numbers import is_finite
from hailstone.operators.frames import all_of
from hailstone.runtime import checkpoint, create_small_df

_SCHEMA = (
    "term string, estimate double, std_error double, r_squared double, row_count bigint"
)

# Terms are considered collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_least_squares(df: DataFrame, outcome: str, terms: Sequence[str]) -> DataFrame:
    """Fit OLS on rows where all inputs are finite; return one row for the 'intercept' and one per term.

    The statistics are null if the solution isn't unique or has no residual degrees of freedom.
    ``r_squared`` is also null if the outcome is constant.
    """
    columns = [*terms, outcome]
    term_names = ["intercept", *terms]
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    finite_df = checkpoint(
        numeric_df.filter(all_of(is_finite(F.col(name)) for name in columns))
    )
    covariance_expr = F.array(
        *(F.array(*(F.covar_pop(a, b) for b in columns)) for a in columns)
    )
    row_count, means, covariances = finite_df.agg(
        F.count("*"), F.array(*map(F.avg, columns)), covariance_expr
    ).first()

    if row_count <= len(term_names) or _is_collinear(np.array(covariances)[:-1, :-1]):
        return create_small_df(
            df.sparkSession,
            [(name, None, None, None, row_count) for name in term_names],
            _SCHEMA,
        )

    scatter_matrix = np.array(covariances) * row_count
    term_means = np.array(means[:-1])
    inverse_scatter = np.linalg.inv(scatter_matrix[:-1, :-1])
    slopes = inverse_scatter @ scatter_matrix[:-1, -1]
    intercept = means[-1] - slopes @ term_means

    prediction = sum(
        F.col(name) * float(slope) for name, slope in zip(terms, slopes)
    ) + float(intercept)
    residual_sum_squares = finite_df.agg(
        F.sum(F.pow(F.col(outcome) - prediction, 2))
    ).first()[0]
    unscaled_variances = np.array(
        [
            1 / row_count + term_means @ inverse_scatter @ term_means,
            *np.diag(inverse_scatter),
        ]
    )
    std_errors = np.sqrt(
        unscaled_variances * residual_sum_squares / (row_count - len(term_names))
    )
    r_squared = (
        float(1 - residual_sum_squares / scatter_matrix[-1, -1])
        if scatter_matrix[-1, -1]
        else None
    )
    results = [
        (name, float(estimate), float(std_error), r_squared, row_count)
        for name, estimate, std_error in zip(
            term_names, [intercept, *slopes], std_errors
        )
    ]
    return create_small_df(df.sparkSession, results, _SCHEMA)


def _is_collinear(covariances: np.ndarray) -> bool:
    stddevs = np.sqrt(np.diag(covariances))
    if not stddevs.all():
        return True
    return (
        np.linalg.eigvalsh(covariances / np.outer(stddevs, stddevs)).min()
        < _COLLINEARITY_TOLERANCE
    )
