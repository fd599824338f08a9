"""Grouped ordinary least squares (OLS) regression."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    avg,
    col,
    count,
    covar_pop,
    get,
    isnull,
    when,
)

from lendmark.functions.statistics import is_non_constant
from lendmark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Regressors count as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-11


def _solve_from_moments(
    means: list[float], covariances: list[float]
) -> list[float | None] | None:
    """Solve for intercept, slopes and R-squared from moments ordered with the response last."""
    cov_matrix = np.array(covariances, dtype=float).reshape(len(means), -1)
    cov_xx = cov_matrix[:-1, :-1]
    cov_xy = cov_matrix[:-1, -1]
    var_y = cov_matrix[-1, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    if (
        not stddevs.all()
        or np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
        < COLLINEARITY_TOLERANCE
    ):
        return None
    slopes = np.linalg.solve(cov_xx, cov_xy)
    intercept = means[-1] - slopes @ means[:-1]
    return [intercept, *slopes, slopes @ cov_xy / var_y if var_y else None]


def least_squares(
    df: DataFrame, keys: Sequence[str], response: str, regressors: Sequence[str]
) -> DataFrame:
    """Fit an OLS model per key, returning n, intercept, ``{regressor}_effect`` and r_squared.

    Rows with a null response or regressor are ignored. Spark aggregates the means and covariances,
    so no group is collected; only the small normal equations are solved in Python. The fit is null
    where there is no unique solution.
    """
    variables = [*regressors, response]
    is_complete = ~array_contains(array(*map(isnull, variables)), True)
    values = df.select(
        *keys,
        *[
            when(is_complete, col(name).cast("double")).alias(name)
            for name in variables
        ],
    )
    covariances = [
        when(
            is_non_constant(x) & is_non_constant(y), covar_pop(*sorted([x, y]))
        ).otherwise(0.0)
        for x in variables
        for y in variables
    ]
    moments = values.groupBy(*keys).agg(
        count(response).alias("n"),
        array(*map(avg, variables)).alias("means"),
        array(*covariances).alias("covariances"),
    )

    @arrow_udf("array<double>")
    def solve(means: pa.Array, covariances: pa.Array) -> pa.Array:
        fits = map(_solve_from_moments, means.to_pylist(), covariances.to_pylist())
        return pa.array(fits, pa.list_(pa.float64()))

    output_cols = ["intercept", *[f"{name}_effect" for name in regressors], "r_squared"]
    return moments.withColumn("fit", solve("means", "covariances")).select(
        *keys, "n", *[get("fit", i).alias(name) for i, name in enumerate(output_cols)]
    )
