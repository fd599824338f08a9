"""Statistical aggregates that return null instead of raising when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, when

from lendmark.functions import ColumnOrName
from lendmark.functions.numbers import safe_divide


def is_non_constant(value: ColumnOrName) -> Column:
    """Check whether a column has more than one distinct value.

    Comparing min and max is exact, whereas a tiny variance could be floating-point noise.
    """
    return F.min(value) < F.max(value)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation, returning null if either column is constant.

    Both columns must be null in the same rows. Avoids Spark's ``corr``, which fails on a constant
    column in ANSI mode.
    """
    pearson = safe_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_non_constant(x) & is_non_constant(y), pearson)
