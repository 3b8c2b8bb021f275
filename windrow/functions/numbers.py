"""Expressions on floating-point values."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values with a standard deviation below this threshold are treated as constant.
FLATNESS_TOLERANCE = 1e-6


def is_finite(value: Column | str) -> Column:
    """Check that the value is not infinite or NaN (above infinity in Spark); null for null."""
    return F.abs(value) < math.inf


def finite_or_null(column_name: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(column_name), F.col(column_name))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def pearson(x: str, y: str) -> Column:
    """Aggregate two non-null columns to their Pearson correlation; null if either is constant."""
    sd_x, sd_y = F.stddev_pop(x), F.stddev_pop(y)
    return F.when(
        (sd_x >= FLATNESS_TOLERANCE) & (sd_y >= FLATNESS_TOLERANCE),
        F.covar_pop(x, y) / (sd_x * sd_y),
    )
