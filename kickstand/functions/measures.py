"""Utilization, weighted statistics and forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BIKES_COLUMN = "num_bikes_available"
DOCKS_COLUMN = "num_docks_available"


def utilization(bikes_col: str = BIKES_COLUMN, docks_col: str = DOCKS_COLUMN) -> Column:
    """Return bikes / (bikes + docks), or null if either is null or their sum is 0."""
    return F.try_divide(bikes_col, F.col(bikes_col).cast("bigint") + F.col(docks_col))


def availability_totals() -> list[Column]:
    """Return the sums of available bikes and docks, aliased for reporting."""
    return [
        F.sum(BIKES_COLUMN).alias("total_bikes_available"),
        F.sum(DOCKS_COLUMN).alias("total_docks_available"),
    ]


def _total_weight(value_col: str, weight_col: str) -> Column:
    return F.sum(F.when(F.col(value_col).isNotNull(), F.col(weight_col)))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return the frequency-weighted mean of the non-null values."""
    return F.try_divide(
        F.sum(F.col(value_col) * F.col(weight_col)),
        _total_weight(value_col, weight_col),
    )


def weighted_stddev(value_col: str, weight_col: str) -> Column:
    """Return the frequency-weighted sample standard deviation of the non-null values."""
    count = _total_weight(value_col, weight_col)
    mean = weighted_mean(value_col, weight_col)
    sum_of_squares = (
        F.sum(F.col(value_col) * F.col(value_col) * F.col(weight_col))
        - count * mean * mean
    )
    clamped_sum = F.when(
        F.min(value_col) < F.max(value_col), F.greatest(sum_of_squares, F.lit(0.0))
    ).otherwise(0.0)
    return F.sqrt(F.try_divide(clamped_sum, count - 1))


def mean_absolute_error(error: Column) -> Column:
    """Return the mean absolute error (MAE)."""
    return F.avg(F.abs(error))


def root_mean_squared_error(error: Column) -> Column:
    """Return the root mean squared error (RMSE)."""
    return F.sqrt(F.avg(error * error))
