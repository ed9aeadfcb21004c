"""Root mean squared error (RMSE), computed from partial sums that can be joined and merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide

from foldwise.functions.numbers import finite_or_null, total


def prediction_error(prediction_col: str, label_col: str = "rating") -> Column:
    """Return the unclipped error as a double; null for a null label or non-finite prediction."""
    return finite_or_null(col(prediction_col).cast("double")) - col(label_col)


def error_sums(df: DataFrame, error: Column, group_by: Sequence[str] = ()) -> DataFrame:
    """Drop null errors, then compute ``scored_rows`` and the summed ``squared_error`` per group."""
    return (
        df.filter(error.isNotNull())
        .groupBy(*group_by)
        .agg(
            count("*").alias("scored_rows"), F.sum(error * error).alias("squared_error")
        )
    )


def rmse_from_sums(sums_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`error_sums` into ``scored_rows`` and ``rmse`` (null if there are no rows)."""
    return sums_df.groupBy(*group_by).agg(
        total("scored_rows").alias("scored_rows"),
        sqrt(try_divide(F.sum("squared_error"), F.sum("scored_rows"))).alias("rmse"),
    )


def rmse(error: Column) -> Column:
    """Return an aggregate expression for the RMSE, ignoring null errors."""
    return sqrt(avg(error * error))
