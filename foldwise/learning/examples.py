"""Select feature columns and validate rows for classifier training."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from foldwise.errors import InvalidHeaderError, InvalidRowError
from foldwise.functions.columns import quoted
from foldwise.functions.numbers import is_finite
from foldwise.workspace import replace_table

CLASSES = (0.0, 1.0)

_LOG = logging.getLogger(__name__)


def get_feature_columns(
    df: DataFrame, target: str, exclude: Sequence[str] = ("id",)
) -> list[str]:
    """Return all column names except ``target`` and those in ``exclude``.

    ``id`` is excluded by default because it would only let a model memorize rows.
    """
    if target not in df.columns:
        raise InvalidHeaderError(
            f"the target {target!r} is not among the columns {df.columns}"
        )
    features = [name for name in df.columns if name != target and name not in exclude]
    _LOG.info("Features for %s: %s", target, ", ".join(features))
    return features


def is_complete(columns: Sequence[str]) -> Column:
    """Check that all ``columns`` are finite. The result is never null."""
    # NaN sorts above every number, so the largest absolute value is finite only if all values are.
    abs_exprs = ", ".join(
        f"coalesce(abs({quoted(name)}), double('NaN'))" for name in columns
    )
    return is_finite(expr(f"greatest(0D, {abs_exprs})"))


def is_valid_example(features: Sequence[str], target: str) -> Column:
    """Check that all features are finite and the target is 0 or 1. The result is never null."""
    return is_complete([*features, target]) & col(quoted(target)).isin(*CLASSES)


def filter_valid_rows(
    df: DataFrame, is_valid: Column, quarantine_path: str | None
) -> DataFrame:
    """Return the rows matching ``is_valid`` and write invalid rows to ``quarantine_path``.

    Without a quarantine path, raises :class:`InvalidRowError` for the first invalid row by ``id``.
    """
    invalid_df = df.filter(~is_valid)
    if quarantine_path:
        replace_table(invalid_df, quarantine_path)
    elif row := invalid_df.select("id").orderBy("id").first():
        raise InvalidRowError(
            f"the row with id {row.id} has a missing or unusable answer"
        )
    return df.filter(is_valid)
