"""Helpers for naming columns and for evaluating expensive expressions only once."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    from_json,
    lit,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, DataType


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def uniform_schema(names: Sequence[str], data_type: str) -> str:
    """Build a DDL schema string in which every column has type ``data_type``."""
    return ", ".join(f"{quoted(name)} {data_type}" for name in names)


def array_to_columns(array_col: str, names: Sequence[str]) -> list[Column]:
    """Extract an array's leading elements as named columns, with null for out-of-range indices."""
    return [
        expr(f"get({array_col}, {i}) AS {quoted(name)}") for i, name in enumerate(names)
    ]


def constant_array(values: Sequence, element_type: DataType | str) -> Column:
    """Build an array as a single literal in the query plan; ``lit`` adds a node per element."""
    is_ddl = isinstance(element_type, str)
    array_type = f"ARRAY<{element_type}>" if is_ddl else ArrayType(element_type)
    return from_json(lit(json.dumps(values)), array_type)


def named_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument, in argument order."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that predicate pushdown cannot duplicate it.

    Spark pushes a filter through a projection by inlining the projected expression at every
    reference, which would rerun a parser for each field. It never inlines a generator's output,
    and this generator yields exactly one row per input row.
    """
    return explode(array(value))
