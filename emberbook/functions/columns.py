"""Small helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, from_json, lit, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def collection_literal(value: object, data_type: str) -> Column:
    """Convert a Python list or dict to a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    During predicate pushdown, Catalyst inlines a plain projection into every filter, which would
    parse each document several times. Generator output is not inlined.
    """
    return df.select("*", explode(array(expr)).alias(name))
