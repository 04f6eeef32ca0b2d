"""Shared column helpers for rules and ratios."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    lit,
    try_divide,
    when,
)

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_all(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [expression.alias(name) for name, expression in expressions.items()]


def first_match(*cases: tuple[Column, Any], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching case."""
    if not cases:
        return lit(otherwise)
    case_expr = when(*cases[0])
    for condition, value in cases[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def lookup_value(
    key: ColumnLike, mapping: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Look up `key` in a small mapping. Values may be literals or columns."""
    key = as_column(key)
    return first_match(
        *((key == map_key, value) for map_key, value in mapping.items()),
        otherwise=otherwise
    )


def distinct_values(values: Column) -> Column:
    """Remove nulls and duplicates from an array. Unlike `array_compact`, this supports codegen."""
    return array_except(values, array(lit(None)))


def all_matches(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Return an array of the distinct values of all matching cases, in input order."""
    return distinct_values(
        array(*(when(condition, value) for condition, value in cases))
    )


def is_true(condition: ColumnLike) -> Column:
    """Return the condition with null treated as false."""
    return as_column(condition).eqNullSafe(True)


def share_where(condition: ColumnLike) -> Column:
    """Return an aggregate for the fraction of rows (0 to 1) where the condition is true, ignoring nulls."""
    return avg(as_column(condition).cast("double"))


def share_of_total(count_col: str, *partition_cols: str) -> Column:
    """Return each row's share of its group total. Use only on small aggregates: the window buffers the whole group."""
    return try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(*partition_cols))
    )


def coalesce_zero(count_col: ColumnLike) -> Column:
    """Replace a null count, such as one from an outer join or an empty sum, with 0."""
    return coalesce(count_col, lit(0))
