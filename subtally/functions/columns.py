"""Small helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, col, explode, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName | int) -> Column:
    """Convert to a Column, treating a string as a column name and a number as a literal."""
    return col(value) if isinstance(value, str) else lit(value)


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each expression by its keyword, for ``select`` and ``agg``."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, as_column(divisor))


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive top-level column expression so that Spark does not inline it.

    Predicate pushdown copies a column's expression into every filter that references it, so a
    payload would be parsed again for each condition. A generator acts as an optimization barrier.
    """
    return explode(array(expr))
