"""General-purpose column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, lit, stack, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(value) if isinstance(value, str) else value


def holds(condition: Column) -> Column:
    """Evaluate a boolean condition, treating null as false."""
    return coalesce(condition, lit(False))


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, divisor)


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used in reports, treating null as 0."""
    return coalesce_zero(amount).cast("decimal(20,2)")


def first_matching_reason(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def explode_rows(*rows: Sequence[ColumnOrName | int]) -> Column:
    """Expand each input row into the given rows. Use ``alias`` to name the output columns."""
    values = [
        lit(value) if isinstance(value, int) else value for row in rows for value in row
    ]
    return stack(lit(len(rows)), *values)
