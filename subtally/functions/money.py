"""Exact sums and ratios, rounded once.

Spark's decimal division and ``avg`` round to an intermediate scale, so rounding their result again
can be off by one in the last place, and doubles miss exact ties. These helpers use integer
division instead.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, pmod, when

from subtally.functions.columns import ColumnOrName, as_column, truncating_div
from subtally.schema import MONEY_TOTAL


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the reporting type ``MONEY_TOTAL``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum amounts, optionally only where a condition holds; 0 if there are none."""
    return to_money(F.sum(amount if where is None else when(where, as_column(amount))))


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName | int, places: int = 2
) -> Column:
    """Return the exact quotient, rounded half away from zero; null if the denominator is 0.

    Rounding depends only on the digit after ``places``, so truncating beyond it is safe.
    """
    scaled = as_column(numerator).cast("decimal(28,2)") * 10 ** (places + 1)
    truncated = truncating_div(scaled, nullif(as_column(denominator), lit(0)))
    return (truncated * lit(Decimal(1).scaleb(-places - 1))).cast(
        f"decimal(18,{places})"
    )


def percent(part: ColumnOrName, total: ColumnOrName, places: int) -> Column:
    """Return 100 * part / total, rounded like ``ratio``."""
    return ratio(as_column(part) * 100, total, places)


def annual_to_monthly(annual_amount: ColumnOrName) -> Column:
    """Divide by 12, rounding to the cent. Sum annual values first, as rounding errors accumulate."""
    return ratio(annual_amount, 12)


def divide_round_half_up(
    numerator: ColumnOrName, denominator: ColumnOrName | int = 1
) -> Column:
    """Round the quotient to the nearest integer, ties towards +inf; null for a denominator <= 0."""
    denominator = as_column(denominator)
    divisor = when(denominator > 0, denominator * 2)
    shifted = as_column(numerator) * 2 + denominator
    return truncating_div(shifted - pmod(shifted, divisor), divisor)
