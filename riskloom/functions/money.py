"""Exact decimal arithmetic on amounts, rounded half up to cents, with no currency conversion."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numbers import truncating_div

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

_CENT = Decimal("0.01")


def to_amount(column: str = "amount") -> Column:
    """Convert a double to a decimal by rounding its shortest decimal representation to cents.

    Spark's cast converts via a string. Nearly all payments are already whole cents, and an
    arithmetic fast path for those halves the cost. Below 1e12 they have at most 15 significant
    digits, so each maps to a distinct double.
    """
    cents = f"rint({column} * 100)"
    return F.expr(f"""
        CASE WHEN abs({column}) < 1e12 AND {cents} / 100 = {column}
            THEN CAST(CAST(CAST({cents} AS bigint) AS decimal(15,0)) * 0.01BD AS {AMOUNT_TYPE})
            ELSE CAST({column} AS {AMOUNT_TYPE})
        END""")


def total_amount(column: str = "amount") -> Column:
    """Sum amounts exactly, widening the decimal type to avoid overflow."""
    return F.expr(f"sum(CAST({column} AS {TOTAL_TYPE}))")


def mean_amount(total: Column, count: Column) -> Column:
    """Return the mean of non-negative amounts rounded to cents, or null if the count is zero.

    ``avg`` followed by a cast would round twice, turning 0.0049999 into 0.01.
    """
    cents = truncating_div(total * 200 + count, F.when(count > 0, count * 2))
    return (cents * F.lit(_CENT)).cast(AMOUNT_TYPE)


def stable_stddev(stddev: Column, min_value: Column, max_value: Column) -> Column:
    """Set a non-null ``stddev`` to 0 when all values are equal, removing floating-point error."""
    return F.when(stddev.isNotNull() & (min_value == max_value), 0.0).otherwise(stddev)
