"""Integer division, safe ratios and deterministic pseudorandom numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_HEX_DIGITS = 13


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Like :func:`truncating_div`, but round toward negative infinity."""
    return truncating_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def deterministic_uniform(key: Column | str, seed: int | str) -> Column:
    """Hash the key and seed to a uniform value in [0, 1).

    Unlike ``rand``, the result is stable across task retries, repartitioning and reruns.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    bits = F.conv(F.substring(digest, 1, _HASH_HEX_DIGITS), 16, 10).cast("long")
    return bits / 16**_HASH_HEX_DIGITS
