"""String normalization and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control and Unicode whitespace in code point order, excluding non-breaking spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a\u2028\u2029\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim all leading and trailing whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def upper(text: Column | str) -> Column:
    """Convert to uppercase using Unicode rules. Spark's default depends on the JVM locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")


def lower(text: Column | str) -> Column:
    """Convert to lowercase using Unicode rules."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def format_map(map_col: Column | str) -> Column:
    """Format a string map as semicolon-separated ``key=value`` pairs, sorted by key."""
    pairs = F.transform(
        F.sort_array(F.map_entries(map_col)),
        lambda pair: F.concat_ws("=", pair.key, pair.value),
    )
    return F.array_join(pairs, ";")
