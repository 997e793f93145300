"""Top-N ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_top_n(
    rows: DataFrame, n: int, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a 1-based rank in ``rank_col``.

    Each task keeps its local top rows, so only the final ``n`` are ranked in a single partition.
    """
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
