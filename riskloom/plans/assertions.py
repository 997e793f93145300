"""Data quality assertions over the full bronze table, evaluated incrementally."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import as_utc
from riskloom.operators import checks
from riskloom.operators.silver import stage
from riskloom.plans.lakehouse import Lakehouse


def run_assertions(
    lake: Lakehouse,
    bronze: DataFrame,
    hourly: DataFrame,
    as_of: datetime,
    extra_checks: Mapping[str, DataFrame] | None = None,
) -> list[str]:
    """Write the assertion report and return the names of the failed checks.

    Row-level assertion counts are persisted per date, and duplicate IDs in a separate table.
    Bronze is append-only, so a date is recounted only if it has new rows or may contain future
    events, and only IDs from dates with new rows are checked against the history for duplicates.
    """
    counts = lake.assertion_tallies
    duplicates = lake.repeated_ids
    ids = stage(bronze).select("transaction_id", "event_date")
    # Write the counts last, because they mark a date as processed.
    if counts.exists() and duplicates.exists():
        changed_dates, time_sensitive_dates = _get_dates_to_recheck(
            bronze, counts.read(), as_of
        )
        if changed_dates:
            new_ids = ids.filter(F.col("event_date").isin(changed_dates))
            candidates = ids.join(new_ids, "transaction_id", "left_semi")
            duplicates.upsert(
                checks.find_duplicate_values(candidates, "transaction_id")
            )
        if changed_dates or time_sensitive_dates:
            needs_recheck = F.col("event_date").isin(
                changed_dates + time_sensitive_dates
            )
            counts.upsert(
                checks.row_tallies(bronze.filter(needs_recheck), as_of, ["event_date"])
            )
    else:
        duplicates.replace(checks.find_duplicate_values(ids, "transaction_id"))
        counts.replace(checks.row_tallies(bronze, as_of, ["event_date"]))

    report = lake.assertion_report
    report.replace(
        checks.build_report_from_counts(
            counts.read(), duplicates.read(), hourly, extra_checks
        )
    )
    return sorted(
        row.check_name for row in report.read().filter("should_error").collect()
    )


def _get_dates_to_recheck(
    bronze: DataFrame, counts: DataFrame, as_of: datetime
) -> tuple[list[date], list[date]]:
    """Return the dates with new rows, and the dates whose check results depend on ``as_of``.

    New rows are detected from file footers alone.
    """
    stored = counts.groupBy("event_date").agg(
        F.sum("row_count").alias("tallied"), F.sum(checks.FUTURE_EVENTS).alias("ahead")
    )
    dates = (
        bronze.groupBy("event_date")
        .count()
        .join(stored, "event_date", "left")
        .collect()
    )
    today = as_utc(as_of).date()
    return (
        [row.event_date for row in dates if row["count"] != row.tallied],
        [row.event_date for row in dates if row.ahead or row.event_date >= today],
    )
