"""Data quality checks. Each check returns its failing rows, so an empty result is a pass."""

import operator
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import HOUR, instant, micros_between
from riskloom.operators.silver import STAGING_FILTER, staged_fields
from riskloom.schemas import CURRENCIES, DEVICE_TYPES

REQUIRED_IN_SOURCE = ("transaction_id", "user_id", "amount", "event_time")
REQUIRED_IN_STAGED = ("transaction_id", "user_id", "amount", "event_at")
ACCEPTED_VALUES = {"currency": CURRENCIES, "device_type": DEVICE_TYPES}
FUTURE_EVENTS = "no_future_events"
CLOCK_TOLERANCE = HOUR
MAX_FRAUD_RATE = 0.5
MAX_BRONZE_AGE = timedelta(seconds=300)


def find_null_values(rows: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return each row once per null ``required`` column, identified by ``column_name``."""
    is_null = {name: F.col(name).isNull() for name in required}
    null_columns = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in is_null.items()))
    )
    # A simple predicate can be pushed down, letting the scan skip row groups with no nulls.
    failing_rows = rows.filter(reduce(operator.or_, is_null.values()))
    return failing_rows.select(F.explode(null_columns).alias("column_name"), "*")


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once."""
    return (
        rows.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count("*").alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def find_unaccepted_values(
    rows: DataFrame, accepted: Mapping[str, Sequence[str]] = ACCEPTED_VALUES
) -> DataFrame:
    """Return the values outside each column's accepted set, with counts. Nulls are ignored."""
    return (
        rows.select(*_mask_accepted_values(accepted))
        .unpivot([], list(accepted), "column_name", "value_field")
        .filter(F.col("value_field").isNotNull())
        .groupBy("column_name", "value_field")
        .agg(F.count("*").alias("n_records"))
    )


def find_future_events(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Return payments dated after ``as_of`` by more than the clock drift tolerance."""
    return staged.filter(_is_in_future(as_of)).select(
        "transaction_id", "event_at", instant(as_of).alias("checked_at")
    )


def find_implausible_fraud_rates(
    hourly: DataFrame, limit: float = MAX_FRAUD_RATE
) -> DataFrame:
    """Return hours with a fraud rate above ``limit``, which suggests bad labels or an attack."""
    return hourly.filter(F.col("fraud_rate") > limit).select(
        "hour_bucket", "fraud_rate"
    )


def freshness(
    bronze: DataFrame, as_of: datetime, max_age: timedelta = MAX_BRONZE_AGE
) -> DataFrame:
    """Return one row with the bronze table's status: ``empty``, ``stale`` or ``fresh``."""
    age = micros_between("last_loaded_at", instant(as_of)) / 1e6
    status = (
        F.when(age.isNull(), "empty")
        .when(age > max_age.total_seconds(), "stale")
        .otherwise("fresh")
    )
    latest_load = bronze.agg(F.max("loaded_at").alias("last_loaded_at"))
    return latest_load.withColumns({"age_seconds": age, "freshness": status})


def assertion_report(
    source: DataFrame,
    hourly: DataFrame,
    as_of: datetime,
    extra_checks: Mapping[str, DataFrame] | None = None,
    admitted: Column | None = None,
) -> DataFrame:
    """Report failure counts for the 13 standard checks and any extra named sets of failing rows.

    For an unvalidated source, ``admitted`` selects the rows that would pass the quality gate.
    """
    bronze = source if admitted is None else source.filter(admitted)
    duplicate_ids = find_duplicate_values(
        bronze.filter(STAGING_FILTER), "transaction_id"
    )
    return build_report_from_counts(
        row_tallies(source, as_of, admitted=admitted),
        duplicate_ids,
        hourly,
        extra_checks,
    )


def row_tallies(
    source: DataFrame,
    as_of: datetime,
    by: Sequence[str] = (),
    admitted: Column | None = None,
) -> DataFrame:
    """Compute the counts for the 11 row-level checks in a single pass.

    Counts are grouped by the unaccepted values so that partial results can be unioned.
    """
    is_staged = (
        F.expr(STAGING_FILTER)
        if admitted is None
        else F.expr(STAGING_FILTER) & admitted
    )
    staged = F.when(is_staged, F.struct(F.lit(True).alias("kept"), *staged_fields()))
    violations = {
        f"source_null_{name}": F.isnull(f"source.{name}") for name in REQUIRED_IN_SOURCE
    }
    for name in REQUIRED_IN_STAGED:
        violations[f"staged_null_{name}"] = F.col("kept") & F.isnull(name)
    violations[FUTURE_EVENTS] = _is_in_future(as_of)
    counts = (F.count_if(cond).alias(name) for name, cond in violations.items())
    return (
        source.select(
            *by, F.struct(*REQUIRED_IN_SOURCE).alias("source"), staged.alias("staged")
        )
        .select(*by, "source", "staged.*")
        .groupBy(*by, *_mask_accepted_values(ACCEPTED_VALUES))
        .agg(F.count("*").alias("row_count"), *counts)
    )


def build_report_from_counts(
    counts: DataFrame,
    duplicate_ids: DataFrame,
    hourly: DataFrame,
    extra_checks: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Build the :func:`assertion_report` output from precomputed counts and duplicate ids."""
    count_cols = [
        name for name in counts.columns if "_null_" in name or name == FUTURE_EVENTS
    ]
    row_level_aggs = {name: F.coalesce(F.sum(name), F.lit(0)) for name in count_cols}
    row_level_aggs |= {
        f"accepted_{name}": F.count_distinct(name) for name in ACCEPTED_VALUES
    }
    failing_rows = {
        "unique_transaction_id": duplicate_ids,
        "fraud_rate_reasonable": find_implausible_fraud_rates(hourly),
        **(extra_checks or {}),
    }
    results = (
        _count_failures(rows, {name: F.count("*")})
        for name, rows in failing_rows.items()
    )
    has_failures = F.col("failures") != 0
    report = reduce(
        DataFrame.unionByName, results, _count_failures(counts, row_level_aggs)
    )
    return report.withColumns(
        {"should_warn": has_failures, "should_error": has_failures}
    )


def _count_failures(rows: DataFrame, failure_aggs: Mapping[str, Column]) -> DataFrame:
    counts = F.map_from_arrays(
        F.lit(list(failure_aggs)), F.array(*failure_aggs.values())
    )
    return rows.agg(counts.alias("counts")).select(
        F.explode("counts").alias("check_name", "failures")
    )


def _mask_accepted_values(accepted: Mapping[str, Sequence[str]]) -> list[Column]:
    """Return each column with its accepted values replaced by null."""
    return [
        F.when(~F.col(name).isin(*values), F.col(name)).alias(name)
        for name, values in accepted.items()
    ]


def _is_in_future(as_of: datetime) -> Column:
    return F.col("event_at") > instant(as_of + CLOCK_TOLERANCE)
