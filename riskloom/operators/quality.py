"""Named data quality rules that validate payments before they are loaded into bronze."""

import operator
from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import DAY, MILLISECOND, instant, utc_date

# Amounts must fit in 18 digits including cents, and event times must be before the year 10000.
STANDARD_RULES = {
    "amount_positive": "amount > 0 AND amount < 1e16",
    "user_id_not_null": "user_id IS NOT NULL",
    "tx_id_not_null": "transaction_id IS NOT NULL",
    "valid_event_time": "event_time > 0 AND event_time < 253402300800000",
}

Rules = Mapping[str, Column]


class ValidationResult(NamedTuple):
    """Valid and invalid rows. Invalid rows have an additional ``failed_rules`` column."""

    valid: DataFrame
    invalid: DataFrame


def build_rules(extra_rules: Rules | None = None) -> dict[str, Column]:
    """Return the four standard rules, then ``extra_rules``. A false or null result is a failure."""
    return {
        **{name: F.expr(condition) for name, condition in STANDARD_RULES.items()},
        **(extra_rules or {}),
    }


def passes_rules(extra_rules: Rules | None = None) -> Column:
    return reduce(operator.and_, build_rules(extra_rules).values())


def filter_valid(payments: DataFrame, extra_rules: Rules | None = None) -> DataFrame:
    """Return valid rows. The standard rules are simple comparisons, allowing predicate pushdown."""
    return payments.filter(passes_rules(extra_rules))


def with_validation_result(
    payments: DataFrame, extra_rules: Rules | None = None
) -> DataFrame:
    """Add ``is_valid`` and ``failed_rules``, a comma-separated list of failed rule names."""
    results = {
        name: rule.eqNullSafe(True) for name, rule in build_rules(extra_rules).items()
    }
    return payments.withColumns(
        {
            "is_valid": reduce(operator.and_, results.values()),
            "failed_rules": F.concat_ws(
                ",", *(F.when(~passed, name) for name, passed in results.items())
            ),
        }
    )


def validate_payments(
    payments: DataFrame, extra_rules: Rules | None = None
) -> ValidationResult:
    """Split payments into valid and invalid rows. Each row appears in exactly one output."""
    invalid = (
        with_validation_result(payments, extra_rules)
        .filter(~F.col("is_valid"))
        .drop("is_valid")
    )
    return ValidationResult(filter_valid(payments, extra_rules), invalid)


def with_load_metadata(valid: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the bronze columns ``loaded_at`` and ``event_date`` to validated payments."""
    return valid.withColumns(
        {"loaded_at": instant(loaded_at), "event_date": _event_date()}
    )


def as_bronze(payments: DataFrame) -> DataFrame:
    """Return a bronze view of payments that already have ``loaded_at``, without copying data."""
    return filter_valid(payments).withColumn("event_date", _event_date())


def count_daily_rule_failures(
    payments: DataFrame, extra_rules: Rules | None = None
) -> DataFrame:
    """Count failures per rule and arrival date in a single pass."""
    failure_counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(~rule.eqNullSafe(True)).alias("failed_count"),
        )
        for name, rule in build_rules(extra_rules).items()
    ]
    return (
        payments.groupBy(utc_date("kafka_ts").alias("arrival_date"))
        .agg(
            F.count("*").alias("checked_count"),
            F.array(*failure_counts).alias("tallies"),
        )
        .select("*", F.inline("tallies"))
        .select("arrival_date", "rule_name", "checked_count", "failed_count")
        .withColumn("failed_share", F.col("failed_count") / F.col("checked_count"))
    )


def _event_date() -> Column:
    # Date filters may run before validation removes out-of-range times, so this must not raise.
    return F.expr(
        f"date_from_unix_date(try_cast(event_time div {DAY // MILLISECOND} AS int))"
    )
