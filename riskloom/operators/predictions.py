"""Transformations for scoring requests, responses and the prediction log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.tiers import probability_tier
from riskloom.operators.keyed import first_per_key

REQUEST_FIELDS = (
    "transaction_id",
    "user_id",
    "amount",
    "merchant_id",
    "is_international",
)

# HTTP status codes for successful and rejected requests.
HTTP_OK = 200
HTTP_UNPROCESSABLE_ENTITY = 422

# Decimal places shown in responses.
_DISPLAY_DECIMAL_PLACES = {"fraud_probability": 4, "latency_ms": 2}


def is_complete_request() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUEST_FIELDS))


def is_served() -> Column:
    """Return whether a scoring call succeeded with a valid probability."""
    return F.expr(
        f"http_status = {HTTP_OK} AND fraud_probability >= 0 AND fraud_probability <= 1"
    )


def is_error() -> Column:
    """Return whether a call failed with a server error. Rejected requests do not count."""
    return F.col("http_status") >= 500


def with_risk_tier(scored: DataFrame) -> DataFrame:
    return scored.withColumn("risk_tier", probability_tier(F.col("fraud_probability")))


def get_served_calls(calls: DataFrame) -> DataFrame:
    """Return successful calls, including retries, with their ``risk_tier``."""
    return with_risk_tier(calls.filter(is_served()))


def round_for_display(scored: DataFrame) -> DataFrame:
    """Round values half to even for display. Assign risk tiers before calling this."""
    return scored.withColumns(
        {
            name: F.bround(name, scale)
            for name, scale in _DISPLAY_DECIMAL_PLACES.items()
            if name in scored.columns
        }
    )


def deduplicate_predictions(calls: DataFrame) -> DataFrame:
    """Keep the first complete, successful call per transaction for the prediction log."""
    complete_calls = calls.filter(is_served()).dropna(
        subset=["transaction_id", "user_id", "model_version"]
    )
    return first_per_key(complete_calls, "transaction_id", ["predicted_at", "call_id"])
