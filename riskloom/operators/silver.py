"""Silver layer: typed, normalized payments with merchant details. Supports batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.money import to_amount
from riskloom.functions.text import lower, strip, upper
from riskloom.functions.tiers import amount_tier, is_high_risk_international

STAGING_FILTER = "transaction_id IS NOT NULL AND amount > 0"


def stage(bronze: DataFrame) -> DataFrame:
    """Cast and normalize valid bronze payments without deduplicating them.

    ``event_date`` is passed through rather than recomputed, so that downstream date filters
    still prune bronze partitions.
    """
    return bronze.filter(STAGING_FILTER).select(
        *staged_fields(), "event_date", "loaded_at"
    )


def staged_fields() -> list[Column | str]:
    """Return the column expressions for a staged payment."""
    return [
        "transaction_id",
        "user_id",
        to_amount().alias("amount"),
        upper("currency").alias("currency"),
        "merchant_id",
        lower(strip("merchant_name")).alias("merchant_name"),
        upper("country").alias("country"),
        "city",
        "device_id",
        "device_type",
        F.expr("timestamp_seconds(event_time div 1000)").alias("event_at"),
        "is_international",
    ]


def enrich(staged: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add the merchant's category and tier, an amount tier and the high-risk international flag.

    Duplicate merchant records fan out the join, so totals are computed from staged payments.
    There is no broadcast hint: Spark broadcasts the merchant table while it is under the size
    threshold, and otherwise uses a shuffle join that splits skewed partitions.
    """
    merchant_lookup = merchants.select("merchant_id", "category", "risk_tier")
    amount = F.col("amount")
    return staged.join(merchant_lookup, "merchant_id", "left").select(
        *staged.columns,
        F.coalesce("category", F.lit("unknown")).alias("merchant_category"),
        F.coalesce("risk_tier", F.lit("medium")).alias("merchant_risk_tier"),
        amount_tier(amount).alias("amount_risk_tier"),
        is_high_risk_international(F.col("is_international"), amount).alias(
            "is_high_risk_international"
        ),
    )
