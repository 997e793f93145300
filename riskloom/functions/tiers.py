"""Risk tiers and dashboard warning bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier thresholds for payment amounts and scores are exclusive lower bounds.
MEDIUM_AMOUNT = 500
HIGH_AMOUNT = 2000
MEDIUM_PROBABILITY = 0.4
HIGH_PROBABILITY = 0.7


def tier(is_high: Column, is_medium: Column) -> Column:
    return F.when(is_high, "high").when(is_medium, "medium").otherwise("low")


def amount_tier(amount: Column) -> Column:
    return tier(amount > HIGH_AMOUNT, amount > MEDIUM_AMOUNT)


def probability_tier(probability: Column) -> Column:
    return tier(probability > HIGH_PROBABILITY, probability > MEDIUM_PROBABILITY)


def is_high_risk_international(is_international: Column, amount: Column) -> Column:
    """Return whether a payment is international and exceeds ``MEDIUM_AMOUNT``. Never null."""
    return F.coalesce(is_international & (amount > MEDIUM_AMOUNT), F.lit(False))


def higher_is_worse_band(value: Column, yellow_from: float, red_from: float) -> Column:
    """Classify a metric as green, yellow or red, where higher values are worse."""
    return (
        F.when(value >= red_from, "red")
        .when(value >= yellow_from, "yellow")
        .otherwise("green")
    )


def lower_is_worse_band(value: Column, yellow_from: float, green_from: float) -> Column:
    """Classify a metric as green, yellow or red, where lower values are worse."""
    return (
        F.when(value >= green_from, "green")
        .when(value >= yellow_from, "yellow")
        .otherwise("red")
    )
