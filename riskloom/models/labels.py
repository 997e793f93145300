"""Per-user training labels from confirmed fraud, or weak labels until feedback is available."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import deterministic_uniform
from riskloom.models.inputs import model_inputs
from riskloom.operators.feedback import filter_confirmed_fraud
from riskloom.operators.velocity import filter_lookback

# Each signal's weight in the risk score, and the probability of a positive label at a score of 1.
SIGNAL_WEIGHTS = {
    "many_devices": 0.3,
    "mostly_international": 0.4,
    "often_high_amount": 0.3,
}
TOP_LABEL_PROBABILITY = 0.4


def with_heuristic_score(features: DataFrame) -> DataFrame:
    """Add three risk signals, their weighted ``risk_score`` and the ``label_probability``."""
    inputs = model_inputs()
    signals = {
        "many_devices": inputs["unique_devices_30d"] > 3,
        "mostly_international": inputs["intl_tx_ratio_30d"] > 0.5,
        "often_high_amount": inputs["high_amount_ratio_30d"] > 0.3,
    }
    score = sum(
        F.col(name).cast("double") * weight for name, weight in SIGNAL_WEIGHTS.items()
    )
    return features.withColumns(signals).withColumns(
        {"risk_score": score, "label_probability": score * TOP_LABEL_PROBABILITY}
    )


def with_weak_label(features: DataFrame, seed: int = 42) -> DataFrame:
    """Add the heuristic score and a ``label`` sampled from it, deterministically per user."""
    is_positive = deterministic_uniform("user_id", seed) < F.col("label_probability")
    return with_heuristic_score(features).withColumn("label", is_positive.cast("int"))


def with_confirmed_label(
    users: DataFrame, bronze: DataFrame, labels: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``label``: 1 for users with confirmed fraud in the lookback window, otherwise 0."""
    payments = filter_lookback(bronze, as_of).select("transaction_id", "user_id")
    fraud_users = filter_confirmed_fraud(payments, labels).select("user_id").distinct()
    labelled = users.join(fraud_users.withColumn("label", F.lit(1)), "user_id", "left")
    return labelled.fillna({"label": 0})
