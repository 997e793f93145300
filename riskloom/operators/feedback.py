"""Confirmed-fraud feedback. A payment is fraudulent if any of its labels is positive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.keyed import join_aggregate


def with_fraud_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_fraud`` by transaction id: true, false, or null if there is no closed case."""
    resolved_labels = (
        labels.filter(F.col("is_fraud").isNotNull())
        .groupBy("transaction_id")
        .agg(F.bool_or("is_fraud").alias("is_fraud"))
    )
    return join_aggregate(df, resolved_labels, "transaction_id")


def with_fraud_flag(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_fraud``, defaulting to false for payments not confirmed as fraud."""
    return with_fraud_labels(df, labels.filter("is_fraud")).fillna({"is_fraud": False})


def filter_confirmed_fraud(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter to confirmed fraud and add ``confirmed_at``, the time of the earliest fraud label."""
    confirmations = (
        labels.filter("is_fraud")
        .groupBy("transaction_id")
        .agg(F.min("labelled_at").alias("confirmed_at"))
    )
    return join_aggregate(df, confirmations, "transaction_id", "inner")
