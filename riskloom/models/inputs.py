"""Definitions of the eight model inputs, shared by training and scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def model_inputs() -> dict[str, Column]:
    """Derive the inputs from the eight features, in model order, replacing null and NaN with 0."""
    safe_tx_count = F.greatest("tx_count_30d", F.lit(1))
    inputs = {
        "tx_count_30d": F.col("tx_count_30d"),
        "avg_amount_30d": F.col("avg_amount_30d"),
        "stddev_amount_30d": F.col("stddev_amount_30d"),
        "max_amount_30d": F.col("max_amount_30d"),
        "unique_devices_30d": F.col("unique_devices_30d"),
        "unique_countries_30d": F.col("unique_countries_30d"),
        "intl_tx_ratio_30d": F.col("intl_tx_count_30d") / safe_tx_count,
        "high_amount_ratio_30d": F.col("high_amount_count_30d") / safe_tx_count,
    }
    zero = F.lit(0.0)
    return {
        name: F.coalesce(F.nanvl(value.cast("double"), zero), zero)
        for name, value in inputs.items()
    }


def feature_vectors(features: DataFrame) -> DataFrame:
    """Return ``user_id`` and one column per model input."""
    inputs = model_inputs()
    return features.withColumns(inputs).select("user_id", *inputs)
