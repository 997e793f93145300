"""Rule-based risk tiers from a user's 30-day features."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.tiers import tier

ShareMode = Literal["integer", "fractional"]


@dataclass(frozen=True)
class RiskRules:
    """Risk tier thresholds. A tier applies when any metric strictly exceeds its threshold.

    With ``share="integer"`` the international share is floored to 0 or 1, so it only flags users
    whose payments are all international. Stored profiles use this mode. ``"fractional"`` compares
    the unrounded share with both thresholds and never produces a lower tier.
    """

    share: ShareMode = "integer"
    high_countries: int = 3
    high_devices: int = 5
    high_intl_share: float = 0.5
    high_large_payments: int = 5
    medium_devices: int = 2
    medium_intl_share: float = 0.2
    medium_large_payments: int = 2

    def tier(self) -> Column:
        devices = F.col("unique_devices_30d")
        large_payments = F.col("high_amount_count_30d")
        share = {"integer": F.floor(intl_share()), "fractional": intl_share()}[
            self.share
        ]
        return tier(
            is_high=(F.col("unique_countries_30d") > self.high_countries)
            | (devices > self.high_devices)
            | (share > self.high_intl_share)
            | (large_payments > self.high_large_payments),
            is_medium=(devices > self.medium_devices)
            | (share > self.medium_intl_share)
            | (large_payments > self.medium_large_payments),
        )


def intl_share() -> Column:
    return F.try_divide("intl_tx_count_30d", "tx_count_30d")


def risk_profiles(features: DataFrame, rules: RiskRules = RiskRules()) -> DataFrame:
    """Return the analyst-facing features with each user's ``risk_tier``."""
    return features.drop("stddev_amount_30d").withColumn("risk_tier", rules.tier())
