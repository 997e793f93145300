"""The 15-minute refresh: build gold from bronze, validate it and update the online store."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import instant
from riskloom.operators import checks
from riskloom.operators.risk_rules import RiskRules
from riskloom.operators.silver import enrich, stage
from riskloom.operators.velocity import user_velocity
from riskloom.plans import gold
from riskloom.plans.assertions import run_assertions
from riskloom.plans.lakehouse import Lakehouse
from riskloom.session import run_in_parallel

_log = logging.getLogger(__name__)


class StaleBronzeError(RuntimeError):
    """Bronze is empty or ingestion has stalled, so a refresh would publish stale data."""


class ChecksFailedError(RuntimeError):
    def __init__(self, check_names: Sequence[str]):
        super().__init__(f"failed checks: {', '.join(check_names)}")


@dataclass(frozen=True)
class RefreshOutcome:
    failed_checks: list[str]
    exported_users: int | None
    """None if the export was skipped because checks failed."""


def refresh(
    lake: Lakehouse,
    bronze: DataFrame,
    merchants: DataFrame,
    as_of: datetime,
    rules: RiskRules = RiskRules(),
    checks_only_warn: bool = False,
) -> RefreshOutcome:
    """Check freshness, load merchants, build gold, run the assertions and export the features.

    If assertions fail, gold is still written but the export is skipped. With ``checks_only_warn``,
    failed checks, including freshness, are reported without blocking any step. Every step is
    idempotent, so an interrupted refresh can safely be rerun.
    """
    failed_checks = []
    try:
        require_fresh(bronze, as_of)
    except StaleBronzeError:
        if not checks_only_warn:
            raise
        failed_checks.append("bronze_freshness")

    build_layers(lake, bronze, merchants, as_of, rules)
    failed_checks += run_assertions(lake, bronze, lake.hourly_metrics.read(), as_of)
    if failed_checks and not checks_only_warn:
        return RefreshOutcome(failed_checks, None)
    if failed_checks:
        _log.warning("going on despite failed checks: %s", ", ".join(failed_checks))
    return RefreshOutcome(
        failed_checks, gold.export_features(lake.features, lake.feature_store, as_of)
    )


def require_fresh(
    bronze: DataFrame, as_of: datetime, max_age: timedelta = checks.MAX_BRONZE_AGE
) -> None:
    """Raise :class:`StaleBronzeError` unless bronze has rows loaded within ``max_age``.

    Only recent rows affect the result, so filtering on ``loaded_at`` skips older row groups.
    """
    recent_df = bronze.filter(F.col("loaded_at") >= instant(as_of - max_age))
    if checks.freshness(recent_df, as_of, max_age).first().freshness != "fresh":
        raise StaleBronzeError(
            "bronze is empty" if bronze.isEmpty() else "bronze is stale"
        )


def build_layers(
    lake: Lakehouse,
    bronze: DataFrame,
    merchants: DataFrame,
    as_of: datetime,
    rules: RiskRules = RiskRules(),
) -> list[str]:
    """Write the merchants and the three gold tables, then register all layers as temp views."""
    run_in_parallel(
        lake.spark,
        lambda: lake.merchants.replace(merchants),
        lambda: gold.refresh_users(
            bronze, lake.features, lake.risk_profiles, as_of, rules
        ),
        lambda: gold.refresh_hourly_metrics(bronze, lake.hourly_metrics),
    )
    return publish_layers(lake, bronze, as_of)


def publish_layers(lake: Lakehouse, bronze: DataFrame, as_of: datetime) -> list[str]:
    """Register each relation as a temp view named ``<layer>_<relation>`` and return the names.

    Silver views are computed from bronze, while gold views read the stored tables. Relations whose
    table does not exist yet are skipped.
    """
    relations = {
        "bronze_transactions": bronze,
        "silver_staged": stage(bronze),
        "silver_velocity": user_velocity(bronze, as_of),
    }
    if lake.merchants.exists():
        relations["silver_enriched"] = enrich(
            relations["silver_staged"], lake.merchants.read()
        )
    gold_tables = {
        "gold_features": lake.features,
        "gold_risk_profiles": lake.risk_profiles,
        "gold_hourly_metrics": lake.hourly_metrics,
    }
    relations |= {
        name: table.read() for name, table in gold_tables.items() if table.exists()
    }
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return list(relations)
