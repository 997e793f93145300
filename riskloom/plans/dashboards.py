"""Build dashboard, alert and audit reports from the lakehouse tables as of a given time."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import instant
from riskloom.operators import (
    alerts,
    audits,
    dead_letters,
    hourly,
    reports,
    serving_metrics,
)
from riskloom.operators.silver import stage
from riskloom.operators.velocity import filter_loaded_by
from riskloom.plans.lakehouse import Lakehouse
from riskloom.session import run_in_parallel


@dataclass(frozen=True)
class LakeView:
    """A view of the latest gold snapshots and of the append-only tables up to ``as_of``."""

    lake: Lakehouse
    as_of: datetime
    feedback: DataFrame | None = None

    def hours(self) -> DataFrame:
        return self.lake.hourly_metrics.read()

    def profiles(self) -> DataFrame:
        return self.lake.risk_profiles.read()

    def staged(self) -> DataFrame:
        return stage(filter_loaded_by(self.lake.bronze.read(), self.as_of))

    def calls(self) -> DataFrame:
        return self._until_now(self.lake.calls.read(), "predicted_at")

    def predictions(self) -> DataFrame:
        return self._until_now(self.lake.predictions.read(), "predicted_at")

    def letters(self) -> DataFrame:
        return self._until_now(self.lake.dead_letters.read(), "kafka_ts")

    def fraud_rates(self) -> DataFrame:
        if self.feedback is None:
            raise FileNotFoundError("fraud rates need the fraud feedback")
        known_feedback = self._until_now(self.feedback, "labelled_at")
        return hourly.labelled_fraud_rate(self.staged(), known_feedback)

    def _until_now(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.filter(F.col(timestamp_col) <= instant(self.as_of))


def _make_calls_report(
    panel_fn: Callable[[DataFrame], DataFrame],
) -> Callable[[LakeView], DataFrame]:
    return lambda view: panel_fn(view.calls())


REPORTS: dict[str, Callable[[LakeView], DataFrame]] = {
    "transaction_overview": lambda view: reports.transaction_overview(view.hours()),
    "risk_tier_summary": lambda view: reports.risk_tier_summary(view.profiles()),
    "risk_feed": lambda view: reports.risk_feed(view.profiles()),
    "latest_hours": lambda view: hourly.get_latest_hours(view.hours(), view.as_of),
    "scoring_overview": lambda view: serving_metrics.build_overview(
        view.calls(), view.predictions()
    ),
    "prediction_rate": _make_calls_report(serving_metrics.prediction_rate),
    "latency_quantiles": _make_calls_report(serving_metrics.latency_quantiles),
    "serving_version": _make_calls_report(serving_metrics.serving_version),
    "feature_hit_rate": _make_calls_report(serving_metrics.feature_hit_rate),
    "prediction_total": _make_calls_report(serving_metrics.prediction_total),
    "high_risk_rate": _make_calls_report(serving_metrics.high_risk_rate),
    "risk_tier_breakdown": _make_calls_report(serving_metrics.risk_tier_breakdown),
    "score_histogram": _make_calls_report(serving_metrics.score_histogram),
    "score_drift": _make_calls_report(serving_metrics.score_drift),
    "alert_error_rate": _make_calls_report(alerts.error_rate_alerts),
    "alert_dead_letters": lambda view: alerts.dead_letter_alerts(view.letters()),
    "alert_fraud_spike": lambda view: alerts.fraud_spike_alerts(view.fraud_rates()),
    "dead_letter_reasons": lambda view: dead_letters.daily_failure_reasons(
        view.letters()
    ),
    "scoring_coverage": lambda view: audits.scoring_coverage(
        view.staged(), view.calls()
    ),
    "rule_vs_model_tiers": lambda view: audits.tier_agreement(
        view.profiles(), view.calls()
    ),
    "features_at_prediction": lambda view: audits.features_at_prediction(
        view.predictions(), view.staged()
    ),
    "train_serve_skew": lambda view: audits.train_serve_skew(
        view.lake.features.read(), view.lake.feature_store.read(), view.as_of
    ),
}


def publish_reports(view: LakeView, names: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Write the named reports to the lake with an ``as_of`` column and return the stored results.

    If ``names`` is empty, publish every report whose input tables exist.
    """
    report_dfs = {name: REPORTS[name](view) for name in names} or dict(
        _iter_available_reports(view)
    )

    def publish_report(name: str) -> DataFrame:
        table = view.lake.report(name)
        table.replace(report_dfs[name].withColumn("as_of", instant(view.as_of)))
        return table.read()

    jobs = (partial(publish_report, name) for name in report_dfs)
    return dict(zip(report_dfs, run_in_parallel(view.lake.spark, *jobs)))


def _iter_available_reports(view: LakeView) -> Iterator[tuple[str, DataFrame]]:
    for name, build_report in REPORTS.items():
        with suppress(FileNotFoundError):
            yield name, build_report(view)
