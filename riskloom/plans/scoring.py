"""Score requests, record every call and maintain the prediction log."""

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Literal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.serving import ServingModel
from riskloom.operators import feature_store, predictions
from riskloom.operators.keyed import conform_to_schema, first_per_key
from riskloom.operators.predictions import is_complete_request
from riskloom.plans.lakehouse import Lakehouse
from riskloom.schemas import PREDICTION_SCHEMA, SCORED_CALL_SCHEMA
from riskloom.session import cached, run_in_parallel, materialize
from riskloom.sources.tables import AppendTable, SnapshotTable

StoreErrorPolicy = Literal["fail", "fallback"]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scorer:
    """Scores requests using a model and its feature store, and writes the serving tables.

    If the store does not exist yet, fallback features are used. Unless ``on_store_error`` is
    ``fallback``, a store read error fails the job, since degraded scores would remain in the
    prediction log permanently.
    """

    model: ServingModel
    store: SnapshotTable
    calls: AppendTable
    log: AppendTable
    refused: AppendTable
    on_store_error: StoreErrorPolicy = "fail"

    @classmethod
    def of(
        cls,
        lake: Lakehouse,
        model: ServingModel,
        on_store_error: StoreErrorPolicy = "fail",
    ) -> "Scorer":
        tables = lake.feature_store, lake.calls, lake.predictions, lake.refused_requests
        return cls(model, *tables, on_store_error)

    def score(self, requests: DataFrame) -> DataFrame:
        """Score every complete request, including retries, and return the predictions.

        Every request is recorded as a call, and those with a null field are also written unchanged
        to the refused requests table. The first prediction per transaction is appended to the log
        unless that transaction is already logged. All writes are idempotent.
        """
        with self.answering(requests) as call_records:
            calls = materialize(call_records, "calls")
        first_predictions = first_per_key(
            as_predictions(calls), "transaction_id", ["request_id"]
        )
        incomplete_requests = requests.filter(~is_complete_request())
        run_in_parallel(
            requests.sparkSession,
            lambda: self.calls.append_absent(calls, "call_id"),
            lambda: _append_to_log(self.log, first_predictions),
            lambda: self.refused.append_absent(incomplete_requests, "request_id"),
        )
        return as_predictions(calls)

    @contextmanager
    def answering(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Yield a DataFrame with one call record per request. Write it before the context exits."""
        complete_requests = requests.filter(is_complete_request())
        with ExitStack() as stack:
            entries, store_failed = None, False
            try:
                if self.store.exists():
                    entries = feature_store.get_requested_entries(
                        self.store.read(), complete_requests
                    )
                    if self.on_store_error == "fallback":
                        # Cache eagerly to distinguish store read errors from sink write errors.
                        stack.enter_context(cached(entries))
            except (PySparkException, Py4JJavaError) as error:
                if self.on_store_error != "fallback":
                    raise
                _log.warning(
                    "scoring on default features, as the store failed: %.300s", error
                )
                entries, store_failed = None, True

            served_calls = self.model.score(complete_requests, entries).withColumns(
                {
                    "http_status": F.lit(predictions.HTTP_OK),
                    "store_failed": F.lit(store_failed),
                }
            )
            rejected_calls = requests.filter(~is_complete_request()).withColumns(
                {
                    "http_status": F.lit(predictions.HTTP_UNPROCESSABLE_ENTITY),
                    "predicted_at": F.col("received_at"),
                }
            )
            calls = served_calls.unionByName(rejected_calls, allowMissingColumns=True)
            yield conform_to_schema(
                calls.withColumnRenamed("request_id", "call_id"), SCORED_CALL_SCHEMA
            )


def as_predictions(calls: DataFrame) -> DataFrame:
    """Return the successfully served calls, conformed to the prediction log schema."""
    served_calls = predictions.get_served_calls(calls)
    return conform_to_schema(
        served_calls.withColumnRenamed("call_id", "request_id"), PREDICTION_SCHEMA
    )


def log_calls(calls: DataFrame, log_table: AppendTable) -> None:
    """Log an online scoring service's predictions. The first write per transaction id wins."""
    _append_to_log(
        log_table,
        predictions.with_risk_tier(predictions.deduplicate_predictions(calls)),
    )


def _append_to_log(log_table: AppendTable, first_predictions: DataFrame) -> None:
    entries = conform_to_schema(first_predictions, PREDICTION_SCHEMA).withColumn(
        "writer", F.lit("batch")
    )
    log_table.append_absent(entries, "transaction_id")
