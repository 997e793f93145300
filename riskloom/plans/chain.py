"""End-to-end pipelines in which each job reads the previous job's persisted output."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models import stages
from riskloom.models.forest import ForestParams
from riskloom.operators.messages import RAW_TOPIC, PayloadFormat, decode_payments
from riskloom.plans.gold import refresh_hourly_metrics
from riskloom.plans.ingest import publish
from riskloom.plans.lakehouse import Lakehouse
from riskloom.plans.refresh import refresh
from riskloom.plans.scoring import Scorer
from riskloom.plans.training import TrainingJob
from riskloom.sources.following import follow_table
from riskloom.streaming.ingest import start_ingest_stream
from riskloom.streaming.runner import Progress


def run_scoring_pipeline(
    lake: Lakehouse,
    message_stream: DataFrame,
    payload_format: PayloadFormat,
    merchants: DataFrame,
    feedback: DataFrame,
    requests: DataFrame,
    as_of: datetime,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Ingest, refresh gold, export features, train, and return predictions for ``requests``.

    This bootstraps a deployment in one call, so failed checks only warn and the new model is
    promoted regardless of AUC. Rerunning after an interruption resumes without creating duplicates.
    """
    payments = decode_payments(message_stream, payload_format)
    config = Progress(lake.progress_folder(f"ingest-{payload_format}"), interval=None)
    query = start_ingest_stream(
        payments, lake.bronze, lake.dead_letters, config, lambda: as_of
    )
    query.awaitTermination()

    bronze = lake.bronze.read()
    refresh(lake, bronze, merchants, as_of, checks_only_warn=True)

    training = TrainingJob(lake.models, as_of, params=params)
    run_id = training.on_confirmed_labels(lake.features.read(), bronze, feedback)
    lake.models.set_stage(run_id, stages.PRODUCTION)

    return Scorer.of(lake, lake.models.load()).score(requests)


def run_hourly_pipeline(
    lake: Lakehouse,
    feed: DataFrame,
    load_id: str,
    as_of: datetime,
    avro_schema: str | None = None,
) -> None:
    """Publish a feed as Avro, ingest all pending messages, and refresh the hourly gold table.

    Every input line becomes a payment in gold, a rejected message or a dead letter. The call is
    idempotent for a given ``load_id``.
    """
    publish(feed, lake.messages, load_id, "avro", avro_schema)
    config = Progress(lake.progress_folder("ingest-feed"), interval=None)
    published = follow_table(lake.messages, config.folder).filter(
        F.col("topic") == RAW_TOPIC
    )
    payments = decode_payments(published, "avro", avro_schema=avro_schema)
    query = start_ingest_stream(
        payments, lake.bronze, lake.dead_letters, config, lambda: as_of
    )
    query.awaitTermination()
    refresh_hourly_metrics(lake.bronze.read(), lake.hourly_metrics)
