"""Table definitions for one deployment, stored under a single root directory."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from riskloom import schemas
from riskloom.models.registry import ModelRegistry
from riskloom.operators.hourly import with_mean_amount
from riskloom.operators.risk_rules import RiskRules, risk_profiles
from riskloom.session import new_scratch_dir
from riskloom.sources.delta import DeltaTable
from riskloom.sources.tables import AppendTable, SnapshotTable
from riskloom.sources.totals import TotalsTable

Table = AppendTable | SnapshotTable | TotalsTable


class Lakehouse:
    """A catalog of the lakehouse tables. Each table is created on its first write.

    ``bronze`` overrides the bronze location with a directory or a Delta table (``delta:<path>``).
    ``live_rules`` defines the risk tiers applied when reading the live user risk table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        bronze: str | None = None,
        live_rules: RiskRules = RiskRules(),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.file_format = file_format

        def make_append_table(
            path: str,
            schema: StructType,
            partition_by: str | None = None,
            rebalance: bool = True,
        ) -> AppendTable:
            storage_args = partition_by, file_format, rebalance
            return AppendTable(spark, f"{self.root}/{path}", schema, *storage_args)

        def make_snapshot_table(path: str, key: str | None = None) -> SnapshotTable:
            return SnapshotTable(spark, f"{self.root}/{path}", key, file_format)

        def make_totals_table(
            path: str, schema: StructType, finalize_fn
        ) -> TotalsTable:
            return TotalsTable(
                spark, f"{self.root}/{path}", schema, finalize_fn, file_format
            )

        self.messages = make_append_table(
            "messages", schemas.MESSAGE_SCHEMA, rebalance=False
        )

        self.bronze = make_append_table(
            "bronze/transactions", schemas.BRONZE, "event_date"
        )
        if bronze is not None:
            self.bronze = DeltaTable.from_url(bronze, "event_date") or self.bronze.at(
                bronze
            )
        self.dead_letters = make_append_table(
            "bronze/dead_letters", schemas.DEAD_LETTER_WITH_REASON_SCHEMA
        )
        self.unrecovered_letters = make_append_table(
            "bronze/unrecovered", schemas.UNRECOVERED_DEAD_LETTER_SCHEMA
        )

        self.merchants = make_snapshot_table("silver/merchants")
        self.enriched_stream = make_append_table(
            "silver/enriched_stream", schemas.KEYED_ENRICHED_PAYMENT, rebalance=False
        )

        self.features = make_snapshot_table("gold/features", "user_id")
        self.risk_profiles = make_snapshot_table("gold/risk_profiles", "user_id")
        self.hourly_metrics = make_snapshot_table("gold/hourly_metrics", "hour_bucket")
        self.profile_history = make_append_table(
            "gold/profile_history", schemas.RISK_PROFILE
        )
        self.assertion_report = make_snapshot_table("gold/assertion_report")
        self.assertion_tallies = make_snapshot_table(
            "gold/assertion_tallies", "event_date"
        )
        self.repeated_ids = make_snapshot_table("gold/repeated_ids", "unique_field")

        self.feature_store = make_snapshot_table("serving/feature_store", "cache_key")
        self.calls = make_append_table("serving/calls", schemas.SCORED_CALL_SCHEMA)
        self.predictions = make_append_table(
            "serving/predictions", schemas.PREDICTION_SCHEMA, "writer"
        )
        self.refused_requests = make_append_table(
            "serving/refused_requests", schemas.SCORE_REQUEST_SCHEMA
        )
        self.models = ModelRegistry(spark, f"{self.root}/models")

        apply_risk_rules = partial(risk_profiles, rules=live_rules)
        self.live_hourly_metrics = make_totals_table(
            "live/hours", schemas.HOURLY_TOTALS, with_mean_amount
        )
        self.live_user_risk = make_totals_table(
            "live/users", schemas.USER_TOTALS, apply_risk_rules
        )
        self.live_serving_metrics = make_snapshot_table(
            "live/serving_metrics", "window_start"
        )
        self.live_dead_letter_alerts = make_snapshot_table(
            "live/dead_letter_alerts", "window_start"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Lakehouse":
        """Create an empty lakehouse under the shared scratch directory."""
        return cls(spark, new_scratch_dir(spark, purpose))

    def progress_folder(self, stream_name: str) -> str:
        return f"{self.root}/progress/{stream_name}"

    def report(self, name: str) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.root}/reports/{name}", None, self.file_format
        )

    def tables(self) -> dict[str, Table]:
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }
