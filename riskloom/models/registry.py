"""Model registry: a table with one row per training run, stored alongside the run artifacts."""

import json
import uuid
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import instant
from riskloom.models import forest, stages
from riskloom.models.serving import ServingModel
from riskloom.operators.keyed import conform_to_schema
from riskloom.schemas import REGISTERED_RUN_SCHEMA
from riskloom.sources.folder import Folder
from riskloom.sources.tables import SnapshotTable

DEFAULT_MODEL = "fraud_forest"


class NoServingModel(LookupError):
    """Raised when no model version can be loaded from the requested stage."""


@dataclass(frozen=True)
class RunArtifacts:
    """Paths to a training run's saved model and per-user scores."""

    folder: str

    @property
    def model(self) -> str:
        return f"{self.folder}/model"

    @property
    def scores(self) -> str:
        return f"{self.folder}/scores"


class ModelRegistry:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table = SnapshotTable(spark, f"{self.path}/versions", key="run_id")

    def versions(self, model_name: str | None = None) -> DataFrame:
        """Return the registered runs, optionally filtered by model name."""
        if self.table.exists():
            versions = conform_to_schema(self.table.read(), REGISTERED_RUN_SCHEMA)
        else:
            versions = conform_to_schema(self.spark.range(0), REGISTERED_RUN_SCHEMA)
        return (
            versions
            if model_name is None
            else versions.filter(F.col("model_name") == model_name)
        )

    def find_run(self, run_id: str) -> Row | None:
        return self._run(run_id).first()

    def new_run_files(self) -> RunArtifacts:
        return RunArtifacts(f"{self.path}/runs/{uuid.uuid4().hex}")

    def register(
        self,
        run_id: str,
        model_name: str,
        artifacts: RunArtifacts,
        params: forest.ForestParams,
        metrics: dict[str, float | None],
        created_at: datetime,
    ) -> None:
        """Register a completed run as the model's next version, initially unstaged."""
        run_metadata = {
            "run_id": run_id,
            "model_name": model_name,
            "model_stage": stages.UNSTAGED,
            "params": json.dumps(asdict(params) | {"class_weight": "balanced"}),
            "run_folder": artifacts.folder,
            **metrics,
        }
        run = self.versions(model_name).agg(
            (F.coalesce(F.max("version_no"), F.lit(0)) + 1).alias("version_no"),
            instant(created_at).alias("created_at"),
            *(F.lit(value).alias(name) for name, value in run_metadata.items()),
        )
        self.table.upsert(conform_to_schema(run, REGISTERED_RUN_SCHEMA))

    def apply_gate(
        self, min_auc: float = stages.MIN_AUC, run_id: str | None = None
    ) -> None:
        """Move unstaged versions with AUC >= ``min_auc`` to Staging, optionally for one run."""
        candidates = self.versions() if run_id is None else self._run(run_id)
        self.table.upsert(stages.apply_gate(candidates, min_auc))

    def promote(self, model_name: str | None = None) -> None:
        """Promote the latest Staging version to Production, for one model or all models."""
        self.table.upsert(stages.promote_latest(self.versions(model_name)))

    def set_stage(self, run_id: str, stage: str) -> None:
        """Set a version's stage manually, regardless of its metrics."""
        if stage not in stages.STAGES:
            raise ValueError(f"{stage!r} is not one of {', '.join(stages.STAGES)}")
        self.table.upsert(self._run(run_id).withColumn("model_stage", F.lit(stage)))

    def load(
        self, model_name: str = DEFAULT_MODEL, stage: str = stages.PRODUCTION
    ) -> ServingModel:
        """Load the latest version in the given stage."""
        stage_versions = self.versions(model_name).filter(F.col("model_stage") == stage)
        latest = stage_versions.orderBy(F.desc("version_no")).first()
        if latest is None:
            raise NoServingModel(f"no version of {model_name} is in {stage}")
        path = latest.run_folder and RunArtifacts(latest.run_folder).model
        if not path or not Folder(self.spark, path).exists():
            raise NoServingModel(
                f"version {latest.version_no} of {model_name} has no saved model"
            )
        return ServingModel(
            RandomForestClassificationModel.load(path), str(latest.version_no)
        )

    def _run(self, run_id: str) -> DataFrame:
        return self.versions().filter(F.col("run_id") == run_id)
