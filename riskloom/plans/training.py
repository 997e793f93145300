"""Training runs: split, fit, evaluate, save and register."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import as_utc, instant
from riskloom.models import evaluation, forest, labels, stages
from riskloom.models.forest import ForestParams, NoTrainingData
from riskloom.models.registry import DEFAULT_MODEL, ModelRegistry, RunArtifacts
from riskloom.models.split import stratified_split
from riskloom.operators.feedback import with_fraud_flag
from riskloom.operators.known_features import with_point_in_time_features
from riskloom.operators.silver import stage
from riskloom.operators.velocity import FEATURES
from riskloom.session import run_in_parallel, materialize


@dataclass(frozen=True)
class TrainingJob:
    """Trains a model as of a given time. Runs that are already registered are not retrained."""

    registry: ModelRegistry
    as_of: datetime
    model_name: str = DEFAULT_MODEL
    params: ForestParams = ForestParams()

    def weekly(self, features: DataFrame, min_auc: float = stages.MIN_AUC) -> str:
        """Train on weak labels, release the version if its AUC passes, and return the run id.

        If sampling leaves a class out of the training set, the run is registered without a model.
        """
        run_id = self._run_id("weak")
        self._train(
            run_id, labels.with_weak_label(features, self.params.seed), needs_both=True
        )
        self.release(run_id, min_auc)
        return run_id

    def on_confirmed_labels(
        self, features: DataFrame, bronze: DataFrame, feedback: DataFrame
    ) -> str:
        """Train on confirmed fraud labels, register an unstaged version, and return the run id."""
        run_id = self._run_id("confirmed")
        self._train(
            run_id, labels.with_confirmed_label(features, bronze, feedback, self.as_of)
        )
        return run_id

    def on_prediction_log(
        self,
        prediction_log: DataFrame,
        bronze: DataFrame,
        feedback: DataFrame,
        test_from: datetime,
    ) -> str:
        """Train on point-in-time features of logged predictions and return the registered run's id.

        Predictions from ``test_from`` onward form the test set. The saved scores include the
        features and ``served_probability``. If a class is missing from the training set, the run
        is registered without a model.
        """
        run_id = self._run_id("logged")
        if self.registry.find_run(run_id) is None:
            entries = with_fraud_flag(prediction_log, feedback).select(
                "transaction_id",
                "user_id",
                "predicted_at",
                F.col("fraud_probability").alias("served_probability"),
                F.col("is_fraud").cast("int").alias("label"),
                (F.col("predicted_at") >= instant(test_from)).alias("is_test"),
            )
            entries = materialize(entries, "log-entries")
            split_df = with_point_in_time_features(
                entries, stage(bronze), "predicted_at"
            )
            passthrough_cols = ["transaction_id", *FEATURES, "served_probability"]
            self._fit(
                run_id,
                materialize(split_df, "split"),
                passthrough_cols,
                needs_both=True,
            )
        return run_id

    def release(self, run_id: str, min_auc: float = stages.MIN_AUC) -> None:
        """Stage the run if its AUC passes, then promote the latest staged version to Production."""
        self.registry.apply_gate(min_auc, run_id)
        self.registry.promote(self.model_name)

    def results(self, run_id: str) -> DataFrame:
        """Return each example's label, test flag and score, with the run's metrics and stage."""
        run = self.registry.find_run(run_id)
        metrics = {name: F.lit(run[name]).cast("double") for name in evaluation.METRICS}
        scores = self.registry.spark.read.parquet(RunArtifacts(run.run_folder).scores)
        return scores.withColumns({**metrics, "model_stage": F.lit(run.model_stage)})

    def served_auc(self, run_id: str) -> float | None:
        """Return the test-set AUC of the served scores for a run trained on the prediction log."""
        test_df = self.results(run_id).filter("is_test")
        served_scores = test_df.withColumn(
            "fraud_probability", F.col("served_probability")
        )
        return evaluation.compute_metrics(served_scores)["auc_roc"]

    def _run_id(self, label_source: str) -> str:
        return f"{self.model_name}-{label_source}-{as_utc(self.as_of):%Y%m%dT%H%M%S}"

    def _train(
        self, run_id: str, labelled_df: DataFrame, needs_both: bool = False
    ) -> None:
        if self.registry.find_run(run_id) is not None:
            return
        examples = materialize(
            labelled_df.select("user_id", *FEATURES, "label"), "examples"
        )
        split_df = materialize(
            stratified_split(examples, seed=self.params.seed), "split"
        )
        if split_df.isEmpty():
            raise NoTrainingData("the feature table is empty")
        self._fit(run_id, split_df, ["user_id"], needs_both)

    def _fit(
        self,
        run_id: str,
        split_df: DataFrame,
        passthrough_cols: Sequence[str],
        needs_both: bool,
    ) -> None:
        """Fit and evaluate the model, save its artifacts and register the run.

        ``passthrough_cols`` are saved with the scores, and the first must be the key column.
        """
        split_counts = split_df.groupBy("is_test", "label").count().collect()
        train_class_counts = [row["count"] for row in split_counts if not row.is_test]
        metrics = {
            "train_size": sum(train_class_counts),
            "test_size": sum(row["count"] for row in split_counts if row.is_test),
        }

        artifacts = self.registry.new_run_files()
        if needs_both and len(train_class_counts) < 2:
            unscored_df = split_df.withColumn(
                "fraud_probability", F.lit(None).cast("double")
            )
            _save_scores(unscored_df, passthrough_cols, artifacts)
        else:
            model = forest.fit(split_df, self.params, passthrough_cols[0])
            scored_df = forest.with_probability(
                forest.sort_by_feature_locality(split_df, passthrough_cols[0]), model
            )
            _, scores = run_in_parallel(
                split_df.sparkSession,
                lambda: model.save(artifacts.model),
                lambda: _save_scores(scored_df, passthrough_cols, artifacts),
            )
            metrics |= evaluation.compute_metrics(scores.filter("is_test"))
        self.registry.register(
            run_id, self.model_name, artifacts, self.params, metrics, self.as_of
        )


def _save_scores(
    scored_df: DataFrame, passthrough_cols: Sequence[str], artifacts: RunArtifacts
) -> DataFrame:
    scores = scored_df.select(
        *passthrough_cols, "label", "is_test", "fraud_probability"
    )
    scores.write.parquet(artifacts.scores)
    return scores.sparkSession.read.schema(scores.schema).parquet(artifacts.scores)
