"""Model inference on requests, shared by batch and streaming scoring."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.forest import with_probability
from riskloom.models.inputs import model_inputs
from riskloom.operators import feature_store
from riskloom.operators.predictions import with_risk_tier


@dataclass(frozen=True)
class ServingModel:
    model: RandomForestClassificationModel
    version: str

    def score(self, requests: DataFrame, store: DataFrame | None) -> DataFrame:
        """Add the features, feature source, fraud probability, risk tier and model version.

        The score depends only on the user's features. Fallback features are used if there is no
        store, or if the user's entry is missing, expired or unreadable.
        """
        enriched = feature_store.lookup_features(
            requests, store, partial(with_probability, model=self.model)
        )
        probability = F.lit(None) if store is None else F.col("fraud_probability")
        scored = enriched.withColumns(
            {
                "fraud_probability": F.coalesce(
                    probability, F.lit(self._fallback_probability)
                ),
                "model_version": F.lit(self.version),
                "predicted_at": F.col("received_at"),
            }
        )
        return with_risk_tier(scored)

    @cached_property
    def _fallback_probability(self) -> float:
        fallback_features = feature_store.lookup_features(
            SparkSession.active().range(1), store=None
        )
        inputs = fallback_features.select(*model_inputs().values()).first()
        return float(self.model.predictProbability(Vectors.dense(*inputs))[1])
