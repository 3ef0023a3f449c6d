"""The random-forest home/draw/away model."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.functions.results import (
    OUTCOMES,
    PROBABILITY_COLUMN_BY_OUTCOME,
    class_index,
)
from touchline.models.groves import MAX_CACHED_ROWS, fit_subforests, with_ensemble_means
from touchline.models.large_groves import fit_large_groves
from touchline.schemas import MATCH_FEATURES
from touchline.sources import files
from touchline.sources.tables import create_small_df

_RATING_BIN_WIDTH = 40


@dataclass(frozen=True)
class OutcomeForest:
    """A fitted random forest, stored as subforests (``groves``), and the unscaled features it expects."""

    name: ClassVar[str] = "Random Forest"

    features: Sequence[str]
    groves: Sequence[RandomForestClassificationModel]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_home``, ``p_draw`` and ``p_away``, which are null if any feature is null."""
        probabilities = vector_to_array("probability")
        outputs = {
            name: probabilities[OUTCOMES.index(code)]
            for code, name in PROBABILITY_COLUMN_BY_OUTCOME.items()
        }
        return with_ensemble_means(self.groves, df, self.features, outputs)

    def importances(self) -> dict[str, float]:
        """Return each feature's normalized impurity decrease, averaged over the trees."""
        mean_importances = np.mean(
            [subforest.featureImportances.toArray() for subforest in self.groves],
            axis=0,
        )
        return dict(zip(self.features, mean_importances.tolist()))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""
        subforests = {
            f"grove-{i}": subforest for i, subforest in enumerate(self.groves)
        }
        run_concurrently(
            spark,
            *(
                partial(subforest.save, f"{folder}/{subdir}")
                for subdir, subforest in subforests.items()
            ),
        )
        metadata = {
            "features": self.features,
            "classes": OUTCOMES,
            "groves": list(subforests),
        }
        files.publish_text(spark, f"{folder}/forest.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "OutcomeForest":
        """Load a model written by ``save``."""
        metadata = json.loads(files.read_text(spark, f"{folder}/forest.json"))
        load_tasks = [
            partial(RandomForestClassificationModel.load, f"{folder}/{subdir}")
            for subdir in metadata["groves"]
        ]
        return cls(metadata["features"], run_concurrently(spark, *load_tasks))


def fit_forest(train: DataFrame, max_depth: int = 8) -> OutcomeForest | None:
    """Fit Gini trees with three random features per split and at least five rows per leaf; None if ``train`` is empty."""
    return fit_forests(train, [max_depth])[0]


def fit_forests(train: DataFrame, depths: Sequence[int]) -> list[OutcomeForest | None]:
    """Fit one forest, as in ``fit_forest``, for each maximum depth in ``depths``."""
    make_estimator = partial(
        RandomForestClassifier,
        minInstancesPerNode=5,
        featureSubsetStrategy="3",
        cacheNodeIds=True,
    )
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(OUTCOMES)}}
    label = class_index().cast("double").alias("label", metadata=label_metadata)
    order = [F.floor(F.col("elo_diff") / _RATING_BIN_WIDTH), "home_elo", "match_id"]
    if train.count() > MAX_CACHED_ROWS:
        forests = fit_large_groves(
            make_estimator(), train, MATCH_FEATURES, label, "match_id", depths
        )
    else:
        fit_tasks = (
            partial(
                fit_subforests,
                make_estimator(maxDepth=depth),
                train,
                MATCH_FEATURES,
                label,
                order,
            )
            for depth in depths
        )
        forests = run_concurrently(train.sparkSession, *fit_tasks)
    return [
        OutcomeForest(list(MATCH_FEATURES), subforests) if subforests else None
        for subforests in forests
    ]


def get_top_features(
    spark: SparkSession, forest: OutcomeForest | None, limit: int = 6
) -> DataFrame:
    """Return the most important features, breaking ties by column order; empty if ``forest`` is None."""
    importances = forest.importances() if forest else {}
    ranked = sorted(importances, key=importances.get, reverse=True)[:limit]
    rows = [
        (rank, name, importances[name]) for rank, name in enumerate(ranked, start=1)
    ]
    return create_small_df(
        spark, rows, "list_no int, feature_name string, importance double"
    )
