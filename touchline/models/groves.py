"""A 300-tree MLlib random forest, fitted concurrently as several equal-sized subforests.

The trees are independent, so averaging the subforests equals averaging all trees. Each task then keeps
statistics for only a fifth of the nodes, and the concurrent fits keep the cluster busy between stages.
"""

import math
import random
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.models.scaling import require_features

N_TREES = 300
N_SUBFORESTS = 5
SEED = 42
# MLlib caches several hundred bytes per row and subforest, so concurrent fitting is limited to this many rows.
MAX_CACHED_ROWS = 1_000_000
_SMALLEST_PARTITION = 8_000
_LARGEST_PARTITION = 100_000
_SMALL_INPUT_PARTITIONS = 3


def fit_subforests(
    estimator: RandomForestClassifier | RandomForestRegressor,
    train: DataFrame,
    features: Sequence[str],
    label: Column,
    order: Sequence[str | Column],
) -> list[Model]:
    """Fit the subforests with ``estimator``; return an empty list if ``train`` is empty.

    MLlib draws bootstrap samples by partition and row position, so both are derived from the data: the forest
    is deterministic on any cluster and after executor loss. ``order`` must end with a unique key. It
    should start with the most frequently split features, so that adjacent rows visit the same nodes.
    """
    n_rows = train.count()
    if not n_rows:
        return []
    min_partitions = min(n_rows / _SMALLEST_PARTITION, _SMALL_INPUT_PARTITIONS)
    n_partitions = math.ceil(max(min_partitions, n_rows / _LARGEST_PARTITION))
    partitioned = train.repartition(n_partitions, order[-1]).sortWithinPartitions(
        *order
    )
    prepared = partitioned.select(feature_vector(features), label).persist()
    param_maps = [
        {estimator.numTrees: N_TREES // N_SUBFORESTS, estimator.seed: seed}
        for seed in generate_subforest_seeds()
    ]
    try:
        if n_rows > MAX_CACHED_ROWS:
            return [estimator.fit(prepared, params) for params in param_maps]
        return run_concurrently(
            train.sparkSession,
            *(partial(estimator.fit, prepared, params) for params in param_maps),
        )
    finally:
        prepared.unpersist()


def generate_subforest_seeds() -> list[int]:
    """Derive one seed per subforest from ``SEED``."""
    return random.Random(SEED).sample(range(2**31), N_SUBFORESTS)


def nonempty_tree_fraction(subforests: Sequence[Model]) -> float:
    """Return the fraction of regression trees with a non-empty bootstrap sample. Requires all-positive labels.

    Only the single leaf of a tree with no rows then predicts 0, which shows up in ``toDebugString``.
    """
    n_empty = sum(
        subforest.toDebugString.count("Predict: 0.0\n") for subforest in subforests
    )
    return (N_TREES - n_empty) / N_TREES


def with_ensemble_means(
    models: Sequence[Model],
    df: DataFrame,
    features: Sequence[str],
    outputs: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each expression in ``outputs``, averaged over the predictions of the MLlib ``models``.

    Rows with a null feature get nulls.
    """
    require_features(df, features)
    scored = df.select(
        "*", feature_vector(features), *(F.lit(0.0).alias(name) for name in outputs)
    )
    running_totals = [
        (F.col(name) + output).alias(name) for name, output in outputs.items()
    ]
    for model in models:
        scored = model.transform(scored).select(
            *df.columns, "features", *running_totals
        )
    is_complete = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in features))
    means = [
        F.when(is_complete, F.col(name) / len(models)).alias(name) for name in outputs
    ]
    return scored.select(*df.columns, *means)


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the ``features`` vector that MLlib expects. Nulls become 0, so callers must mask those rows."""
    values = [F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in features]
    return array_to_vector(F.array(*values)).alias("features")
