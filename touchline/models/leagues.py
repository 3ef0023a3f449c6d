"""Per-league logistic regression models of match outcome."""

from functools import partial
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.arithmetic import total
from touchline.functions.results import OUTCOMES, class_index, count_outcome
from touchline.models import evaluation, newton
from touchline.models.logistic import MODEL_TYPE, build_model_table, score_by_group
from touchline.models.shared_fit import FitSpec, fit_jointly
from touchline.operators.skew import (
    transform_by_group_size,
    repartition_if_large,
    salted_join,
)
from touchline.schemas import MATCH_FEATURES
from touchline.sources.scratch import create_scratch_folder

_MODEL_TABLE_SCHEMA = f"league string, model {MODEL_TYPE}"
_LEAGUES_PER_PASS = 100


def compute_league_splits(features: DataFrame) -> DataFrame:
    """Return each league's ``test_season`` (its latest), ``n_train``, and whether it can be ``trained``.

    Training requires all three outcomes to occur in the earlier seasons.
    """
    season_counts = features.groupBy("league", "season").agg(
        *(count_outcome(code).alias(code) for code in OUTCOMES)
    )
    train_counts = [total(code) - F.max_by(code, "season") for code in OUTCOMES]
    return season_counts.groupBy("league").agg(
        F.max("season").alias("test_season"),
        sum(train_counts).alias("n_train"),
        (F.least(*train_counts) > 0).alias("trained"),
    )


def fit_league_models(features: DataFrame, splits: DataFrame) -> DataFrame:
    """Fit one ``model`` per trainable league.

    A league small enough for a single task is fitted in memory. Larger leagues use distributed training.
    """
    train = (
        salted_join(
            features,
            splits.where("trained"),
            ["league"],
            MATCH_FEATURES,
            more_tasks=True,
        )
        .where(F.col("season") != F.col("test_season"))
        .select("league", "ftr", *MATCH_FEATURES)
    )
    n_rows = train.count()
    fit_small_leagues = partial(_fit_per_group, n_rows=n_rows)
    return transform_by_group_size(
        train,
        ["league"],
        ordinary=fit_small_leagues,
        oversized=_fit_distributed,
        n_rows=n_rows,
    )


def evaluate_league_models(
    features: DataFrame, splits: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute each league's metrics on its test season; model metrics are null for a league without a model."""
    # An equality predicate would become an extra join key, and the join would lose its explicit partition count.
    is_test_season = F.col("season").between(F.col("test_season"), F.col("test_season"))
    return (
        score_by_group(
            features, splits.join(models, "league", "left"), "league", salted=True
        )
        .where(is_test_season)
        .groupBy(splits.columns)
        .agg(F.count("*").alias("n_test"), *evaluation.probability_metrics())
        .select(
            "league",
            "test_season",
            "n_train",
            "n_test",
            "baseline",
            "trained",
            "log_loss",
            "accuracy",
        )
    )


def _fit_per_group(train: DataFrame, n_rows: int) -> DataFrame:
    metadata = {"features": list(MATCH_FEATURES), "classes": list(OUTCOMES)}

    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        fitted = newton.fit_in_memory(
            pdf[metadata["features"]].to_numpy().T, pdf["label"].to_numpy()
        )
        return pd.DataFrame(
            {"league": key, "model": [{**metadata, **fitted, "n_train": len(pdf)}]}
        )

    labelled = train.withColumn("label", class_index()).drop("ftr")
    return (
        repartition_if_large(labelled, ["league"], n_rows)
        .groupBy("league")
        .applyInPandas(fit, _MODEL_TABLE_SCHEMA)
    )


def _fit_distributed(train: DataFrame) -> DataFrame:
    folder = create_scratch_folder(train.sparkSession)
    leagues = (
        row["league"] for row in train.select("league").distinct().toLocalIterator()
    )
    for batch in batched(leagues, _LEAGUES_PER_PASS):
        fit_specs = [FitSpec(range(i, i + 1)) for i in range(len(batch))]
        league_index = F.array_position(F.lit(list(batch)), F.col("league")) - 1
        models = fit_jointly(
            train.where(F.col("league").isin(*batch)), league_index, fit_specs
        )
        build_model_table(train, "league", dict(zip(batch, models))).write.mode(
            "append"
        ).parquet(folder)
    return train.sparkSession.read.schema(_MODEL_TABLE_SCHEMA).parquet(folder)
