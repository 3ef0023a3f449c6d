"""Outcome model selection, hyperparameter tuning and fixture prediction."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.functions.results import (
    PROBABILITY_COLUMNS,
    predicted_winner,
    predicted_outcome,
)
from touchline.models import evaluation
from touchline.models.forest import OutcomeForest, fit_forest, fit_forests
from touchline.models.logistic import LogisticModel
from touchline.models.shared_fit import FitSpec, fit_logistic, fit_jointly
from touchline.models.splits import SeasonSplit
from touchline.operators.features import is_complete
from touchline.schemas import FIXTURE_COLUMNS
from touchline.sources.scratch import materialize
from touchline.sources.tables import create_small_df

OutcomeModel = LogisticModel | OutcomeForest


@dataclass(frozen=True)
class ModelComparison:
    """Evaluation results for both models on the test season, and the more accurate model.

    The winner is selected and evaluated on the same rows, so its score is slightly optimistic. Without
    training rows, ``winner`` is None and every table is empty.
    """

    tallies: DataFrame
    winner: OutcomeModel | None

    def standings(self) -> DataFrame:
        """Return one row per model with its accuracy, the baseline and whether it was selected."""
        return self.tallies.select(
            "model_name",
            "n_train",
            "n_test",
            "baseline",
            "accuracy",
            "beats_baseline",
            "chosen",
        )

    def classification_report(self) -> DataFrame:
        """Return the selected model's per-class precision, recall and F1, and their averages."""
        return evaluation.classification_report(
            self.tallies.filter("chosen"), ["model_name"]
        )

    def confusion_matrix(self) -> DataFrame:
        """Return the selected model's counts of predicted versus actual results."""
        return evaluation.confusion_matrix(
            self.tallies.filter("chosen"), ["model_name"]
        )


def score(model: OutcomeModel | None, df: DataFrame) -> DataFrame:
    """Add the model's probabilities to every row, or nulls if ``model`` is None."""
    if model is None:
        return df.withColumns(
            {name: F.lit(None).cast("double") for name in PROBABILITY_COLUMNS}
        )
    return model.score(df)


def predict_outcomes(model: OutcomeModel | None, df: DataFrame) -> DataFrame:
    """Add probabilities and the ``predicted`` result. Return an empty DataFrame if ``model`` is None."""
    scored_df = score(model, df if model else df.limit(0))
    return scored_df.withColumn("predicted", predicted_outcome())


def compare_models(split: SeasonSplit) -> ModelComparison:
    """Fit both models on the training seasons and evaluate them on the test season; ties go to the logistic model."""
    spark = split.rows.sparkSession
    train_df = split.train
    models = run_concurrently(
        spark, partial(fit_logistic, train_df), partial(fit_forest, train_df)
    )
    models_by_name = dict(zip((LogisticModel.name, OutcomeForest.name), models))
    prediction_dfs = (
        predict_outcomes(model, split.test).withColumn("model_name", F.lit(name))
        for name, model in models_by_name.items()
    )
    summary_df = materialize(
        evaluation.summarize_predictions(
            reduce(DataFrame.unionByName, prediction_dfs), ["model_name"]
        )
    )
    accuracy_by_model = dict(summary_df.select("model_name", "accuracy").collect())
    best_name = max(models_by_name, key=lambda name: accuracy_by_model.get(name, 0.0))
    selection_cols = {
        "n_train": F.lit(train_df.count()).cast("long"),
        "chosen": F.col("model_name") == best_name,
    }
    return ModelComparison(
        summary_df.withColumns(selection_cols), models_by_name[best_name]
    )


def tune_hyperparameters(
    features: DataFrame,
    penalties: Sequence[int] = (1, 100, 10000),
    depths: Sequence[int] = (4, 8),
) -> DataFrame:
    """Validate each hyperparameter value on the second-to-last season, keeping the test season held out.

    The most accurate candidate is selected; ties go to the logistic model, then to the smaller value.
    """
    spark = features.sparkSession
    split = SeasonSplit.latest(SeasonSplit.latest(features).train)
    n_train = split.train.count()

    def evaluate_candidate(param_value: int, model: OutcomeModel) -> tuple:
        metrics_df = model.score(split.test).agg(
            F.count("*"), evaluation.log_loss(), evaluation.accuracy()
        )
        return model.name, param_value, n_train, *metrics_df.first()

    def tune_logistic() -> list[tuple]:
        specs = [FitSpec(range(1), penalty) for penalty in sorted(penalties)]
        return list(
            map(
                evaluate_candidate,
                sorted(penalties),
                fit_jointly(split.train, F.lit(0), specs),
            )
        )

    def tune_forest() -> list[tuple]:
        forests = zip(sorted(depths), fit_forests(split.train, sorted(depths)))
        return run_concurrently(
            spark,
            *(partial(evaluate_candidate, depth, forest) for depth, forest in forests),
        )

    results = (
        list(chain.from_iterable(run_concurrently(spark, tune_logistic, tune_forest)))
        if n_train
        else []
    )
    best_result = max(results, key=lambda row: row[-1], default=None)
    return create_small_df(
        spark,
        [(*row, row is best_result) for row in results],
        "model_name string, setting int, n_train long, n_valid long, log_loss double,"
        " accuracy double, chosen boolean",
    )


def predict_fixtures(model: OutcomeModel | None, features: DataFrame) -> DataFrame:
    """Return each fixture's probabilities, predicted winner (``pick``) and ``low_confidence`` flag."""
    return score(model, features).select(
        *FIXTURE_COLUMNS,
        *PROBABILITY_COLUMNS,
        predicted_winner().alias("pick"),
        "low_confidence",
    )


def predict_for_dashboard(model: OutcomeModel | None, features: DataFrame) -> DataFrame:
    """Return each fixture's independently rounded percentages and the ``pick`` from its unrounded probabilities."""
    column_aliases = zip(
        PROBABILITY_COLUMNS, ("home_win_pct", "draw_pct", "away_win_pct")
    )
    percentages = [
        F.bround(F.col(name) * 100, 1).alias(alias) for name, alias in column_aliases
    ]
    return score(model, features).select(
        *FIXTURE_COLUMNS, *percentages, predicted_winner().alias("pick")
    )


def evaluate_fixture_predictions(predictions_df: DataFrame) -> DataFrame:
    """Compute metrics per league and confidence flag from scored fixture features, with known results in ``ftr``.

    Metrics cover only fixtures that have both a result and probabilities, and are null if there are none.
    """
    result_if_scored = F.when(F.col("p_home").isNotNull(), F.col("ftr"))
    return (
        predictions_df.withColumns(
            {"played": F.col("ftr").isNotNull(), "ftr": result_if_scored}
        )
        .groupBy("league", "low_confidence")
        .agg(
            F.count("*").alias("n_fixtures"),
            F.count_if("played").alias("n_played"),
            F.count_if(F.col("played") & is_complete()).alias("n_scored"),
            *evaluation.probability_metrics(),
        )
    )
