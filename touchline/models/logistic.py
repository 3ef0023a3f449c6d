"""Multinomial logistic regression for home/draw/away outcomes.

Training minimises the summed log loss plus ``penalty`` times half the squared weights (L2), on
standardised features. A fitted model has only a few dozen parameters and is applied as a native
column expression, so the same code handles batch, streaming and per-league scoring.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.results import OUTCOMES, PROBABILITY_COLUMN_BY_OUTCOME
from touchline.models.scaling import Scaling, require_features
from touchline.operators.skew import salted_join
from touchline.schemas import MATCH_FEATURES
from touchline.sources import files
from touchline.sources.tables import create_small_df

MODEL_TYPE = (
    "struct<features: array<string>, classes: array<string>, means: array<double>,"
    " deviations: array<double>, coefficients: array<array<double>>, n_train: long>"
)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model and its scaling. Each class's ``coefficients`` are its feature weights, then its intercept."""

    name: ClassVar[str] = "Logistic Regression"

    features: Sequence[str]
    classes: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    coefficients: Sequence[Sequence[float]]
    n_train: int

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_home``, ``p_draw`` and ``p_away``, which are null if any feature is null."""
        model = F.struct(
            *(F.lit(value).alias(field) for field, value in asdict(self).items())
        )
        with_weights_df = _with_unscaled_weights(
            df.withColumn("model", model), self.features
        )
        return _with_probabilities(with_weights_df, self.features)

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the model as JSON in a new directory."""
        files.publish_text(
            spark, f"{directory}/logistic.json", json.dumps(asdict(self))
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "LogisticModel":
        """Load a model written by ``save``."""
        return cls(**json.loads(files.read_text(spark, f"{directory}/logistic.json")))


def build_model(
    scaling: Scaling, coefficients: Sequence[Sequence[float]]
) -> LogisticModel:
    """Build a model from scaling statistics and coefficients given in class order."""
    return LogisticModel(
        scaling.features,
        list(OUTCOMES),
        scaling.means,
        scaling.deviations,
        coefficients,
        scaling.n_rows,
    )


def build_model_table(
    df: DataFrame, key: str, models: Mapping[object, LogisticModel | None]
) -> DataFrame:
    """Build a lookup table from ``key`` to ``model``, taking the key's data type from ``df``."""
    rows = [(key_value, model and asdict(model)) for key_value, model in models.items()]
    schema = f"{key} {df.schema[key].dataType.simpleString()}, model {MODEL_TYPE}"
    return create_small_df(df.sparkSession, rows, schema)


def score_by_group(
    df: DataFrame, models_df: DataFrame, key: str, salted: bool = False
) -> DataFrame:
    """Score each row with the ``model`` (of ``MODEL_TYPE``) that matches its ``key``, if there is one.

    If the model table may be too large to broadcast, materialize ``df`` and set ``salted`` to use a salted join.
    """
    weights_df = _with_unscaled_weights(models_df, MATCH_FEATURES)
    if salted:
        joined_df = salted_join(
            df, weights_df, [key], MATCH_FEATURES, "left", more_tasks=True
        )
    else:
        joined_df = df.join(weights_df, key, "left")
    return _with_probabilities(joined_df, MATCH_FEATURES)


def _with_unscaled_weights(models_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Flatten the ``model`` struct into weight and intercept columns that apply to unscaled features."""
    weight_exprs = []
    feature_indices = range(len(features))
    for class_idx, outcome in enumerate(OUTCOMES):
        slopes = [
            f"model.coefficients[{class_idx}][{i}] / model.deviations[{i}]"
            for i in feature_indices
        ]
        offset = " + ".join(f"{slopes[i]} * model.means[{i}]" for i in feature_indices)
        weight_exprs += [f"{slopes[i]} AS weight_{outcome}{i}" for i in feature_indices]
        weight_exprs += [
            f"model.coefficients[{class_idx}][{len(feature_indices)}] - ({offset}) AS weight_{outcome}"
        ]
    return models_df.selectExpr("* EXCEPT (model)", *weight_exprs)


def _with_probabilities(df: DataFrame, features: Sequence[str]) -> DataFrame:
    require_features(df, features)
    logits, weight_cols = {}, []
    for outcome in OUTCOMES:
        terms = {f"weight_{outcome}{i}": f"`{name}`" for i, name in enumerate(features)}
        terms[f"weight_{outcome}"] = "1"
        logits[f"score_{outcome}"] = F.expr(
            " + ".join(f"{weight} * {value}" for weight, value in terms.items())
        )
        weight_cols += terms
    exp_logits = {
        f"odds_{outcome}": F.exp(F.col(f"score_{outcome}") - F.greatest(*logits))
        for outcome in OUTCOMES
    }
    probabilities = {
        name: F.col(f"odds_{outcome}") / F.expr(" + ".join(exp_logits))
        for outcome, name in PROBABILITY_COLUMN_BY_OUTCOME.items()
    }
    return (
        df.withColumns(logits)
        .withColumns(exp_logits)
        .withColumns(probabilities)
        .drop(*weight_cols, *logits, *exp_logits)
    )
