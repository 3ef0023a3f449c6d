"""Evaluation metrics, as aggregations over any DataFrame of labels and predictions."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.arithmetic import ratio_or_zero, has_variance
from touchline.functions.results import (
    OUTCOMES,
    PROBABILITY_COLUMN_BY_OUTCOME,
    count_outcome,
    predicted_outcome,
)

CLASS_COUNTS = ("support", "n_predicted", "n_correct")
CLASS_SCORES = ("class_precision", "recall", "f1")


def majority_share() -> Column:
    """Aggregate: the accuracy of always predicting the most frequent ``ftr``. Null labels are ignored."""
    return F.try_divide(F.greatest(*map(count_outcome, OUTCOMES)), F.count("ftr"))


def log_loss() -> Column:
    """Aggregate: the mean negative log probability of the true outcome."""
    true_class_prob = F.coalesce(
        *(
            F.when(F.col("ftr") == code, F.col(name))
            for code, name in PROBABILITY_COLUMN_BY_OUTCOME.items()
        )
    )
    return F.avg(
        F.when(true_class_prob == 0, math.inf).otherwise(-F.log(true_class_prob))
    )


def accuracy() -> Column:
    """Aggregate: the fraction of scored rows whose most probable outcome is the true one."""
    return F.avg((predicted_outcome() == F.col("ftr")).cast("int"))


def probability_metrics() -> list[Column]:
    """Return the ``baseline``, ``log_loss`` and ``accuracy`` aggregates for scored rows."""
    return [
        majority_share().alias("baseline"),
        log_loss().alias("log_loss"),
        accuracy().alias("accuracy"),
    ]


def mean_absolute_error(prediction_col: str, label_col: str) -> Column:
    """Aggregate: the mean absolute difference between two columns."""
    return F.avg(F.abs(F.col(prediction_col) - F.col(label_col)))


def r_squared(prediction_col: str, label_col: str) -> Column:
    """Aggregate: 1 - MSE / label variance; null if the label is constant."""
    mse = F.avg(F.pow(F.col(prediction_col) - F.col(label_col), 2))
    return F.when(has_variance(label_col), 1 - F.try_divide(mse, F.var_pop(label_col)))


def summarize_predictions(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``ftr`` and ``predicted`` into one summary row per group, the input to all per-class reports.

    Each row has ``n_test``, ``baseline``, ``accuracy``, ``beats_baseline`` and a count for each pair of
    classes, such as ``D_as_H`` for draws that were predicted as home wins.
    """
    actual = F.col("ftr")
    predicted = F.col("predicted")
    confusion_counts = [
        F.count_if((actual == label) & (predicted == pred)).alias(f"{label}_as_{pred}")
        for label, pred in product(OUTCOMES, OUTCOMES)
    ]
    return (
        predictions.groupBy(*keys)
        .agg(
            F.count("*").alias("n_test"),
            majority_share().alias("baseline"),
            (F.count_if(predicted == actual) / F.count("*")).alias("accuracy"),
            *confusion_counts,
        )
        .withColumn("beats_baseline", F.col("accuracy") > F.col("baseline"))
    )


def confusion_matrix(summaries: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Expand each summary into three rows, one per ``actual`` class, with a column per predicted class."""
    predicted_cols = [f"predicted_{code.lower()}" for code in OUTCOMES]
    return _explode_by_class(summaries).select(
        F.col("class_name").alias("actual"),
        *keep_cols,
        F.col("support").alias("n_actual"),
        *predicted_cols,
    )


def compute_class_metrics(summaries: DataFrame) -> DataFrame:
    """Expand each summary into one row per class, adding counts, precision, recall and F1; 0/0 is treated as 0."""
    support, predicted, correct = map(F.col, CLASS_COUNTS)
    return _explode_by_class(summaries).withColumns(
        {
            "class_precision": ratio_or_zero(correct, predicted),
            "recall": ratio_or_zero(correct, support),
            "f1": ratio_or_zero(correct * 2, predicted + support),
        }
    )


def classification_report(summaries: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return the per-class metrics of each summary, plus their macro and support-weighted averages."""
    weights = F.create_map(
        "class_name",
        F.lit(1),
        F.lit("macro avg"),
        F.lit(1),
        F.lit("weighted avg"),
        "support",
    )
    return (
        compute_class_metrics(summaries)
        .select("*", F.explode(weights).alias("row_name", "weight"))
        .groupBy("row_name", *keep_cols)
        .agg(
            *(F.sum(name).alias(name) for name in CLASS_COUNTS),
            *(
                (F.sum(F.col(n) * F.col("weight")) / F.sum("weight")).alias(n)
                for n in CLASS_SCORES
            ),
            F.max("accuracy").alias("accuracy"),
        )
    )


def _explode_by_class(summaries: DataFrame) -> DataFrame:
    def build_class_counts(code: str) -> Column:
        return F.struct(
            F.lit(code).alias("class_name"),
            sum(F.col(f"{code}_as_{pred}") for pred in OUTCOMES).alias("support"),
            sum(F.col(f"{label}_as_{code}") for label in OUTCOMES).alias("n_predicted"),
            F.col(f"{code}_as_{code}").alias("n_correct"),
            *(
                F.col(f"{code}_as_{pred}").alias(f"predicted_{pred.lower()}")
                for pred in OUTCOMES
            ),
        )

    return summaries.select("*", F.inline(F.array(*map(build_class_counts, OUTCOMES))))
