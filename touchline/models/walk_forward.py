"""Walk-forward backtests, in which each period is predicted by a model fitted on all earlier periods."""

from bisect import bisect_left
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.models import evaluation
from touchline.models.logistic import LogisticModel, build_model_table, score_by_group
from touchline.models.shared_fit import FitSpec, fit_jointly, summarize_parts


def list_periods(df: DataFrame, period_col: str) -> list:
    """Return the sorted distinct values of a period column, such as season or week."""
    return sorted(row[period_col] for row in df.select(period_col).distinct().collect())


def backtest_by_season(features: DataFrame) -> DataFrame:
    """Evaluate every season except the first with a model fitted on the preceding seasons."""
    return score_by_period(
        features,
        fit_before_cutoffs(features, "season", list_periods(features, "season")[1:]),
    )


def summarize_before_cutoffs(df: DataFrame, period_col: str, cutoffs: Sequence) -> dict:
    """Map each ascending cutoff to a summary of the rows in [previous cutoff, cutoff), omitting empty intervals."""
    summaries = (
        summarize_parts(df, _count_cutoffs_passed(period_col, cutoffs))
        if cutoffs
        else []
    )
    return {
        cutoffs[summary["part"]]: summary
        for summary in summaries
        if summary["part"] < len(cutoffs)
    }


def fit_before_cutoffs(
    df: DataFrame,
    period_col: str,
    cutoffs: Sequence,
    near: LogisticModel | None = None,
    known: Mapping | None = None,
) -> DataFrame:
    """For each of the ascending ``cutoffs``, fit a ``model`` on all earlier periods (null if there are no rows).

    The training sets overlap almost entirely, so all models are fitted in shared passes. ``near`` is an optional
    model from a recent period, used as a warm start. Scaling statistics are merged from ``known``, the output of
    ``summarize_before_cutoffs`` for these cutoffs or a superset, so that multiple calls can reuse that pass.
    """
    known = (
        summarize_before_cutoffs(df, period_col, cutoffs) if known is None else known
    )
    summaries = [
        summary | {"part": bisect_left(cutoffs, cutoff)}
        for cutoff, summary in known.items()
    ]
    specs = [FitSpec(range(i + 1)) for i in range(len(cutoffs))]
    models = fit_jointly(
        df, _count_cutoffs_passed(period_col, cutoffs), specs, near, summaries
    )
    return build_model_table(df, period_col, dict(zip(cutoffs, models)))


def score_by_period(test_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compute metrics on ``test_df`` for each period in ``models_df``, the output of ``fit_before_cutoffs``.

    There is only one model per period, so they are broadcast; a shuffle join would send a whole period to one task.
    """
    period_col = models_df.columns[0]
    models_with_counts_df = models_df.withColumn(
        "n_train", F.coalesce("model.n_train", F.lit(0))
    )
    return (
        score_by_group(test_df, F.broadcast(models_with_counts_df), period_col)
        .filter(F.col("n_train").isNotNull())
        .groupBy(period_col, "n_train")
        .agg(F.count("*").alias("n_test"), *evaluation.probability_metrics())
    )


def _count_cutoffs_passed(period_col: str, cutoffs: Sequence) -> Column:
    return sum(
        ((F.col(period_col) >= cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
    )
