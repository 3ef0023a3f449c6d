"""Baselines that need no training, which a trained model should outperform."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.results import count_outcome, argmax_outcome
from touchline.models import evaluation
from touchline.models.splits import SeasonSplit
from touchline.sources.scratch import materialize


def class_baseline(features: DataFrame) -> DataFrame:
    """Compute each league's outcome counts and majority-class share, over ``all`` rows and the ``test`` season."""
    count_columns = {"n_home": "H", "n_draw": "D", "n_away": "A"}
    season_counts = features.groupBy("league", "season").agg(
        *(count_outcome(code).alias(name) for name, code in count_columns.items())
    )
    split = SeasonSplit.latest(materialize(season_counts))
    home, draw, away = map(F.sum, count_columns)
    return (
        split.rows.withColumn("scope_name", F.lit("all"))
        .unionByName(split.test.withColumn("scope_name", F.lit("test")))
        .groupBy("league", "scope_name")
        .agg(
            (home + draw + away).alias("n_rows"),
            *(F.sum(name).alias(name) for name in count_columns),
            argmax_outcome(away, draw, home).alias("majority_class"),
            (F.greatest(home, draw, away) / (home + draw + away)).alias("baseline"),
        )
    )


def evaluate_rule_baselines(features: DataFrame) -> DataFrame:
    """Compute per-class metrics on the latest season for the better-form and always-home rules."""
    home_in_better_form = F.col("home_form_pts") >= F.col("away_form_pts")
    rules = {
        "better_form": F.when(home_in_better_form, "H").otherwise("A"),
        "always_home": F.lit("H"),
    }
    prediction_by_rule = F.map_from_arrays(F.lit(list(rules)), F.array(*rules.values()))
    predictions = features.select(
        "season", "ftr", F.explode(prediction_by_rule).alias("rule_name", "predicted")
    )
    # Aggregating all seasons at once avoids a separate scan to find the latest one.
    summaries = materialize(
        evaluation.summarize_predictions(predictions, ["season", "rule_name"])
    )
    rule_order = F.array_position(F.lit(list(rules)), F.col("rule_name"))
    rank_window = Window.partitionBy("season").orderBy(F.desc("accuracy"), rule_order)
    test_summaries = SeasonSplit.latest(summaries).test.withColumn(
        "chosen", F.row_number().over(rank_window) == 1
    )
    return evaluation.compute_class_metrics(test_summaries).select(
        "rule_name",
        "class_name",
        *evaluation.CLASS_COUNTS,
        *evaluation.CLASS_SCORES,
        "accuracy",
        "beats_baseline",
        "chosen",
    )


def evaluate_persistence_baseline(pairs: DataFrame) -> DataFrame:
    """Compute the per-season error of predicting that each player's rate is unchanged next season."""
    return pairs.groupBy("season", "next_season").agg(
        F.count("*").alias("n_pairs"),
        evaluation.mean_absolute_error("ga_p90", "next_ga_p90").alias("mae"),
        evaluation.r_squared("ga_p90", "next_ga_p90").alias("r2"),
    )
