"""Aggregate player stints into season totals, per-90 rates and consecutive-season pairs.

Players are identified by exact name, across all leagues and teams.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.arithmetic import total
from touchline.functions.seasons import next_season

MIN_MINUTES = 450
POSITION_FLAGS = {"is_fw": "FW", "is_mf": "MF", "is_df": "DF"}
# Input features for the player models.
PLAYER_FEATURES = (
    "ga_p90",
    "g_p90",
    "a_p90",
    "npg_p90",
    "playing_time_min",
    "start_ratio",
    "age",
    *POSITION_FLAGS,
)
_SUM_COLUMNS = (
    "playing_time_min",
    "playing_time_mp",
    "playing_time_starts",
    "performance_gls",
    "performance_ast",
    "performance_pk",
)


def aggregate_season_totals(stints: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate stints per season and player: sums, maximum age, first position, last team and ``extra_aggs``."""

    def stint_id_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col("stint_id"))

    return (
        stints.filter(F.col("player").isNotNull())
        .groupBy("season", "player")
        .agg(
            F.count("*").alias("n_stints"),
            *(total(name).alias(name) for name in _SUM_COLUMNS),
            F.max("age").alias("age"),
            F.min_by("pos", stint_id_if_not_null("pos")).alias("pos"),
            F.max_by("team", stint_id_if_not_null("team")).alias("team"),
            *extra_aggs,
        )
    )


def build_season_features(
    stints: DataFrame, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """Build model features for each player season with at least ``min_minutes`` across all stints."""
    goals = F.col("performance_gls")
    assists = F.col("performance_ast")
    counts = {
        "ga_p90": goals + assists,
        "g_p90": goals,
        "a_p90": assists,
        "npg_p90": goals - F.col("performance_pk"),
    }
    nineties_played = F.col("playing_time_min") / 90
    rates = {
        name: F.try_divide(count, nineties_played) for name, count in counts.items()
    }
    flags = {
        name: F.when(F.col("pos").startswith(code), 1).otherwise(0)
        for name, code in POSITION_FLAGS.items()
    }
    start_ratio = F.col("playing_time_starts") / F.greatest("playing_time_mp", F.lit(1))
    return (
        aggregate_season_totals(stints)
        .filter(F.col("playing_time_min") >= min_minutes)
        .withColumns({**rates, **flags, "start_ratio": start_ratio})
        .select("season", "player", "team", "pos", *PLAYER_FEATURES)
    )


def compute_expected_goal_rates(stints: DataFrame) -> DataFrame:
    """Compute ``xg_p90`` per player season from stints with both ``expected_xg`` and minutes; null for 0 minutes."""
    valid_stints = stints.dropna(subset=["player", "expected_xg", "playing_time_min"])
    rate = F.try_divide(90 * F.sum("expected_xg"), F.sum("playing_time_min"))
    return valid_stints.groupBy("season", "player").agg(rate.alias("xg_p90"))


def build_season_pairs(features: DataFrame) -> DataFrame:
    """Add the following season's rate as ``next_ga_p90``, dropping player seasons with no consecutive season."""
    rate_by_season = F.map_from_entries(
        F.collect_list(F.struct("season", "ga_p90")).over(Window.partitionBy("player"))
    )
    return (
        features.withColumns(
            {"next_season": next_season(F.col("season")), "career": rate_by_season}
        )
        .withColumn("next_ga_p90", F.col("career")[F.col("next_season")])
        .filter(F.array_contains(F.map_keys("career"), F.col("next_season")))
        .select(
            "season",
            "player",
            "next_season",
            "team",
            "pos",
            *PLAYER_FEATURES,
            "next_ga_p90",
        )
    )


def filter_usable_pairs(features: DataFrame) -> DataFrame:
    """Return the season pairs with complete model inputs. Age is the only nullable feature."""
    return build_season_pairs(features).filter(F.col("age").isNotNull())


def summarize_player_retention(
    stints: DataFrame, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """Count, per season and league, the regulars who reach ``min_minutes`` next season, fall short or are absent."""
    totals = aggregate_season_totals(
        stints, F.max_by("league", "stint_id").alias("league")
    )
    next_season_totals = totals.select("player", "season", "playing_time_min").toDF(
        "player", "next_season", "next_minutes"
    )
    available_seasons = stints.select(F.col("season").alias("next_season")).distinct()
    next_minutes = F.col("next_minutes")
    return (
        totals.filter(F.col("playing_time_min") >= min_minutes)
        .withColumn("next_season", next_season(F.col("season")))
        .join(next_season_totals, ["player", "next_season"], "left")
        .groupBy("season", "league", "next_season")
        .agg(
            F.count("*").alias("n_players"),
            F.count_if(next_minutes >= min_minutes).alias("n_returning"),
            F.count_if(next_minutes < min_minutes).alias("n_short"),
            F.count_if(next_minutes.isNull()).alias("n_absent"),
        )
        .join(available_seasons, "next_season", "left_semi")
        .drop("next_season")
    )


def top_by_current_rate(pairs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the pairs with the highest current rate, numbered in ``list_no``.

    ``ga_p90`` is computed with two divisions, so equal fractions can differ in the last bit. Dividing
    the count by the minutes once preserves exact ties, which are then broken by player name.
    """
    minutes = F.col("playing_time_min")
    return build_leaderboard(
        pairs, F.round(F.col("ga_p90") * minutes / 90) / minutes, limit
    )


def build_leaderboard(players: DataFrame, score: Column, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` players by score, numbered in ``list_no``, breaking ties by name."""
    order = [score.desc(), F.col("player")]
    leaders = players.orderBy(*order).limit(limit)
    return leaders.withColumn("list_no", F.row_number().over(Window.orderBy(*order)))
