"""Tables derived from the Elo replay: team state, rankings and rating diagnostics."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.arithmetic import has_variance
from touchline.functions.results import count_outcome, home_score, points
from touchline.functions.seasons import LAST_SEASON
from touchline.operators import elo, form
from touchline.operators.cleaning import clean_matches
from touchline.operators.components import find_team_pools
from touchline.operators.elo import (
    MATCHES_PLAYED_COLUMNS,
    RULE_COLUMNS,
    STANDARD_RULE,
    EloRule,
    get_closing_ratings,
    rated_matches,
)
from touchline.operators.ordered import number_rows
from touchline.operators.sides import unpivot_by_team, form_stat_columns
from touchline.operators.skew import salted_join
from touchline.schemas import MATCH_ORDER, PAIRING_KEY, TEAM_KEY
from touchline.sources.scratch import materialize

_CALIBRATION_BINS = 10


def compute_prematch_ratings(
    matches: DataFrame, rule: EloRule = STANDARD_RULE
) -> DataFrame:
    """Return both pre-match ratings, the expected home score and the rating change for each clean match."""
    return rated_matches(matches, rules=[rule]).select(
        "match_id",
        "league",
        "match_date",
        "home_team",
        "away_team",
        "home_elo",
        "away_elo",
        (F.col("home_elo") - F.col("away_elo")).alias("elo_diff"),
        rule.expected_home().alias("expected_home"),
        "elo_change",
    )


def compute_current_ratings(
    matches: DataFrame, rule: EloRule = STANDARD_RULE
) -> DataFrame:
    """Return each team's rating after its latest clean match."""
    return get_closing_ratings(rated_matches(matches, rules=[rule]), [rule])


def team_state(matches: DataFrame) -> DataFrame:
    """Compute each team's current ``elo`` and form in a single pass over the match history."""
    return team_state_from_rated(rated_matches(matches, keep=form.FORM_INPUTS))


def team_state_from_rated(rated_df: DataFrame, span: int = form.FORM_SPAN) -> DataFrame:
    """Like ``team_state``, for matches that are already rated."""
    input_df = rated_df.select(
        *form.LOG_INPUTS, *MATCHES_PLAYED_COLUMNS, "home_elo", "away_elo", "elo_change"
    )
    team_log = unpivot_by_team(
        elo.prune_to_latest_matches(input_df, span),
        ["league", *MATCH_ORDER],
        elo=STANDARD_RULE.ratings_after(),
        **form_stat_columns(),
    )
    latest_rating = F.max_by("elo", F.struct(*MATCH_ORDER)).alias("elo")
    return form.aggregate_form(form.recent_matches(team_log, span), latest_rating)


def build_team_ratings(matches: DataFrame) -> DataFrame:
    """Build the dashboard table: each team's rounded rating and form, ranked within its league."""
    return rank_teams(team_state(matches))


def rank_teams(team_state: DataFrame) -> DataFrame:
    """Like ``build_team_ratings``, for a precomputed team state."""
    rounded = team_state.select(
        *TEAM_KEY,
        F.bround("elo", 1).alias("elo"),
        F.bround("form_pts", 2).alias("form_points"),
        F.bround("form_gf", 2).alias("avg_goals_for"),
        F.bround("form_ga", 2).alias("avg_goals_against"),
    )
    ranked = number_rows(
        materialize(rounded), ["league"], [F.desc("elo"), "team"], "elo_rank"
    )
    return ranked.select(*TEAM_KEY, "elo_rank", *rounded.columns[len(TEAM_KEY) :])


def top_rated(team_ratings: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` teams per league from the output of ``build_team_ratings``."""
    return team_ratings.filter(F.col("elo_rank") <= limit)


def summarize_season_ratings(matches: DataFrame) -> DataFrame:
    """Return each team's opening, closing, lowest and highest rating for every season it played."""
    return _team_season_ratings(matches).drop("points")


def correlate_ratings_with_points(matches: DataFrame) -> DataFrame:
    """Compute the correlation between closing ratings and points earned, per league and season."""

    def top_team_by(score: Column) -> Column:
        return F.min_by("team", F.struct(-score, "team"))

    stddev_product = F.stddev_pop("elo_end") * F.stddev_pop("points")
    correlation = F.try_divide(F.covar_pop("elo_end", "points"), stddev_product)
    return (
        _team_season_ratings(matches)
        .groupBy("league", "season")
        .agg(
            F.count("*").alias("n_teams"),
            F.when(has_variance("elo_end") & has_variance("points"), correlation).alias(
                "correlation"
            ),
            top_team_by(F.round("elo_end", 6)).alias("top_rated"),
            top_team_by(F.col("points")).alias("top_points"),
        )
        .withColumn("same_leader", F.col("top_rated") == F.col("top_points"))
    )


def compute_calibration(matches: DataFrame) -> DataFrame:
    """Compare expected and actual results per season, in ten equal-width bins of expected home score."""
    expected = STANDARD_RULE.expected_home()
    bin_index = F.least(
        F.floor(expected * _CALIBRATION_BINS), F.lit(_CALIBRATION_BINS - 1)
    )
    outcome_codes = {"home_share": "H", "draw_share": "D", "away_share": "A"}
    return (
        rated_matches(matches, keep=["season"])
        .groupBy("season", bin_index.cast("int").alias("band"))
        .agg(
            F.count("*").alias("n_matches"),
            F.avg(expected).alias("mean_expected"),
            F.avg(home_score()).alias("mean_score"),
            *(
                (count_outcome(code) / F.count("*")).alias(name)
                for name, code in outcome_codes.items()
            ),
        )
    )


def grid_search_rules(
    matches: DataFrame,
    k_factors: Sequence[int] = (10, 20, 30),
    home_advantages: Sequence[int] = (30, 60, 90),
    test_season: str = LAST_SEASON,
) -> DataFrame:
    """Compute each rule's mean squared error per league, and flag the best rule on the tuning seasons.

    All rules are replayed in a single pass. A league with only the test season falls back to the
    standard rule.
    """
    grid = product(k_factors, home_advantages)
    rules = [
        EloRule(k, advantage, f"_{index}") for index, (k, advantage) in enumerate(grid)
    ]
    is_test = F.col("is_test")
    # Spark is slow with many aggregates in one groupBy, so the match-level aggregation uses a single sum per rule.
    error_sums = [
        F.sum(F.pow(home_score() - rule.expected_home(), 2)).alias(
            f"error{rule.suffix}"
        )
        for rule in rules
    ]

    def build_trial_metrics(rule: EloRule) -> Column:
        fields = [F.lit(getattr(rule, name)).alias(name) for name in RULE_COLUMNS]
        for name, in_split in {"tune": ~is_test, "test": is_test}.items():
            n_matches, error = (
                F.sum(F.when(in_split, F.col(col_name)))
                for col_name in ("n_matches", f"error{rule.suffix}")
            )
            fields += F.coalesce(n_matches, F.lit(0)).alias(f"n_{name}"), (
                error / n_matches
            ).alias(f"{name}_error")
        return F.struct(*fields)

    is_fallback = (
        (F.col("n_tune") == 0)
        & (F.col("k_factor") == STANDARD_RULE.k_factor)
        & (F.col("home_advantage") == STANDARD_RULE.home_advantage)
    )
    ranking_window = Window.partitionBy("league").orderBy(
        is_fallback.desc(), F.round("tune_error", 9), "k_factor", "home_advantage"
    )
    return (
        rated_matches(matches, keep=["season"], rules=rules)
        .groupBy("league", (F.col("season") == test_season).alias("is_test"))
        .agg(F.count("*").alias("n_matches"), *error_sums)
        .groupBy("league")
        .agg(F.array(*map(build_trial_metrics, rules)).alias("trials"))
        .select("league", F.inline("trials"))
        .withColumn("is_best", F.row_number().over(ranking_window) == 1)
    )


def select_best_rules(matches: DataFrame) -> DataFrame:
    """Return the best ``k_factor`` and ``home_advantage`` from the grid search for each ``league``."""
    return grid_search_rules(matches).filter("is_best").select("league", *RULE_COLUMNS)


def find_rating_pools(matches: DataFrame) -> DataFrame:
    """Find each team's pool (connected component). Ratings are only comparable within a pool."""
    team_pools = find_team_pools(
        clean_matches(matches, ["match_id", *PAIRING_KEY]), ["league"]
    )
    pool_aggs = [
        F.min("team").alias("pool_name"),
        F.count("*").alias("pool_teams"),
        F.sum("hosted").alias("pool_matches"),
    ]
    pools = materialize(team_pools.groupBy("league", "pool").agg(*pool_aggs))
    league_pool_counts = pools.groupBy("league").agg(F.count("*").alias("league_pools"))
    pool_stats = salted_join(pools, league_pool_counts, ["league"], ["pool"])
    return salted_join(team_pools, pool_stats, ["league", "pool"], ["team"]).drop(
        "pool", "hosted"
    )


def _team_season_ratings(matches: DataFrame) -> DataFrame:
    return (
        unpivot_by_team(
            rated_matches(matches, keep=["season"]),
            ["league", "season"],
            played=MATCHES_PLAYED_COLUMNS,
            before=("home_elo", "away_elo"),
            after=STANDARD_RULE.ratings_after(),
            pts=(points("home"), points("away")),
        )
        .groupBy("league", "season", "team")
        .agg(
            F.count("*").alias("n_matches"),
            F.min_by("before", "played").alias("elo_start"),
            F.max_by("after", "played").alias("elo_end"),
            F.min("after").alias("elo_low"),
            F.max("after").alias("elo_high"),
            F.sum("pts").alias("points"),
        )
    )
