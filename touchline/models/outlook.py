"""Project final league standings from fixture probabilities.

Expected points are a simple sum. Ranks depend on all fixtures jointly, so they are estimated by Monte Carlo
simulation. Each result is derived from a hash of the pairing and the trial number, so both teams get the
same result in any partition, and the output is deterministic regardless of row order or task retries.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.results import PROBABILITY_COLUMNS
from touchline.models.trials import TOP_PLACES, TrialPoints
from touchline.operators.features import is_complete
from touchline.operators.ordered import top_n_per_group
from touchline.operators.sides import unpivot_by_team
from touchline.operators.skew import group_limit, salted_join
from touchline.schemas import PAIRING_KEY, TEAM_KEY
from touchline.sources.scratch import materialize

# Keeps the standard error of an estimated probability at or below 0.005.
DEFAULT_TRIALS = 10_000
# A simulated result takes only a few bytes, so this many count as one row towards the group size limit.
_RESULTS_PER_ROW = 10
_RESULTS_PER_TASK = 200_000_000
_MOST_TASKS = 200_000
_CELL_KEY = ("league_no", "cell")
_FINISH_POSITIONS = ("first", "top_five")
_RESULTS = ("win", "draw", "loss")


def exclusion_reason() -> Column:
    """Return the reason a scored fixture is excluded from the projected standings, or null if it is valid."""
    return (
        F.when(
            ~F.coalesce(F.col("home_team") != F.col("away_team"), F.lit(False)),
            "bad_teams",
        )
        .when(~is_complete(), "missing_features")
        .when(F.col("p_home").isNull(), "no_model")
    )


def season_outlook(
    fixtures_df: DataFrame,
    trials: int = DEFAULT_TRIALS,
    seed: int = 42,
    standings: DataFrame | None = None,
) -> DataFrame:
    """Return each team's ``n_fixtures``, ``expected_points``, and simulated ``p_first`` and ``p_top_five``.

    ``fixtures_df`` holds distinct pairings with probabilities; their results are treated as independent. Teams
    start at 0, or at their ``points`` in ``standings``. Teams in ``standings`` are ranked even if they have no
    fixtures. Tied teams share the better rank.
    """

    def count_finishes(bucket: pa.Table, thresholds: pa.Table) -> pa.Table:
        simulation = TrialPoints(bucket, trials)
        is_first, is_top_five = simulation.finishes(thresholds)
        return pa.table(
            {
                "team_no": simulation.teams,
                "n_first": is_first.sum(axis=1),
                "n_top_five": is_top_five.sum(axis=1),
            }
        )

    teams_df, sides_df = _build_teams_and_sides(fixtures_df, seed, standings)
    pruned_df = sides_df.drop(*TEAM_KEY, "opponent", "venue")
    finishes_df = _run_trials(
        pruned_df, trials, count_finishes, "team_no long, n_first long, n_top_five long"
    )
    probabilities = [
        (F.zeroifnull(f"n_{position}") / trials).alias(f"p_{position}")
        for position in _FINISH_POSITIONS
    ]
    return teams_df.join(finishes_df, "team_no", "left").select(
        *TEAM_KEY, "n_fixtures", "expected_points", *probabilities
    )


def fixture_stakes(
    fixtures_df: DataFrame,
    trials: int = DEFAULT_TRIALS,
    seed: int = 42,
    standings: DataFrame | None = None,
) -> DataFrame:
    """For each fixture, estimate both teams' finishing probabilities conditional on a win, a draw and a loss.

    ``first_if_win`` to ``top_five_if_loss`` are computed over the ``season_outlook`` trials that had that result,
    so they are noisier for unlikely results, and null if no trial had it. ``first_swing`` and
    ``top_five_swing`` are the differences between winning and losing.
    """
    _, sides_df = _build_teams_and_sides(fixtures_df, seed, standings)
    output_cols = [*TEAM_KEY, "opponent", "venue", "p_win", "p_draw"]
    subsets = ("played", *_FINISH_POSITIONS)

    def count_results(bucket: pa.Table, thresholds: pa.Table) -> pa.Table:
        counts = pa.array(
            TrialPoints(bucket, trials).results_by_finish(thresholds),
            pa.list_(pa.int64()),
        )
        return (
            bucket.select(output_cols)
            .append_column("counts", counts)
            .filter(bucket["lot"].is_valid())
        )

    def get_trial_count(subset: str, result: str) -> Column:
        return F.col("counts")[
            subsets.index(subset) * len(_RESULTS) + _RESULTS.index(result)
        ]

    conditional_probs = {
        f"{position}_if_{result}": F.try_divide(
            get_trial_count(position, result), get_trial_count("played", result)
        )
        for position in _FINISH_POSITIONS
        for result in _RESULTS
    }
    swings = [
        (F.col(f"{position}_if_win") - F.col(f"{position}_if_loss")).alias(
            f"{position}_swing"
        )
        for position in _FINISH_POSITIONS
    ]
    schema = f"{sides_df.select(output_cols).schema.toNullable().toDDL()}, counts array<long>"
    counts_df = _run_trials(sides_df, trials, count_results, schema)
    return counts_df.withColumns(conditional_probs).select(
        *output_cols, *conditional_probs, *swings
    )


def _build_teams_and_sides(
    fixtures_df: DataFrame, seed: int, standings: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the teams with surrogate keys and expected points, and the sides (one row per team per fixture)."""
    p_home, p_draw, p_away = map(F.col, PROBABILITY_COLUMNS)
    hashed_df = fixtures_df.withColumn("lot", F.xxhash64(*PAIRING_KEY, F.lit(seed)))
    # Each trial samples a value from -0.5 to 0.5. Low values favour the home team, so the away team negates it.
    side_cols = {
        "opponent": ("away_team", "home_team"),
        "p_win": (p_home, p_away),
        "sign": (F.lit(1), F.lit(-1)),
    }
    sides_df = unpivot_by_team(
        hashed_df, ["league", "lot", "p_draw"], **side_cols
    ).withColumn("earned", F.lit(0))
    if standings is not None:
        # Carry existing points into each trial as a synthetic row with zero win and draw probability.
        earned_df = standings.select(*TEAM_KEY, F.col("points").alias("earned"))
        synthetic_df = earned_df.withColumns(
            {"p_win": F.lit(0.0), "p_draw": F.lit(0.0), "sign": F.lit(0)}
        )
        sides_df = sides_df.unionByName(synthetic_df, allowMissingColumns=True)
    expected_points = F.sum((3 * F.col("p_win") + p_draw).cast("decimal(20,18)")).cast(
        "double"
    ) + F.sum("earned")
    totals_df = sides_df.groupBy(*TEAM_KEY).agg(
        F.count("lot").alias("n_fixtures"), expected_points.alias("expected_points")
    )
    teams_df = materialize(
        totals_df.withColumn("team_no", F.monotonically_increasing_id())
    )
    n_sides = F.sum(F.col("n_fixtures") + int(standings is not None))
    leagues_df = teams_df.groupBy("league").agg(
        F.min("team_no").alias("league_no"), n_sides.alias("n_sides")
    )
    return teams_df, materialize(
        sides_df.join(
            salted_join(teams_df, leagues_df, ["league"], ["team"]), list(TEAM_KEY)
        )
    )


def _run_trials(
    sides_df: DataFrame,
    trials: int,
    count_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash each league's teams into buckets (``cell``) and apply ``count_fn`` to each with its league's thresholds."""
    spark = sides_df.sparkSession
    n_partitions = min(
        max(
            sides_df.count() * trials // _RESULTS_PER_TASK,
            spark.sparkContext.defaultParallelism,
        ),
        _MOST_TASKS,
    )
    n_buckets = F.ceil(
        F.col("n_sides") * trials / (_RESULTS_PER_ROW * group_limit(spark))
    )
    bucketed_df = sides_df.withColumns(
        {"cell": F.pmod(F.xxhash64("team_no"), n_buckets), "seed": F.xxhash64("lot")}
    )
    multi_bucket_df = bucketed_df.filter(n_buckets > 1)
    thresholds = materialize(
        multi_bucket_df.select(*_CELL_KEY)
        .distinct()
        .join(
            _compute_points_thresholds(multi_bucket_df, trials, n_partitions),
            "league_no",
        )
    )
    buckets, thresholds = (
        df.repartition(n_partitions, *_CELL_KEY).groupBy(*_CELL_KEY)
        for df in (bucketed_df, thresholds)
    )
    return buckets.cogroup(thresholds).applyInArrow(count_fn, schema)


def _compute_points_thresholds(
    bucketed_df: DataFrame, trials: int, n_partitions: int
) -> DataFrame:
    """For each multi-bucket league, compute the points needed per trial to finish ``first`` and in the ``top_five``."""

    def get_top_points(bucket: pa.Table) -> pa.Table:
        points = TrialPoints(bucket, trials).top_points().ravel()
        trial_numbers = np.arange(len(points), dtype=np.int32) % trials
        return pa.table(
            {
                "league_no": pa.repeat(bucket["league_no"][0], len(points)),
                "trial": trial_numbers,
                "points": points,
            }
        )

    buckets = bucketed_df.repartition(n_partitions, *_CELL_KEY).groupBy(*_CELL_KEY)
    top_points_df = buckets.applyInArrow(
        get_top_points, "league_no long, trial int, points int"
    )
    return (
        top_n_per_group(
            top_points_df, ["trial", "league_no"], [F.desc("points")], TOP_PLACES
        )
        .groupBy("trial", "league_no")
        .agg(F.max("points").alias("first"), F.min("points").alias("top_five"))
        .groupBy("league_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("trial", *_FINISH_POSITIONS))).alias(
                "bars"
            )
        )
        .select(
            "league_no",
            *(
                F.col("bars")[position].alias(position)
                for position in _FINISH_POSITIONS
            ),
        )
    )
