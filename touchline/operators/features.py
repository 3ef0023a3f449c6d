"""The training table: what was known about both teams before each match."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators import elo, form
from touchline.operators.cleaning import clean_matches
from touchline.operators.sides import team_log
from touchline.operators.skew import (
    Transform,
    transform_by_group_size,
    repartition_if_large,
    repartition_by_keys,
)
from touchline.schemas import FORM_FEATURES, MATCH_FEATURES, MATCH_IDENTITY
from touchline.sources.scratch import materialize

FEATURE_INPUTS = (*MATCH_IDENTITY, "ftr", *form.FORM_INPUTS)


def prematch_state(
    matches: DataFrame,
    rule: elo.EloRule = elo.STANDARD_RULE,
    span: int = form.FORM_SPAN,
    opening: DataFrame | None = None,
    recent: DataFrame | None = None,
    league_rules: DataFrame | None = None,
) -> DataFrame:
    """Every clean match with both teams' ratings and form before it, complete or not.

    To continue an earlier history, pass the ``opening`` ratings and the ``recent`` team log rows
    that it left. A league that fits one task is cleaned, given form and rated after a single shuffle.
    The leagues listed in ``league_rules`` are rated by their own ``k_factor`` and ``home_advantage``.
    """
    ruled = partial(elo.with_league_rules, league_rules=league_rules, otherwise=rule)
    n_rows = matches.count()

    def within_league(rows: DataFrame) -> DataFrame:
        if opening is None and recent is None:
            played = form.with_match_stats(
                clean_matches(
                    repartition_by_keys(rows, ["league"], n_rows), FEATURE_INPUTS
                )
            )
            return elo.replay_by_league(
                ruled(played),
                [rule],
                None,
                n_rows,
                form.make_rolling_form_transform(span),
            )
        return elo.replay_by_league(
            ruled(_compute_form_by_league(rows, span, recent, n_rows)),
            [rule],
            opening,
            n_rows,
        )

    return transform_by_group_size(
        matches,
        ["league"],
        ordinary=within_league,
        oversized=lambda rows: elo.replay_by_period(
            ruled(_compute_form_by_team(rows, span, recent)), [rule], opening
        ),
        n_rows=n_rows,
    )


def compute_prematch_form(matches: DataFrame, span: int = form.FORM_SPAN) -> DataFrame:
    """As ``prematch_state`` without ratings, for questions that can be answered without a replay."""
    return _summarize_form(matches, span, lambda rows: rows)


def is_complete() -> Column:
    """Whether a match has all its features. Ratings are never null, so only form decides."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FORM_FEATURES))


def elo_diff() -> Column:
    """By how much the home side is rated higher."""
    return F.col("home_elo") - F.col("away_elo")


def select_training_rows(state: DataFrame) -> DataFrame:
    """The identifiers, 13 features and label of the complete rows of ``prematch_state``."""
    return (
        state.filter(is_complete())
        .withColumn("elo_diff", elo_diff())
        .select(*MATCH_IDENTITY, *MATCH_FEATURES, "ftr")
    )


def build_match_features(
    matches: DataFrame,
    rule: elo.EloRule = elo.STANDARD_RULE,
    span: int = form.FORM_SPAN,
) -> DataFrame:
    """The training table of a raw match history. Incomplete matches still feed later ones."""
    return select_training_rows(prematch_state(matches, rule, span))


def summarize_training_coverage(matches: DataFrame) -> DataFrame:
    """Per league and season, how many clean matches reach the training table and why others don't."""
    is_first = F.col("home_form_pts").isNull() | F.col("away_form_pts").isNull()
    n_clean = F.when(
        F.count("*") == F.count_distinct("match_id"), F.count("*")
    ).otherwise(F.raise_error("Attaching form gave more than one row for a match."))

    def count(rows: DataFrame) -> DataFrame:
        return rows.groupBy("league", "season").agg(
            n_clean.alias("n_clean"),
            F.count_if(is_first).alias("n_first_match"),
            F.count_if(~is_first & ~is_complete()).alias("n_missing_form"),
            F.count_if(is_complete()).alias("n_complete"),
        )

    return _summarize_form(matches, form.FORM_SPAN, count)


def _summarize_form(matches: DataFrame, span: int, per_league: Transform) -> DataFrame:
    """Summarising before small and large leagues are united spares another shuffle of all matches."""
    n_rows = matches.count()
    return transform_by_group_size(
        matches,
        ["league"],
        ordinary=lambda rows: per_league(
            _compute_form_by_league(rows, span, None, n_rows)
        ),
        oversized=lambda rows: per_league(_compute_form_by_team(rows, span, None)),
        n_rows=n_rows,
    )


def _compute_form_by_league(
    matches: DataFrame, span: int, recent: DataFrame | None, n_rows: int
) -> DataFrame:
    by_league = partial(repartition_by_keys, keys=["league"], n_rows=n_rows)
    played = clean_matches(by_league(matches), FEATURE_INPUTS)
    return _attach_form(
        played,
        lambda log: form.with_rolling_form(
            log if recent is None else by_league(log), span
        ),
        recent,
    )


def _compute_form_by_team(
    matches: DataFrame, span: int, recent: DataFrame | None
) -> DataFrame:
    n_rows = matches.count()
    played = materialize(
        clean_matches(
            repartition_if_large(matches, ["match_id"], n_rows), FEATURE_INPUTS
        )
    )
    return _attach_form(
        played,
        lambda log: repartition_if_large(
            form.with_rolling_form_skew_safe(log, span), ["match_id"], n_rows
        ),
        recent,
    )


def _attach_form(
    played: DataFrame, roll: Callable[[DataFrame], DataFrame], recent: DataFrame | None
) -> DataFrame:
    log = team_log(played, played.columns)
    if recent is None:
        return form.pivot_home_away(roll(log), played.columns)
    # Earlier log rows have no result column, which is how they are told apart afterwards.
    rolled = roll(log.unionByName(recent, allowMissingColumns=True))
    return form.pivot_home_away(rolled.filter(F.col("ftr").isNotNull()), played.columns)
