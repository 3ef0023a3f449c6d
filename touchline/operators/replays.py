"""Replay a pool's matches for many point-in-time views in a single pass.

A view includes the match versions valid on its ``as_of`` date, except for one ``skipped`` match. Each team has one
rating per view, and a match updates only the views that include it, so matches are not duplicated per view.
A pool's views are grouped into batches (``party``) whose ID replaces ``league`` as the grouping key. Batches with
too many matches for one task are replayed in steps.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.results import home_score
from touchline.operators.elo import (
    BASE_RATING,
    RULE_COLUMNS,
    ELO_SCALE,
    EloRule,
    get_rule_columns,
)
from touchline.operators.periods import POOL_KEY, split_into_independent_steps
from touchline.operators.skew import repartition_by_keys, split_by_group_size
from touchline.schemas import MATCH_ORDER, TEAM_KEY
from touchline.sources.scratch import materialize

VIEWS_PER_PARTY = 256
_REPLAY_BATCH_SIZE = 10_000


def replay_ratings_by_view(
    versions: DataFrame, views: DataFrame, teams: DataFrame, rule: EloRule
) -> DataFrame:
    """Return each team's ``elos``: its rating in each of its pool's ``views`` after replaying the match ``versions``.

    Views are numbered from 0 within a pool. ``teams`` lists every team in each pool with its existing ``elos``, if
    any. Each view resumes from the rating at index ``earlier`` of that array.
    """
    view_struct = F.struct(
        "view", "earlier", F.unix_date("as_of").alias("as_of"), "skipped"
    )
    view_batches = materialize(
        views.groupBy(
            *POOL_KEY, F.floor(F.col("view") / VIEWS_PER_PARTY).alias("party")
        )
        .agg(F.sort_array(F.collect_list(view_struct)).alias("views"))
        .withColumn("party_no", F.monotonically_increasing_id())
    )
    batch_key = F.col("party_no").alias("league")
    batch_ids = view_batches.drop("views")
    initial_elos = F.transform(
        "views",
        lambda view: F.coalesce(F.get("elos", view["earlier"]), F.lit(BASE_RATING)),
    )
    states = teams.join(view_batches, POOL_KEY).select(
        batch_key, F.col("team").alias("home_team"), initial_elos.alias("elos")
    )
    validity_cols = [
        F.unix_date(name).alias(name) for name in ("first_day", "last_day")
    ]
    rule_cols = get_rule_columns(versions) or [
        F.lit(getattr(rule, name)).alias(name) for name in RULE_COLUMNS
    ]
    columns = [
        batch_key,
        *MATCH_ORDER,
        "home_team",
        "away_team",
        home_score().alias("score"),
        *validity_cols,
        *rule_cols,
    ]
    matches = materialize(versions.join(batch_ids, POOL_KEY).select(columns))
    final_states = _replay(
        matches, states, view_batches.select(batch_key, "views")
    ).toDF("party_no", "team", "elos")
    ordered_elos = F.flatten(
        F.sort_array(F.collect_list(F.struct("party", "elos")))["elos"]
    )
    return (
        final_states.join(batch_ids, "party_no")
        .groupBy(*TEAM_KEY)
        .agg(ordered_elos.alias("elos"))
    )


def _replay(matches: DataFrame, states: DataFrame, views: DataFrame) -> DataFrame:
    n_rows = matches.count()
    join_keys = ["league", "home_team"]
    small_df, large_df = split_by_group_size(matches, ["league"], n_rows)
    if large_df is None:
        return _replay_batch(small_df, states, views, ["league"], n_rows)
    oversized_keys = materialize(large_df.select("league").distinct())
    small_states = _replay_batch(
        small_df,
        states.join(oversized_keys, "league", "left_anti"),
        views,
        ["league"],
        n_rows,
    )
    states = materialize(states.join(oversized_keys, "league", "left_semi"))
    for step_matches, team_pools in split_into_independent_steps(large_df):
        pool_views = team_pools.select(POOL_KEY).distinct().join(views, "league")
        updated_states = _replay_batch(
            step_matches.join(team_pools, join_keys),
            states.join(team_pools, join_keys),
            pool_views,
            POOL_KEY,
            step_matches.count(),
        )
        states = materialize(
            updated_states.union(states.join(team_pools, join_keys, "left_anti"))
        )
    return small_states.union(states)


def _replay_batch(
    matches: DataFrame,
    states: DataFrame,
    views: DataFrame,
    group: list[str],
    n_rows: int,
) -> DataFrame:
    """Update ``states`` for groups that fit in one task. Each group's views are passed as a row with a null team."""

    def replay_group(state_table: pa.Table, match_table: pa.Table) -> pa.Table:
        teams = state_table.filter(state_table["home_team"].is_valid())
        group_views = state_table["views"].drop_null()[0].values
        as_of = group_views.field("as_of").to_numpy()
        skipped_ids = group_views.field("skipped")
        has_skipped = skipped_ids.is_valid().to_numpy(zero_copy_only=False)
        skipped_ids = skipped_ids.fill_null(0).to_numpy()
        team_names = teams["home_team"]
        elos = pc.list_flatten(teams["elos"]).to_numpy().reshape(-1, len(as_of)).copy()
        for venue in ("home", "away"):
            match_table = match_table.append_column(
                venue,
                pc.index_in(match_table[f"{venue}_team"], team_names.combine_chunks()),
            )
        for batch in match_table.sort_by(
            [(name, "ascending") for name in MATCH_ORDER]
        ).to_batches(_REPLAY_BATCH_SIZE):
            filter_cols = (
                batch["match_id"],
                batch["first_day"],
                batch["last_day"].fill_null(2**31 - 1),
            )
            match_ids, first_day, last_day = (
                column.to_numpy(zero_copy_only=False)[:, None] for column in filter_cols
            )
            view_masks = (
                (first_day <= as_of)
                & (as_of <= last_day)
                & ~(has_skipped & (match_ids == skipped_ids))
            )
            inputs = (
                column.to_numpy().tolist()
                for column in batch.select(["home", "away", "score", *RULE_COLUMNS])
            )
            for view_mask, home_idx, away_idx, score, k_factor, advantage in zip(
                view_masks, *inputs
            ):
                home_elos = elos[home_idx]
                away_elos = elos[away_idx]
                odds_against = np.float_power(
                    10.0, (away_elos - home_elos - advantage) / ELO_SCALE
                )
                change = k_factor * (score - 1 / (1 + odds_against)) * view_mask
                home_elos += change
                away_elos -= change
        final_elos = pa.ListArray.from_arrays(
            np.arange(len(elos) + 1) * len(as_of), elos.ravel()
        )
        return pa.table(
            {"league": teams["league"], "home_team": team_names, "elos": final_elos}
        )

    states_with_views = states.unionByName(views, allowMissingColumns=True)
    # Both sides may share lineage, so re-alias the columns to avoid ambiguous key references in the cogroup.
    grouped_states, grouped_matches = (
        repartition_by_keys(df.toDF(*df.columns), group, n_rows).groupBy(group)
        for df in (states_with_views, matches)
    )
    return grouped_states.cogroup(grouped_matches).applyInArrow(
        replay_group, "league long, home_team string, elos array<double>"
    )
