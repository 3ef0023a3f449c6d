"""Elo ratings, computed by replaying matches in chronological order.

A match depends on the earlier matches of both its teams, so ratings cannot be expressed as a window
function or an aggregate. Work is parallelised across matches that cannot affect each other:

* Leagues are independent, so a league that fits in one task is replayed in a single pass.
* A larger league is split into pools (connected components of teams), which are replayed in parallel.
  A pool that is still too large is processed one period at a time, and split again within each period.

Both paths apply the same operations to every rating in the same order, so results are bit-identical.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from touchline.functions.results import home_score
from touchline.operators import waves
from touchline.operators.cleaning import clean_matches
from touchline.operators.periods import POOL_KEY, split_into_independent_steps
from touchline.operators.sides import HomeAndAway, unpivot_by_team
from touchline.operators.skew import (
    transform_by_group_size,
    repartition_if_large,
    repartition_by_keys,
    shuffle_for_skew_join,
)
from touchline.schemas import MATCH_ORDER, PAIRING_KEY, TEAM_KEY, fields
from touchline.sources.scratch import create_scratch_folder

BASE_RATING = 1500.0
REPLAY_COLUMNS = ("match_id", *PAIRING_KEY, "match_date", "ftr")
# Each side's running match count, including the current match; a cheap sort key for a team's matches.
MATCHES_PLAYED_COLUMNS = ("home_played", "away_played")
# Optional per-league parameters. When present, these columns override the first rule's values.
RULE_COLUMNS = ("k_factor", "home_advantage")
ELO_SCALE = 400.0
_BATCHES_PER_CHUNK = 4

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class EloRule:
    """Elo update parameters. ``suffix`` is appended to this rule's output column names."""

    k_factor: int = 20
    home_advantage: int = 60
    suffix: str = ""

    def expected_home(self) -> Column:
        """Return the home side's expected score in a rated match."""
        rating_diff = F.col(f"away_elo{self.suffix}") - F.col(f"home_elo{self.suffix}")
        return 1 / (1 + F.pow(10.0, (rating_diff - self.home_advantage) / ELO_SCALE))

    def ratings_after(self) -> HomeAndAway:
        """Return the home and away ratings after a rated match."""
        change = F.col(f"elo_change{self.suffix}")
        return (
            F.col(f"home_elo{self.suffix}") + change,
            F.col(f"away_elo{self.suffix}") - change,
        )


STANDARD_RULE = EloRule()


def rated_matches(
    matches: DataFrame,
    keep: Sequence[str] = (),
    rules: Sequence[EloRule] = (STANDARD_RULE,),
    opening: DataFrame | None = None,
) -> DataFrame:
    """Return the clean matches with their pre-match ``home_elo`` and ``away_elo`` and their ``elo_change``.

    ``keep`` lists extra columns to pass through. Multiple ``rules`` share one shuffle and sort.
    Teams start from 1500, or from ``opening``, the output of ``get_closing_ratings`` for an earlier history.
    """
    columns = [*REPLAY_COLUMNS, *keep]
    n_rows = matches.count()

    def rate_small_leagues(rows: DataFrame) -> DataFrame:
        return replay_by_league(
            clean_matches(repartition_by_keys(rows, ["league"], n_rows), columns),
            rules,
            opening,
            n_rows,
        )

    return transform_by_group_size(
        matches,
        ["league"],
        ordinary=rate_small_leagues,
        oversized=lambda rows: replay_by_period(
            clean_matches(repartition_if_large(rows, ["match_id"]), columns),
            rules,
            opening,
        ),
        n_rows=n_rows,
    )


def with_league_rules(
    matches: DataFrame, league_rules: DataFrame | None, otherwise: EloRule
) -> DataFrame:
    """Add each league's ``k_factor`` and ``home_advantage``, defaulting to ``otherwise`` for unlisted leagues."""
    if league_rules is None:
        return matches
    joined = matches.join(
        shuffle_for_skew_join(league_rules.select("league", *RULE_COLUMNS)),
        "league",
        "left",
    )
    return joined.fillna({name: getattr(otherwise, name) for name in RULE_COLUMNS})


def get_rule_columns(matches: DataFrame) -> list[str]:
    """Return the names of the columns added by ``with_league_rules``, if any."""
    return [name for name in RULE_COLUMNS if name in matches.columns]


def get_closing_ratings(
    rated: DataFrame,
    rules: Sequence[EloRule] = (STANDARD_RULE,),
    opening: DataFrame | None = None,
) -> DataFrame:
    """Return each team's ``elo`` after its last rated match, with ``n_matches`` and ``last_date``.

    Teams in ``opening`` with no new matches are carried forward unchanged.
    """
    ratings = {f"elo{rule.suffix}": rule.ratings_after() for rule in rules}
    states = unpivot_by_team(
        rated,
        ["league"],
        **ratings,
        n_matches=MATCHES_PLAYED_COLUMNS,
        last_date=("match_date",) * 2,
    )
    if opening is not None:
        states = states.drop("venue").unionByName(opening)
    return states.groupBy(*TEAM_KEY).agg(
        *(F.max_by(name, "n_matches").alias(name) for name in ratings),
        F.max("n_matches").alias("n_matches"),
        F.max("last_date").alias("last_date"),
    )


def prune_to_latest_matches(rated: DataFrame, span: int) -> DataFrame:
    """Prune rated matches without a Spark sort or shuffle, keeping at least each team's last ``span``.

    A match is dropped only if both its teams have at least ``span`` later matches in the same batch.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            team_ids = waves.encode_teams(batch)[1].ravel()
            order = np.lexsort(
                (
                    np.concatenate(
                        [batch[name].to_numpy() for name in MATCHES_PLAYED_COLUMNS]
                    ),
                    team_ids,
                )
            )
            is_recent = np.empty(len(team_ids), bool)
            is_recent[order] = (
                np.arange(len(team_ids))
                >= np.bincount(team_ids).cumsum()[team_ids[order]] - span
            )
            yield batch.filter(is_recent.reshape(2, -1).any(axis=0))

    return rated.mapInArrow(prune_batches, rated.schema)


def replay_by_league(
    matches: DataFrame,
    rules: Sequence[EloRule] = (STANDARD_RULE,),
    opening: DataFrame | None = None,
    n_rows: int = 0,
    prepare: BatchTransform = iter,
) -> DataFrame:
    """Rate the clean matches of leagues that each fit in one task. ``n_rows`` determines the partition count.

    ``prepare`` receives each partition sorted by league and match order, so other transforms can reuse that sort.
    """
    rows = _union_state_records(matches, _build_state_records(opening, rules))
    return _replay(rows, ["league"], rules, n_rows=n_rows, prepare=prepare).drop(
        "record"
    )


def replay_by_period(
    matches: DataFrame,
    rules: Sequence[EloRule] = (STANDARD_RULE,),
    opening: DataFrame | None = None,
) -> DataFrame:
    """Rate the clean matches of leagues of any size in sequential steps, each shared by all leagues."""
    spark = matches.sparkSession
    opening_records = _build_state_records(opening, rules)
    scratch_dir = create_scratch_folder(spark)
    reader = spark.read.schema(_rated_schema(matches, rules).add("closing", "string"))
    for step, (step_matches, pool_members) in enumerate(
        split_into_independent_steps(matches)
    ):
        closing_records = (
            reader.parquet(scratch_dir)
            .filter(F.col("closing") == "true")
            .select("league", "home_team", "record")
        )
        join_keys = ["league", "home_team"]
        n_rows = step_matches.count()
        pooled = _union_state_records(
            step_matches, [*opening_records, closing_records]
        ).join(repartition_if_large(pool_members, join_keys, n_rows), join_keys)
        rated = _replay(pooled, POOL_KEY, rules, close=True, n_rows=n_rows)
        flagged = rated.withColumn("closing", F.col("record").isNotNull())
        flagged.write.partitionBy("closing").parquet(f"{scratch_dir}/step={step}")
    return (
        reader.parquet(scratch_dir)
        .filter(F.col("closing") == "false")
        .drop("record", "closing", "step")
    )


def _build_state_records(
    opening: DataFrame | None, rules: Sequence[EloRule]
) -> list[DataFrame]:
    """Encode each team's opening state as a ``record`` array: its match count, then one rating per rule."""
    record = F.array("n_matches", *(f"elo{rule.suffix}" for rule in rules)).alias(
        "record"
    )
    return (
        []
        if opening is None
        else [opening.select("league", F.col("team").alias("home_team"), record)]
    )


def _union_state_records(matches: DataFrame, records: Sequence[DataFrame]) -> DataFrame:
    """Append state records as rows with a null date and opponent, so they sort before all matches."""
    rows = matches.withColumn("record", F.lit(None).cast("array<double>"))
    for records_df in records:
        rows = rows.unionByName(records_df, allowMissingColumns=True)
    return rows


def _rated_schema(matches: DataFrame, rules: Sequence[EloRule]) -> StructType:
    rating_columns = [
        f"{name}{rule.suffix}"
        for rule in rules
        for name in ("home_elo", "away_elo", "elo_change")
    ]
    added_fields = fields(LongType(), *MATCHES_PLAYED_COLUMNS) + fields(
        DoubleType(), *rating_columns
    )
    return StructType(
        [
            *matches.schema.toNullable(),
            *added_fields,
            *fields(ArrayType(DoubleType()), "record"),
        ]
    )


def _replay(
    rows: DataFrame,
    group: Sequence[str],
    rules: Sequence[EloRule],
    close: bool = False,
    n_rows: int = 0,
    prepare: BatchTransform = iter,
) -> DataFrame:
    """Rate each sorted partition as a stream, keeping only one small state record per team.

    A team starts from its latest state record in ``rows``. If ``close`` is set, its final state is also emitted.
    """
    matches = rows.drop("record", "pool")
    schema = _rated_schema(matches, rules)
    passthrough_columns = matches.columns
    initial_record = [0.0] + [BASE_RATING] * len(rules)
    default_params = np.array(
        [[[getattr(rule, name) for rule in rules]] for name in RULE_COLUMNS], float
    )
    override_columns = get_rule_columns(matches)

    def rate_batch(
        batch: pa.RecordBatch, records: dict[str, dict[str, list]]
    ) -> pa.RecordBatch:
        if batch["away_team"].null_count:
            state_rows = batch.select(["league", "home_team", "record"]).filter(
                batch["away_team"].is_null()
            )
            for league, team, record in zip(*state_rows.to_pydict().values()):
                records[league][team] = max(records[league].get(team, []), record)
            batch = batch.filter(batch["away_team"].is_valid())
        teams, team_ids = waves.encode_teams(batch)
        state = np.array(
            [records[league].get(team, initial_record) for league, team in teams]
        ).reshape(-1, len(initial_record))
        params = np.repeat(default_params, len(batch), axis=1)
        for values, name in zip(params, override_columns):
            values[:, 0] = batch[name].to_numpy()
        added_columns = waves.compute_ratings(
            state, team_ids, batch["score"].to_numpy(), params, ELO_SCALE
        )
        for (league, team), record in zip(teams, state.tolist()):
            records[league][team] = record
        return pa.record_batch(
            [
                *batch.select(passthrough_columns).columns,
                *added_columns,
                batch["record"],
            ],
            schema.names,
        )

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, rated = defaultdict(dict), None

        def flush_state(leagues: Sequence[str]) -> Iterator[pa.RecordBatch]:
            evicted = [
                (league, *entry)
                for league in leagues
                for entry in records.pop(league).items()
            ]
            if close and evicted:
                closing_rows = [
                    {"league": league, "home_team": team, "record": record}
                    for league, team, record in evicted
                ]
                yield pa.RecordBatch.from_pylist(closing_rows, rated.schema)

        for chunk in batched(filter(len, prepare(batches)), _BATCHES_PER_CHUNK):
            yield (rated := rate_batch(pa.concat_batches(chunk), records))
            current_league = chunk[-1]["league"][-1].as_py()
            yield from flush_state(
                [league for league in records if league != current_league]
            )
        yield from flush_state(list(records))

    sorted_rows = repartition_by_keys(rows, group, n_rows).sortWithinPartitions(
        "league", *MATCH_ORDER
    )
    return sorted_rows.withColumn("score", home_score()).mapInArrow(
        replay_partition, schema
    )
