"""Form: a team's mean goals, shots on target and points over its recent matches.

The span is a number of matches, across venues and seasons. A null statistic is skipped but still
uses its place, and a mean without values is null.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.results import is_clean
from touchline.operators.cleaning import clean_matches
from touchline.operators.ordered import (
    rolling_agg_in_slices,
    rolling_agg_in_window,
    top_n_per_group,
)
from touchline.operators.sides import form_stat_columns, unpivot_by_venue, team_log
from touchline.operators.skew import transform_by_group_size, repartition_if_large
from touchline.schemas import (
    FORM_COLUMNS,
    FORM_STATS,
    MATCH_ORDER,
    PAIRING_KEY,
    TEAM_KEY,
    VENUES,
)
from touchline.sources.scratch import materialize

FORM_SPAN = 5
FORM_INPUTS = ("fthg", "ftag", "hst", "ast")
LOG_INPUTS = ("match_id", *PAIRING_KEY, "match_date", "ftr", *FORM_INPUTS)


def form_means() -> list[Column]:
    """Aggregates: the five form values over rows of a team log."""
    return [F.avg(stat).alias(f"form_{stat}") for stat in FORM_STATS]


def compute_rolling_form(matches: DataFrame, span: int = FORM_SPAN) -> DataFrame:
    """Each team's form going into each of its clean matches, never counting that match."""
    rolled = transform_by_group_size(
        matches,
        ["league"],
        ordinary=lambda rows: with_rolling_form(
            team_log(rows.filter(is_clean())).repartition(*TEAM_KEY).distinct(), span
        ),
        oversized=lambda rows: with_rolling_form_skew_safe(
            team_log(materialize(clean_matches(rows, LOG_INPUTS))), span
        ),
    )
    return rolled.select("match_id", "venue", *TEAM_KEY, "match_date", *FORM_COLUMNS)


def with_rolling_form(log: DataFrame, span: int = FORM_SPAN) -> DataFrame:
    """Add pre-match form to a team log in which every team is known to fit one task."""
    return _apply_rolling_form(rolling_agg_in_window, log, span)


def with_rolling_form_skew_safe(log: DataFrame, span: int = FORM_SPAN) -> DataFrame:
    """Add pre-match form to a team log, even if one name (say, a placeholder) fills much of it."""
    n_rows = log.count()
    return transform_by_group_size(
        log,
        TEAM_KEY,
        ordinary=lambda rows: with_rolling_form(
            repartition_if_large(rows, TEAM_KEY, n_rows), span
        ),
        oversized=lambda rows: _apply_rolling_form(rolling_agg_in_slices, rows, span),
        n_rows=n_rows,
    )


def _apply_rolling_form(
    look_back: Callable[..., DataFrame], log: DataFrame, span: int
) -> DataFrame:
    means = {f"form_{stat}": F.avg(stat) for stat in FORM_STATS}
    return look_back(log, TEAM_KEY, MATCH_ORDER, span, means)


def pivot_home_away(rolled: DataFrame, match_columns: list[str]) -> DataFrame:
    """Fold a match's two log rows into one, with ``home_`` and ``away_`` form columns."""
    return rolled.groupBy(match_columns).agg(
        *(
            F.max(F.when(F.col("venue") == venue, F.col(name))).alias(f"{venue}_{name}")
            for venue in VENUES
            for name in FORM_COLUMNS
        )
    )


def with_match_stats(played: DataFrame) -> DataFrame:
    """Add the ``home_`` and ``away_`` form columns, holding the match's own statistics, for ``roll_in_order``."""
    own = {
        f"{venue}_form_{stat}": form_stat_columns()[stat][side]
        for side, venue in enumerate(VENUES)
        for stat in FORM_STATS
    }
    return played.withColumns(
        {
            name: (F.col(v) if isinstance(v, str) else v).cast("double")
            for name, v in own.items()
        }
    )


def make_rolling_form_transform(
    span: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns ``with_own_stats`` into pre-match form, for a task that reads whole leagues in order of play anyway.

    This gives the values of ``roll`` without doubling, sorting and regrouping the matches. Only each team's last
    ``span`` matches pass from one batch to the next.
    """

    def roll_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent = []
        for batch in filter(len, batches):
            names = [
                [f"{venue}_{name}" for name in ("team", *FORM_COLUMNS)]
                for venue in VENUES
            ]
            sides = [
                pa.record_batch(
                    batch.select(["league", *own]).columns, [*TEAM_KEY, *FORM_STATS]
                )
                for own in names
            ]
            log, n = pa.concat_batches([*recent, *sides]), len(batch)
            leagues, teams = (
                log[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
                for key in TEAM_KEY
            )
            owners = leagues.astype(np.int64) * len(log) + teams
            places = np.arange(len(log))
            order = np.lexsort(
                (np.where(places < len(log) - n, places, places - n), owners)
            )
            owners, own_places = owners[order], np.argsort(order)[-2 * n :].reshape(
                2, n
            )
            since = np.maximum(np.searchsorted(owners, owners), places - span)[
                own_places
            ]
            is_recent = places >= np.searchsorted(owners, owners, "right") - span
            recent = [log.take(order[is_recent & (leagues[order] == leagues[-1])])]
            columns = dict(zip(batch.schema.names, batch.columns))
            for stat in FORM_STATS:
                values = log[stat].to_numpy(zero_copy_only=False)[order]
                terms = np.nan_to_num(values).astype(np.int64), ~np.isnan(values)
                running = (np.append(0, own.cumsum()) for own in terms)
                sums, counts = (
                    so_far[own_places] - so_far[since] for so_far in running
                )
                for venue, total, count in zip(VENUES, sums, counts):
                    columns[f"{venue}_form_{stat}"] = pa.array(
                        total / np.maximum(count, 1), mask=count == 0
                    )
            yield pa.record_batch(columns)

    return roll_batches


def recent_matches(log: DataFrame, span: int = FORM_SPAN) -> DataFrame:
    """The rows of each team's last ``span`` matches."""
    latest_first = [F.desc(name) for name in MATCH_ORDER]
    return top_n_per_group(log, TEAM_KEY, latest_first, span, "recency").drop("recency")


def aggregate_form(recent: DataFrame, *more: Column) -> DataFrame:
    """Each team's form over its ``recent_matches``, beside any ``more`` aggregates."""
    return recent.groupBy(*TEAM_KEY).agg(
        F.count("*").cast("int").alias("n_recent"),
        F.max("match_date").alias("last_date"),
        *form_means(),
        *more,
    )


def compute_current_form(matches: DataFrame, span: int = FORM_SPAN) -> DataFrame:
    """Each team's form after its latest clean match, however long ago that was."""
    return aggregate_form(
        recent_matches(team_log(clean_matches(matches, LOG_INPUTS)), span)
    )


def compute_league_average_form(matches: DataFrame) -> DataFrame:
    """Each league's means over all sides of all its clean matches."""
    return aggregate_league_form(
        clean_matches(matches, ["match_id", "league", "ftr", *FORM_INPUTS])
    )


def aggregate_league_form(played: DataFrame) -> DataFrame:
    """The ``league_average_form`` of matches that are already clean."""
    return (
        unpivot_by_venue(played, ["league"], **form_stat_columns())
        .groupBy("league")
        .agg(F.count_if(F.col("venue") == "home").alias("n_matches"), *form_means())
    )
