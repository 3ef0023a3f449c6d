"""Streaming jobs that depend only on the result feed: current results, standings and feed quality metrics."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.concurrency import run_concurrently
from touchline.functions.arithmetic import total
from touchline.functions.results import is_clean
from touchline.functions.seasons import CURRENT_SEASON, utc_date, week_start
from touchline.jobs.versions import accept_messages
from touchline.operators import cleaning, feed
from touchline.operators.ordered import rank_by_score
from touchline.operators.sides import team_log
from touchline.schemas import TEAM_KEY
from touchline.sources.layout import TableLayout, lookup_by_keys
from touchline.sources.scratch import materialize
from touchline.sources.store import Commit, TableStore
from touchline.streaming.runner import start_batch_updates

LATE_THRESHOLD_DAYS = 7
_MESSAGE_LAYOUT = TableLayout(order=["message_id"])


def start_clean_results(
    store: TableStore, messages_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each match's latest version into ``results``, or deletes the match if it is invalid.

    Each invalid message is written to ``rejected_messages`` once, with its rejection reason.
    """
    return start_batch_updates(messages_df, store, "results", _update_results, every)


def start_standings(
    store: TableStore,
    messages_df: DataFrame,
    season: str = CURRENT_SEASON,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``standings`` by adding each new result version and retracting the previous one."""
    return start_batch_updates(
        messages_df, store, "standings", partial(_update_standings, season), every
    )


def start_feed_audit(
    store: TableStore, messages_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that counts deliveries and distinct, valid and late messages per league and week in ``feed_audit``."""
    return start_batch_updates(messages_df, store, "feed_audit", _update_audit, every)


def _update_results(commit: Commit, messages_df: DataFrame) -> None:
    def upsert_results() -> None:
        changes = accept_messages(commit, messages_df, "results")
        commit.patch("results", changes.match_ids, changes.accepted.filter(is_clean()))

    rejected_df = cleaning.get_rejected_matches(messages_df)
    run_concurrently(
        commit.spark,
        upsert_results,
        lambda: commit.patch(
            "rejected_messages", rejected_df.select("message_id"), rejected_df
        ),
    )


def _update_standings(season: str, commit: Commit, messages_df: DataFrame) -> None:
    pts = F.col("pts")
    metrics = {
        "played": F.lit(1),
        "won": pts == 3,
        "drawn": pts == 1,
        "lost": pts == 0,
        "goals_for": F.col("gf"),
        "goals_against": F.col("ga"),
        "points": pts,
    }

    def compute_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
        return team_log(feed.played_in(versions_df, season), ["league"]).select(
            *TEAM_KEY,
            *(
                (value.cast("long") * sign).alias(name)
                for name, value in metrics.items()
            )
        )

    changes = accept_messages(commit, messages_df, "standings")
    deltas_df = compute_deltas(changes.accepted, 1).unionByName(
        compute_deltas(changes.replaced, -1)
    )
    leagues_df = deltas_df.select("league").distinct()
    totals_df = _apply_deltas(
        commit, "standings", deltas_df, leagues_df, list(TEAM_KEY)
    )
    standings_df = materialize(totals_df.filter(F.col("played") > 0))
    commit.patch(
        "standings",
        leagues_df,
        rank_by_score(standings_df, ["league"], "points", "table_rank"),
    )


def _update_audit(commit: Commit, messages_df: DataFrame) -> None:
    sent_date = utc_date(F.col("sent_at"))
    is_new = F.col("seen").isNull()
    deliveries_df = messages_df.groupBy(
        "message_id",
        "league",
        week_start(sent_date).alias("week_start"),
        is_clean().alias("valid"),
        (F.datediff(sent_date, "match_date") > LATE_THRESHOLD_DAYS).alias("late"),
    ).count()
    seen_df = lookup_by_keys(
        commit.read("seen_messages", like=messages_df.select("message_id")),
        messages_df,
        "message_id",
    )
    deliveries_df = materialize(
        deliveries_df.join(
            seen_df.withColumn("seen", F.lit(True)), "message_id", "left"
        )
    )
    week_key = ["league", "week_start"]
    deltas_df = deliveries_df.groupBy(week_key).agg(
        F.sum("count").alias("n_deliveries"),
        F.count_if(is_new).alias("n_messages"),
        F.count_if(is_new & F.col("valid")).alias("n_valid"),
        F.count_if(is_new & F.col("late")).alias("n_late"),
    )
    weeks_df = deliveries_df.select(week_key).distinct()
    totals_df = _apply_deltas(commit, "feed_audit", deltas_df, weeks_df, week_key)
    run_concurrently(
        commit.spark,
        lambda: commit.patch("feed_audit", weeks_df, totals_df),
        lambda: commit.append(
            "seen_messages",
            deliveries_df.filter(is_new).select("message_id"),
            _MESSAGE_LAYOUT,
        ),
    )


def _apply_deltas(
    commit: Commit,
    name: str,
    deltas_df: DataFrame,
    affected_keys_df: DataFrame,
    key: list[str],
) -> DataFrame:
    """Return the stored counts for ``affected_keys_df`` with ``deltas_df`` added to them."""
    existing_df = commit.read(name, like=deltas_df).join(
        affected_keys_df, affected_keys_df.columns, "left_semi"
    )
    sum_exprs = [
        total(column).alias(column) for column in deltas_df.columns if column not in key
    ]
    return (
        existing_df.select(deltas_df.columns)
        .unionByName(deltas_df)
        .groupBy(key)
        .agg(*sum_exprs)
    )
