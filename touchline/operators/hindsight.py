"""The features that a match could really have had, from only what had been reported before its day.

Every version of a match counts from the day after it was both played and sent, until the day on which the
next one is sent. Form and league averages follow from those intervals. Ratings have to be replayed for each
state of knowledge, and the replays share their beginnings:

1. What lies before a league's earliest amended match is replayed once.
2. From there to the season's start, a pool of linked teams is replayed once for each day that amended it.
3. Within the season, each of its smaller pools is replayed once for each day on which it plays.

All replays of a pool share one pass over its matches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.functions.results import is_clean
from touchline.operators import elo, feed, form
from touchline.operators.cleaning import clean_matches
from touchline.operators.components import find_team_pools
from touchline.operators.fixtures import build_fixture_features
from touchline.operators.ordered import number_rows_in_window, top_n_per_group
from touchline.operators.periods import POOL_KEY
from touchline.operators.replays import replay_ratings_by_view
from touchline.operators.sides import unpivot_by_team, team_log
from touchline.operators.skew import transform_by_group_size, repartition_by_keys
from touchline.schemas import (
    FORM_STATS,
    MATCH_FEATURES,
    MATCH_ORDER,
    PAIRING_KEY,
    TEAM_KEY,
)
from touchline.sources.scratch import materialize

_VALIDITY_COLUMNS = ("first_day", "last_day")
# A match looks back from its ``day``, ``without`` any earlier version of itself that would count then.
_AS_OF_COLUMNS = ("viewpoint", "day", "without")
_OUTPUT_COLUMNS = ("match_id", "league", "match_date", "home_team", "away_team")


def build_point_in_time_features(
    played: DataFrame,
    history: DataFrame,
    messages: DataFrame,
    rule: elo.EloRule = elo.STANDARD_RULE,
    span: int = form.FORM_SPAN,
    league_rules: DataFrame | None = None,
) -> DataFrame:
    """The 13 features and ``low_confidence`` of each ``played`` match, as a fixture at 00:00 UTC on its day.

    What is known then is the ``history`` merged with the ``messages`` sent before, without the match itself
    and those of its day or later. A provisional score thus counts until its correction is sent.
    """
    played = materialize(
        played.select(*_OUTPUT_COLUMNS, "ftr", F.col("match_date").alias("day"))
    )
    starts = played.groupBy("league").agg(F.min("day").alias("start"))
    starts = materialize(elo.with_league_rules(starts, league_rules, rule))
    versions = materialize(
        build_version_intervals(history, messages).join(starts, "league")
    )
    replaced = versions.filter(F.col("last_day").isNotNull())
    premature = replaced.join(
        played.select("match_id", "league", "day"), ["match_id", "league"]
    ).filter(_is_valid_on("day"))
    own = [
        F.col("match_id").alias("without"),
        (F.col("match_date") < F.col("start")).alias("without_is_old"),
    ]
    looking = materialize(
        played.join(premature.select("match_id", *own), "match_id", "left").withColumn(
            "viewpoint", F.to_json(F.struct("league", "day", "without"))
        )
    )
    sides = materialize(
        unpivot_by_team(looking, ["league", *_AS_OF_COLUMNS, "without_is_old"])
        .drop("venue")
        .distinct()
    )
    ratings, recent, averages = run_concurrently(
        played.sparkSession,
        lambda: materialize(_ratings_as_of(sides, versions, rule)),
        lambda: materialize(_recent_form_as_of(sides, versions, span)),
        lambda: materialize(
            _league_averages_as_of(
                looking.select("league", *_AS_OF_COLUMNS).distinct(), versions
            )
        ),
    )
    fixtures = looking.select("match_id", "viewpoint", "home_team", "away_team").toDF(
        "fixture_id", *PAIRING_KEY
    )
    features = build_fixture_features(
        fixtures, ratings.join(recent, list(TEAM_KEY)), averages
    )
    known = features.select(
        F.col("fixture_id").alias("match_id"), *MATCH_FEATURES, "low_confidence"
    )
    return played.drop("day").join(known, "match_id")


def build_version_intervals(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Each clean version of a match, with the ``first_day`` and ``last_day`` on which it counts, if it has one."""
    sent_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("sent_at") / 86_400).cast("int")
    )
    newest_first = [F.desc(name) for name in feed.VERSION_ORDER]
    daily = top_n_per_group(
        messages.withColumn("sent_day", sent_day),
        ["match_id", "sent_day"],
        newest_first,
        1,
    )
    sent = daily.withColumn(
        "last_day",
        F.lead("sent_day").over(Window.partitionBy("match_id").orderBy("sent_day")),
    )
    first_news = messages.groupBy("match_id").agg(F.min(sent_day).alias("last_day"))
    # Few stored matches have news, so picking these by id first usually spares the history a second shuffle.
    amended = materialize(first_news.join(history, "match_id", "left_semi"))
    n_rows = history.count()
    stored = transform_by_group_size(
        history,
        ["league"],
        ordinary=lambda rows: clean_matches(
            repartition_by_keys(rows, ["league"], n_rows), form.LOG_INPUTS
        ),
        oversized=lambda rows: clean_matches(rows, form.LOG_INPUTS),
        n_rows=n_rows,
    ).join(amended, "match_id", "left")
    first_day = F.date_add(F.greatest("match_date", "sent_day"), 1).alias("first_day")
    versions = stored.unionByName(sent.filter(is_clean()), allowMissingColumns=True)
    return versions.select(*form.LOG_INPUTS, first_day, "last_day")


def _is_valid_on(day: str, without: str | None = None) -> Column:
    in_force = F.col(day).between(F.col("first_day"), F.coalesce("last_day", day))
    return (
        in_force
        if without is None
        else in_force & ~F.col("match_id").eqNullSafe(F.col(without))
    )


def _is_always_valid() -> Column:
    return (F.col("first_day") <= F.col("start")) & F.col("last_day").isNull()


def _recent_form_as_of(sides: DataFrame, versions: DataFrame, span: int) -> DataFrame:
    log = team_log(versions, ["league", "start", *MATCH_ORDER, *_VALIDITY_COLUMNS])
    candidates = form.recent_matches(log.filter(_is_always_valid()), span).unionByName(
        log.filter(~_is_always_valid())
    )
    known = sides.join(candidates, list(TEAM_KEY)).filter(
        _is_valid_on("day", "without")
    )
    return form.aggregate_form(
        form.recent_matches(known.withColumn("league", F.col("viewpoint")), span)
    )


def _league_averages_as_of(viewpoints: DataFrame, versions: DataFrame) -> DataFrame:
    """Statistics are summed per interval first. A match's own earlier version is then taken off again."""
    log = team_log(versions, ["league", "match_id", "start", *_VALIDITY_COLUMNS])
    kinds = {"sum": F.sum, "n": F.count}
    sums = [
        total(stat).alias(f"{kind}_{stat}")
        for stat in FORM_STATS
        for kind, total in kinds.items()
    ]
    intervals = log.groupBy(
        "league", F.greatest("first_day", "start").alias("first_day"), "last_day"
    ).agg(*sums)
    daily = (
        viewpoints.select("league", "day")
        .distinct()
        .join(intervals, "league")
        .filter(_is_valid_on("day"))
    )
    names = intervals.drop("league", *_VALIDITY_COLUMNS).columns
    whole = daily.groupBy("league", "day").agg(
        F.struct(*(F.sum(name).alias(name) for name in names)).alias("whole")
    )
    own = viewpoints.join(
        log.withColumnRenamed("match_id", "without"), ["league", "without"]
    ).filter(_is_valid_on("day"))

    def without_own(name: str) -> Column:
        return F.col("whole")[name] - F.zeroifnull(name)

    means = [
        F.try_divide(without_own(f"sum_{stat}"), without_own(f"n_{stat}"))
        for stat in FORM_STATS
    ]
    return (
        viewpoints.join(whole, ["league", "day"])
        .join(own.groupBy("viewpoint").agg(*sums), "viewpoint", "left")
        .select("viewpoint", *means)
        .toDF("league", *(f"form_{stat}" for stat in FORM_STATS))
    )


def _ratings_as_of(
    sides: DataFrame, versions: DataFrame, rule: elo.EloRule
) -> DataFrame:
    cuts = (
        versions.filter(~_is_always_valid())
        .groupBy("league")
        .agg(F.min("match_date").alias("cut"))
    )
    versions = versions.join(materialize(cuts), "league")
    is_settled = F.col("match_date") < F.col("cut")
    is_old = F.col("match_date") < F.col("start")
    settled, versions = versions.filter(is_settled), materialize(
        versions.filter(~is_settled)
    )
    ratings, old_pools, season_pools = run_concurrently(
        sides.sparkSession,
        lambda: _compute_closing_ratings(settled, rule),
        lambda: _compute_pools(versions),
        lambda: _compute_pools(versions.filter(~is_old)),
    )

    amended = _join_pools(versions.filter(is_old), old_pools)
    changes = F.explode(F.array("first_day", F.date_add("last_day", 1))).alias("change")
    news = (
        amended.select("league", "pool", "start", changes)
        .filter(F.col("change") > F.col("start"))
        .distinct()
    )
    sides = sides.join(old_pools, list(TEAM_KEY))
    n_changes = F.count_if(F.col("change") <= F.col("day")).alias("n_changes")
    days = (
        sides.select("league", "pool", "day")
        .distinct()
        .join(news, ["league", "pool"], "left")
    )
    alike = Window.partitionBy("league", "pool", "n_changes")
    epochs = (
        days.groupBy("league", "pool", "day")
        .agg(n_changes)
        .withColumn("as_of", F.min("day").over(alike))
    )
    at_start = {
        "earlier": F.lit(0),
        "skipped": F.when(F.col("without_is_old"), F.col("without")),
    }
    sides = sides.join(epochs, ["league", "pool", "day"]).withColumns(at_start)
    sides, ratings = _replay(sides, amended, old_pools, ratings, rule)

    on_the_day = {
        "earlier": F.col("view"),
        "as_of": F.col("day"),
        "skipped": F.col("without"),
    }
    sides = (
        sides.drop("pool")
        .join(season_pools, list(TEAM_KEY))
        .withColumns(on_the_day)
        .drop("view")
    )
    sides, ratings = _replay(
        sides,
        _join_pools(versions.filter(~is_old), season_pools),
        season_pools,
        ratings,
        rule,
    )
    found = sides.join(ratings, list(TEAM_KEY))
    return found.select(
        F.col("viewpoint").alias("league"), "team", F.get("elos", "view").alias("elo")
    )


def _compute_pools(versions: DataFrame) -> DataFrame:
    return materialize(find_team_pools(versions, ["league"]).select(*TEAM_KEY, "pool"))


def _join_pools(versions: DataFrame, pools: DataFrame) -> DataFrame:
    return versions.join(
        pools.withColumnRenamed("team", "home_team"), ["league", "home_team"]
    )


def _replay(
    sides: DataFrame,
    versions: DataFrame,
    pools: DataFrame,
    ratings: DataFrame,
    rule: elo.EloRule,
) -> tuple[DataFrame, DataFrame]:
    """Continue each side's ``earlier`` replay with its pool's versions ``as_of`` a day, but for one ``skipped``.

    Gives the sides with the number of their replay, as ``view``, and each team's ``elos`` after every replay.
    """
    identity = ["earlier", "as_of", "skipped"]
    sides = materialize(sides.withColumn("replay", F.to_json(F.struct(*identity))))
    numbered = number_rows_in_window(
        sides.select(*POOL_KEY, "replay", *identity).distinct(),
        POOL_KEY,
        ["replay"],
        "view",
    )
    views = materialize(numbered.withColumn("view", (F.col("view") - 1).cast("int")))
    closing = replay_ratings_by_view(
        versions, views, pools.join(ratings, list(TEAM_KEY), "left"), rule
    )
    return sides.join(views.drop(*identity), [*POOL_KEY, "replay"]), materialize(
        closing
    )


def _compute_closing_ratings(matches: DataFrame, rule: elo.EloRule) -> DataFrame:
    rated = elo.rated_matches(matches, elo.get_rule_columns(matches), [rule])
    return materialize(
        elo.get_closing_ratings(rated, [rule]).select(
            *TEAM_KEY, F.array("elo").alias("elos")
        )
    )
