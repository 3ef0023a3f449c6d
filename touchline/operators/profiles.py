"""Data profiling: coverage of the ingested data and distributions of its values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.arithmetic import total
from touchline.operators.players import POSITION_FLAGS
from touchline.schemas import MATCH_FEATURES
from touchline.sources.scratch import materialize

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Quantiles have a rank error of at most 0.1%; distinct counts have a standard error of about 0.8%.
_QUANTILE_ACCURACY = 1000
_SKETCH_BITS = 14
_MERGES_PER_SEASON = 64


def summarize_ingest(matches: DataFrame, stints: DataFrame) -> DataFrame:
    """Return stored row counts and date ranges per league and season, along with league totals."""
    records = matches.select(
        "league", "season", "match_date", F.lit(True).alias("is_match")
    )
    records = records.unionByName(
        stints.select("league", "season", F.lit(False).alias("is_match")),
        allowMissingColumns=True,
    )
    season_stats = records.groupBy("league", "season").agg(
        F.count_if("is_match").alias("n_match_rows"),
        F.count_if(~F.col("is_match")).alias("n_player_rows"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )
    league_totals = {
        "league_match_rows": F.sum("n_match_rows"),
        "league_seasons": F.count_if(F.col("n_match_rows") > 0),
        "league_first_date": F.min("first_date"),
        "league_last_date": F.max("last_date"),
    }
    league_window = Window.partitionBy("league")
    return season_stats.withColumns(
        {name: agg.over(league_window) for name, agg in league_totals.items()}
    )


def summarize_season_coverage(matches: DataFrame, stints: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct team and player counts, per season and overall.

    Each table is scanned once into a few HyperLogLog sketches per season, which are merged for both levels.
    """

    def build_sketch(name: str, *scope_cols: str) -> Column:
        key_hash = F.when(F.col(name).isNotNull(), F.xxhash64(*scope_cols, name))
        return F.hll_sketch_agg(key_hash, _SKETCH_BITS)

    bucket = (F.spark_partition_id() % _MERGES_PER_SEASON).alias("share")
    team_sketches = matches.groupBy("season", bucket).agg(
        F.count("*").alias("n_match_rows"),
        F.hll_union(
            build_sketch("home_team", "league"), build_sketch("away_team", "league")
        ).alias("teams"),
    )
    player_sketches = stints.groupBy("season", bucket).agg(
        F.count("*").alias("n_player_rows"), build_sketch("player").alias("players")
    )
    sketches = materialize(
        team_sketches.unionByName(player_sketches, allowMissingColumns=True)
    )
    metrics = [
        total(name).alias(name) for name in ("n_match_rows", "n_player_rows")
    ] + [
        F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(f"approx_{name}")
        for name in ("teams", "players")
    ]
    by_season = sketches.groupBy(F.lit("season").alias("scope_name"), "season").agg(
        *metrics
    )
    return by_season.union(sketches.agg(F.lit("total"), F.lit("all"), *metrics))


def compute_feature_quantiles(features: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and approximate quantiles of each match feature per season."""

    def profile_feature(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("feature_name"),
            F.count("*").alias("n_values"),
            F.min(name).alias("min_value"),
            *_quantile_columns(name),
            F.max(name).alias("max_value"),
        )

    season_profiles = features.groupBy("season").agg(
        F.array(*map(profile_feature, MATCH_FEATURES)).alias("profiles")
    )
    return season_profiles.select("season", F.inline("profiles"))


def compute_player_rate_quantiles(player_features: DataFrame) -> DataFrame:
    """Compute approximate quantiles of goals plus assists per 90, by season and position."""
    positions = [
        F.when(F.col(flag) == 1, code) for flag, code in POSITION_FLAGS.items()
    ]
    pos_group = F.coalesce(*positions, F.lit("other")).alias("pos_group")
    return player_features.groupBy("season", pos_group).agg(
        F.count("*").alias("n_players"),
        *_quantile_columns("ga_p90"),
        F.max("ga_p90").alias("max_value"),
    )


def _quantile_columns(name: str) -> list[Column]:
    quantiles = F.percentile_approx(name, list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return [quantiles[index].alias(label) for index, label in enumerate(QUANTILES)]
