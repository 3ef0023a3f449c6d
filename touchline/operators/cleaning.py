"""Validate and deduplicate matches.

Rows with the same ``match_id`` are exact duplicates. Strings are never trimmed or case-folded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.errors import DataQualityError
from touchline.functions.arithmetic import total
from touchline.functions.results import REJECT_REASONS, is_clean, reject_reason
from touchline.operators.ordered import number_rows_in_slices, number_rows_in_window
from touchline.operators.skew import (
    transform_by_group_size,
    repartition_if_large,
    repartition_by_keys,
)
from touchline.schemas import MATCH_ORDER, PAIRING_KEY


def clean_matches(matches: DataFrame, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Return valid, deduplicated matches. Pass only the needed ``columns``, including ``match_id``, to shuffle less."""
    return matches.filter(is_clean()).select(*columns).distinct()


def number_clean_matches(matches: DataFrame) -> DataFrame:
    """Return the clean matches with ``match_no``, a zero-based chronological index within each league."""
    numbering_args = (["league"], MATCH_ORDER, "match_no")
    n_rows = matches.count()
    numbered_df = transform_by_group_size(
        matches,
        ["league"],
        ordinary=lambda df: number_rows_in_window(
            clean_matches(repartition_by_keys(df, ["league"], n_rows)), *numbering_args
        ),
        oversized=lambda df: number_rows_in_slices(clean_matches(df), *numbering_args),
        n_rows=n_rows,
    )
    other_cols = [name for name in matches.columns if name != "match_id"]
    return numbered_df.select(
        "match_id", (F.col("match_no") - 1).alias("match_no"), *other_cols
    )


def get_rejected_matches(matches: DataFrame) -> DataFrame:
    """Return the distinct invalid rows with their rejection ``reason``."""
    labelled_df = matches.withColumn("reason", reject_reason())
    return labelled_df.filter(F.col("reason").isNotNull()).distinct()


def audit_row_counts(
    matches: DataFrame, keys: Sequence[str] = ("league",)
) -> DataFrame:
    """Count rows per group in mutually exclusive categories: duplicate, rejected (by reason) or clean."""
    reason = F.col("reason")
    labelled_df = matches.select(*keys, "match_id", reject_reason().alias("reason"))
    match_counts_df = (
        repartition_if_large(labelled_df, ["match_id"])
        .groupBy(*keys, "match_id", "reason")
        .count()
    )
    return match_counts_df.groupBy(*keys).agg(
        total("count").alias("n_raw"),
        total(F.col("count") - 1).alias("n_repeats"),
        *(F.count_if(reason == name).alias(f"n_{name}") for name in REJECT_REASONS),
        F.count_if(reason.isNull()).alias("n_clean"),
    )


def find_conflicting_versions(matches: DataFrame) -> DataFrame:
    """Find pairings with multiple clean match IDs on the same date, and flag whether their results or scores differ."""

    def has_conflicting_values(col_name: str) -> Column:
        is_partly_null = F.count(col_name).between(1, F.count("*") - 1)
        return is_partly_null | ~F.min(col_name).eqNullSafe(F.max(col_name))

    versions_df = clean_matches(
        matches, ["match_id", *PAIRING_KEY, "match_date", "fthg", "ftag", "ftr"]
    )
    return (
        versions_df.withColumn("result", F.ascii("ftr"))
        .groupBy("league", "match_date", "home_team", "away_team")
        .agg(
            F.count("*").alias("n_versions"),
            F.min("match_id").alias("first_match_id"),
            F.max("match_id").alias("last_match_id"),
            has_conflicting_values("result").alias("result_differs"),
            (has_conflicting_values("fthg") | has_conflicting_values("ftag")).alias(
                "score_differs"
            ),
        )
        .filter(F.col("n_versions") > 1)
    )


def require_unique(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise ``DataQualityError`` with an example if ``df`` contains duplicate keys."""
    duplicate_row = (
        repartition_if_large(df, key)
        .groupBy(*key)
        .count()
        .filter(F.col("count") > 1)
        .first()
    )
    if duplicate_row:
        duplicate_key = {name: duplicate_row[name] for name in key}
        raise DataQualityError(
            f"{duplicate_key} appears {duplicate_row['count']} times in {table_name}."
        )
