"""Salted join of rows to a per-key summary, for skewed join keys.

Spark splits a skewed join partition only in some plans, and only after its rows have been shuffled to one place.
This module uses the summary's row counts to identify hot keys. Their rows are spread across several salts and
the summary row is replicated for each salt, so the result matches an unsalted join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.skew import SALTS_PER_PARTITION

MIN_SALT_ROWS_SETTING = "spark.touchline.llm.minSaltRows"
DEFAULT_MIN_SALT_ROWS = 256


def get_min_salt_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never salted."""
    return max(
        int(spark.conf.get(MIN_SALT_ROWS_SETTING, str(DEFAULT_MIN_SALT_ROWS))), 1
    )


def join_salted(
    rows: DataFrame,
    summary_df: DataFrame,
    key: str,
    *,
    size: str,
    spread_by: Sequence[str],
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Inner- or left-join ``rows`` to a materialized ``summary_df`` that has one row per ``key``.

    ``size`` names the summary column holding each key's row count. Keys with more than half of an average shuffle
    partition's rows are salted by the hash of the ``spread_by`` columns, as are rows with a null key. Only the
    hot keys are broadcast, and there are at most two of them per partition. ``strategy`` is a join hint
    for the main join.
    """
    n_salts = F.greatest(
        F.ceil(F.col(size) / _rows_per_salt(summary_df, size)), F.lit(1)
    )
    # Make the name longer than every existing column name to avoid collisions.
    salt_col = "salt".ljust(
        max(map(len, [*rows.columns, *summary_df.columns])) + 1, "_"
    )
    hot_keys_df = summary_df.filter(n_salts > 1).select(key, n_salts.alias(salt_col))
    row_hash = F.xxhash64(*spread_by)
    salted_df = rows.join(F.broadcast(hot_keys_df), key, "left").withColumn(
        salt_col,
        F.when(F.col(key).isNull(), row_hash).otherwise(
            F.zeroifnull(F.pmod(row_hash, F.col(salt_col)))
        ),
    )
    replicated_df = summary_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(
        replicated_df.hint(strategy) if strategy else replicated_df,
        [key, salt_col],
        how,
    ).drop(salt_col)


def _rows_per_salt(summary_df: DataFrame, size: str) -> float:
    spark = summary_df.sparkSession
    n_salts = SALTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_rows = summary_df.agg(F.sum(size)).first()[0] or 0
    return max(n_rows / n_salts, get_min_salt_rows(spark))
