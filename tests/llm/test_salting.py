import pytest
from pyspark.sql import functions as F

from tests.llm.support import sorted_rows
from tests.support.spark import override_conf
from touchline.llm.corpus import settle
from touchline.llm.salting import join_salted

N_ROWS = 9000
SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: a third of the rows share a hot key, a third have null keys, and the rest are unique."""
    return spark.range(N_ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key", "id", "'own' AS salt"
    )


@pytest.fixture(scope="module")
def summary(rows):
    return settle(rows.filter(F.col("key") < N_ROWS / 2).groupBy("key").count())


def max_partition_size(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_without_partition_skew(
    spark, rows, summary, how
):
    with override_conf(spark, SHUFFLE_JOIN_CONF):
        plain_df = rows.join(summary, "key", how)
        salted_df = join_salted(
            rows, summary, "key", size="count", spread_by=["id"], how=how
        )
        assert salted_df.columns == plain_df.columns
        assert sorted_rows(salted_df) == sorted_rows(plain_df)
        assert max_partition_size(plain_df) >= N_ROWS / 3
        assert max_partition_size(salted_df) < N_ROWS / 15


@pytest.mark.parametrize("size", [None, 0, 10**12])
def test_incorrect_key_counts_do_not_drop_rows(rows, summary, size):
    bad_counts_df = summary.withColumn("count", F.lit(size).cast("long"))
    salted_df = join_salted(rows, bad_counts_df, "key", size="count", spread_by=["id"])
    assert sorted_rows(salted_df) == sorted_rows(rows.join(bad_counts_df, "key"))


def test_left_join_with_empty_summary_keeps_all_rows(rows, summary):
    assert (
        join_salted(
            rows, summary.limit(0), "key", size="count", spread_by=["id"], how="left"
        ).count()
        == N_ROWS
    )
