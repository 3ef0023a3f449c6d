import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, records
from tests.support.rows import make_input_df, make_two_seasons
from tests.support.spark import override_conf
from touchline.jobs.training import train_league_models
from touchline.operators.features import build_match_features
from touchline.operators.skew import salted_join
from touchline.sources.scratch import materialize

N_ROWS = 3000
SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_splits_hot_key_across_partitions(
    spark, how
):
    key_expr = "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 101 > 0 THEN id END AS key"
    left_df = spark.range(N_ROWS).selectExpr(key_expr, "id", "'own' AS salt")
    right_df = spark.range(-1, N_ROWS // 2).selectExpr(
        "nullif(id, 0) AS key", "explode(array('a', 'b')) AS note"
    )
    with override_conf(spark, SHUFFLE_JOIN_CONF):
        salted_df = salted_join(left_df, right_df, ["key"], ["id"], how, limit=10)
        plain_df = left_df.join(right_df, "key", how)
        actual = records(salted_df.withColumn("task", F.spark_partition_id()))
    assert salted_df.columns == plain_df.columns
    assert_same_rows(actual, plain_df)
    partition_ids = [row["task"] for row in actual if row["key"] == -1]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_salting_does_not_change_league_models(spark, store, limit_groups_to):
    matches = (
        make_two_seasons(0)
        + make_two_seasons(1, league="South")
        + make_two_seasons(2, league="Young")[:40]
    )
    features_df = materialize(
        build_match_features(make_input_df(spark, "match_results", matches))
    )
    expected = records(train_league_models(store, features_df))
    assert sorted(row["trained"] for row in expected) == [False, True, True]
    limit_groups_to(60)
    assert features_df.filter("league = 'North'").count() > 60
    assert_same_rows(train_league_models(store, features_df), expected, 1e-6)
