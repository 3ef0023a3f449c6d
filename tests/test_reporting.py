import pytest
from pyspark.sql import functions as F

from tests.support.spark import count_spark_jobs
from touchline.jobs.reporting import replace_and_report


@pytest.mark.parametrize("n_rows", [0, 1000])
@pytest.mark.parametrize(
    "shape", [lambda df: df.orderBy(-df.id), lambda df: df.distinct().limit(10**6)]
)
def test_metrics_are_collected_during_write_without_extra_spark_jobs(
    spark, store, n_rows, shape
):
    df = shape(spark.range(n_rows))
    metrics = [F.count("*").alias("n_rows"), F.max("id").alias("last")]
    with store.commit() as commit:
        baseline_job_count = count_spark_jobs(
            spark, lambda: commit.replace("numbers", df)
        )
        assert (
            count_spark_jobs(
                spark,
                lambda: replace_and_report(commit, "numbers", df, "size", metrics),
            )
            == baseline_job_count
        )
    assert store.noted("size") == [
        {"n_rows": n_rows, "last": n_rows - 1 if n_rows else None}
    ]
