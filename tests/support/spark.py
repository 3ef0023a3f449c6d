"""Test helpers for creating a SparkSession, inspecting query plans and injecting job failures."""

import time
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from touchline.session import build_session


def create_local_session(warehouse_dir):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(warehouse_dir),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def override_conf(spark, overrides):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def disable_partition_coalescing(spark):
    """Prevent AQE from coalescing the shuffle partitions of a small input into one."""
    return override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def physical_plan(df) -> str:
    with override_conf(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df, table: str, metric: str = "numOutputRows") -> int:
    """Run the query and sum a metric (output rows by default) over the Parquet scans of a stored table."""
    with override_conf(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    table_scans = [
        scan
        for scan in scans
        if f"/{table}-" in scan.relation().location().rootPaths().toString()
    ]
    return sum(scan.metrics().apply(metric).value() for scan in table_scans)


def count_spark_jobs(spark, action) -> int:
    """Call ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def list_shuffle_files(spark) -> set[str]:
    """Return the names of the shuffle files on local disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path.name
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


@contextmanager
def assert_no_leaked_shuffles(spark):
    """Fail if the block leaves shuffle files behind. Spark deletes them asynchronously, so poll until a timeout."""
    existing_files = list_shuffle_files(spark)
    yield
    deadline = time.monotonic() + 10
    while (
        leaked_files := list_shuffle_files(spark) - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not leaked_files


@contextmanager
def crash_before_commit():
    """Make the job in the block fail after writing all its data, just before its commit is published."""
    with patch(
        "touchline.sources.files.publish_text", side_effect=OSError("simulated stop")
    ):
        with pytest.raises(Exception, match="simulated stop"):
            yield
