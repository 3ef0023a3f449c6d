"""Time-based train/test splits. Season codes are compared as strings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SeasonSplit:
    """A train/test split that holds out one season and trains on all others."""

    rows: DataFrame
    test_season: str | None

    @classmethod
    def latest(cls, df: DataFrame) -> "SeasonSplit":
        """Hold out the latest season. ``df`` is scanned more than once, so pass a materialized table."""
        return cls(df, df.agg(F.max("season")).first()[0])

    @property
    def train(self) -> DataFrame:
        """Rows from all seasons except the held-out one."""
        return self.rows.filter(F.col("season") != F.lit(self.test_season))

    @property
    def test(self) -> DataFrame:
        """Rows from the held-out season."""
        return self.rows.filter(F.col("season") == F.lit(self.test_season))

    def labelled(self) -> DataFrame:
        """Return all rows with a ``split_name`` column set to ``train`` or ``test``."""
        is_test = F.col("season") == F.lit(self.test_season)
        return self.rows.withColumn(
            "split_name", F.when(is_test, "test").otherwise("train")
        )

    def sizes(self) -> DataFrame:
        """Return the row count and season range of each split."""
        return (
            self.labelled()
            .groupBy("split_name")
            .agg(
                F.count("*").alias("n_rows"),
                F.min("season").alias("first_season"),
                F.max("season").alias("last_season"),
            )
        )
