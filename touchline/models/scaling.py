"""Standardise features using the mean and population standard deviation of the training data."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from touchline.errors import DataQualityError
from touchline.models import newton


@dataclass(frozen=True)
class Scaling:
    """Training statistics per feature. A feature that is constant in training is divided by 1."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    n_rows: int

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Scaling | None":
        """Compute scaling statistics from the training data, or return None if it is empty."""
        return cls.combine(
            features, train_df.agg(*moment_aggregates(features)).collect()
        )

    @classmethod
    def combine(
        cls, features: Sequence[str], summaries: Sequence[Row]
    ) -> "Scaling | None":
        """Merge per-group ``moment_aggregates`` into one scaling, or return None if all groups are empty."""
        summaries = [summary for summary in summaries if summary["n_rows"]]
        if not summaries:
            return None
        row_counts, means, variances, mins, maxs = (
            np.array([summary[name] for summary in summaries], dtype=float)
            for name in ("n_rows", "means", "variances", "lows", "highs")
        )
        mean = np.average(means, axis=0, weights=row_counts)
        variance = np.average(
            variances + (means - mean) ** 2, axis=0, weights=row_counts
        )
        stddevs = newton.deviations(variance, mins.min(axis=0), maxs.max(axis=0))
        return cls(
            list(features), mean.tolist(), stddevs.tolist(), int(row_counts.sum())
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its standardised value."""
        require_features(df, self.features)
        statistics = zip(self.features, self.means, self.deviations)
        return df.withColumns(
            {name: (F.col(name) - mean) / stddev for name, mean, stddev in statistics}
        )


def moment_aggregates(features: Sequence[str]) -> list[Column]:
    """Return count, mean, variance, min and max aggregates that ``Scaling.combine`` can merge across groups."""
    agg_fns = {"means": F.avg, "variances": F.var_pop, "lows": F.min, "highs": F.max}
    feature_cols = [F.col(name).cast("double") for name in features]
    stat_arrays = [
        F.array(*map(agg_fn, feature_cols)).alias(name)
        for name, agg_fn in agg_fns.items()
    ]
    return [F.count("*").alias("n_rows"), *stat_arrays]


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    """Raise ``DataQualityError`` if ``df`` is missing any of the model's feature columns."""
    if missing := [name for name in features if name not in set(df.columns)]:
        raise DataQualityError(
            f"The input lacks the model's features: {', '.join(missing)}"
        )
