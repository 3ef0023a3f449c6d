"""Fit one or more logistic models in a few shared passes over a table.

Each task returns a few hundred partial sums per model, regardless of its row count, and Spark aggregates them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.results import class_counts, class_index
from touchline.models import newton
from touchline.models.logistic import LogisticModel, build_model
from touchline.models.scaling import Scaling, moment_aggregates
from touchline.schemas import MATCH_FEATURES
from touchline.session import disable_arrow_byte_limit


@dataclass(frozen=True)
class FitSpec:
    """Specification of a model to fit on a contiguous range of ``parts``, with its own scaling."""

    parts: range
    penalty: float = 1.0


def fit_logistic(train: DataFrame, penalty: float = 1.0) -> LogisticModel | None:
    """Fit one model on all rows, or return None if there are none. Unseen classes get probability 0."""
    return fit_jointly(train, F.lit(0), [FitSpec(range(1), penalty)])[0]


def summarize_parts(df: DataFrame, part_col: Column) -> list[dict]:
    """Collect the class counts and moments of each part, in part order, for deriving any model's scaling."""
    summaries_df = (
        df.withColumn("part", part_col)
        .groupBy("part")
        .agg(class_counts(), *moment_aggregates(MATCH_FEATURES))
    )
    return [summary.asDict() for summary in sorted(summaries_df.collect())]


def fit_jointly(
    df: DataFrame,
    part_col: Column,
    specs: Sequence[FitSpec],
    initial_model: LogisticModel | None = None,
    summaries: Sequence[dict] | None = None,
) -> list[LogisticModel | None]:
    """Fit one model per spec, returning None for specs without rows. ``part_col`` gives each row's part index.

    Warm-starting from an ``initial_model`` close to the optimum saves passes and does not change the optimum.
    Precomputed ``summaries`` save one more pass; a part may have several summaries.
    """
    n_parts = max((spec.parts.stop for spec in specs), default=0)
    train = df.withColumn("part", part_col).filter(F.col("part") < n_parts)
    if summaries is None:
        summaries = summarize_parts(train, F.col("part"))
    scalings, solvers = {}, {}
    for spec in specs:
        if spec_summaries := [
            summary for summary in summaries if summary["part"] in spec.parts
        ]:
            scalings[spec] = Scaling.combine(MATCH_FEATURES, spec_summaries)
            counts = np.sum(
                [summary["class_counts"] for summary in spec_summaries], axis=0
            )
            solvers[spec] = newton.NewtonSolver(
                counts, len(MATCH_FEATURES), spec.penalty
            )
            if (
                initial_model
                and counts.all()
                and np.isfinite(initial_model.coefficients).all()
            ):
                solvers[spec].coefficients = np.array(initial_model.coefficients)

    input_df = train.select("part", class_index().alias("label"), *MATCH_FEATURES)
    while active_specs := [spec for spec, solver in solvers.items() if not solver.done]:
        model_states = [
            (spec.parts, scalings[spec], solvers[spec].coefficients)
            for spec in active_specs
        ]
        for spec, loss_sums in zip(
            active_specs, _aggregate_loss_sums(input_df, model_states)
        ):
            solvers[spec].advance(loss_sums)
    models = {
        spec: build_model(scalings[spec], solver.coefficients.tolist())
        for spec, solver in solvers.items()
    }
    return [models.get(spec) for spec in specs]


def _aggregate_loss_sums(
    input_df: DataFrame, model_states: Sequence[tuple[range, Scaling, np.ndarray]]
) -> np.ndarray:
    """Aggregate ``newton.compute_loss_sums`` in a single pass over the data, returning one row per model."""
    model_params = [
        (parts, np.array(scaling.means), np.array(scaling.deviations), coefficients)
        for parts, scaling, coefficients in model_states
    ]

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        part_indices, labels, *features = (
            column.to_numpy() for column in batch.sort_by("part").columns
        )
        feature_matrix, loss_sums = np.array(features), []
        for parts, means, stddevs, coefficients in model_params:
            row_slice = slice(*np.searchsorted(part_indices, [parts.start, parts.stop]))
            design_matrix = newton.build_design_matrix(
                feature_matrix[:, row_slice], means, stddevs
            )
            loss_sums.append(
                newton.compute_loss_sums(design_matrix, labels[row_slice], coefficients)
            )
        return np.ravel(loss_sums)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.atleast_1d(sum(map(sum_batch, batches), 0.0))
        yield pa.record_batch({"slot": np.arange(totals.size), "value": totals})

    partial_sums_df = input_df.mapInArrow(sum_partition, "slot long, value double")
    with disable_arrow_byte_limit(input_df.sparkSession):
        totals_table = (
            partial_sums_df.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
        )
    return (
        totals_table.sort_by("slot")["value"].to_numpy().reshape(len(model_states), -1)
    )
