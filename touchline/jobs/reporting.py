"""What a job tells its operator. Reports that grow with the data are stored as tables instead."""

import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from touchline.sources.store import Commit

log = logging.getLogger("touchline")


def log_summary(title: str, figures: DataFrame | Mapping[str, Any]) -> Any:
    """Log a summary of a few rows or figures, and return it as JSON values."""
    if isinstance(figures, DataFrame):
        figures = [row.asDict() for row in figures.collect()]
    text = json.dumps(figures, default=str, ensure_ascii=False)
    log.info("%s: %s", title, text)
    return json.loads(text)


def record_summary(
    commit: Commit, title: str, figures: DataFrame | Mapping[str, Any]
) -> None:
    """Log a summary and keep it with the outputs it describes, as the store's note ``title``."""
    commit.note(title, log_summary(title, figures))


def replace_with_metrics(
    commit: Commit, name: str, rows: DataFrame, figures: Sequence[Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Replace a table; return it with aggregate ``figures`` that the write itself gathers, in no job of their own."""
    observation = Observation()
    table = commit.replace(name, rows.observe(observation, *figures))
    return table, observation.get


def replace_and_report(
    commit: Commit, name: str, rows: DataFrame, title: str, figures: Sequence[Column]
) -> DataFrame:
    """Replace a table and return it; the ``figures`` observed on the way are reported as one row."""
    table, observed = replace_with_metrics(commit, name, rows, figures)
    commit.note(title, [log_summary(title, observed)])
    return table
