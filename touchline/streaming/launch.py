"""Registry of streaming jobs and their input tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from touchline.sources.store import TableStore
from touchline.sources.tables import read_table, stream_table
from touchline.streaming import downloads, fixtures, results, teams


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that takes its static inputs (``starts_from``) and then its streaming inputs (``follows``)."""

    start: Callable[..., StreamingQuery]
    follows: Sequence[str]
    starts_from: Sequence[str] = ()


STREAM_JOBS = {
    "matches": StreamJob(downloads.start_loading, ["season_files"]),
    "results": StreamJob(results.start_clean_results, ["result_feed"]),
    "standings": StreamJob(results.start_standings, ["result_feed"]),
    "feed_audit": StreamJob(results.start_feed_audit, ["result_feed"]),
    "ratings": StreamJob(
        teams.start_ratings, ["result_feed"], starts_from=["match_results"]
    ),
    "form": StreamJob(teams.start_form, ["result_feed"], starts_from=["match_results"]),
    "fixture_results": StreamJob(
        fixtures.start_fixture_results, ["upcoming_fixtures", "result_feed"]
    ),
    "announced_predictions": StreamJob(
        fixtures.start_predictions, ["upcoming_fixtures"]
    ),
}


def launch_job(
    name: str, store: TableStore, data_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start or resume the job that updates the output ``name`` from the tables in ``data_dir``."""
    job = STREAM_JOBS[name]
    static_dfs = [read_table(store.spark, data_dir, table) for table in job.starts_from]
    stream_dfs = [stream_table(store.spark, data_dir, table) for table in job.follows]
    return job.start(store, *static_dfs, *stream_dfs, every=every)
