"""Warnings about input files that Spark's readers silently skip."""

import re
import time
import warnings

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryIdleEvent,
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from graphweft.filesystem import list_hidden_paths

REPORT_INTERVAL_SECONDS = 600
# Marker, metadata, checksum and temporary files that writers create alongside their data.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(spark_|common_)?metadata|_(started|committed)_.*|\..*\.crc"
)


class SkippedFileWarning(UserWarning):
    """An input file or directory is skipped because its name starts with `_` or `.`."""


def report_skipped(spark: SparkSession, path: str) -> None:
    """Warn about each entry under `path` that Spark treats as hidden, except marker and metadata files."""
    for hidden_path in list_hidden_paths(spark, path):
        if not _METADATA_FILE_PATTERN.fullmatch(hidden_path.rpartition("/")[2]):
            warnings.warn(
                f"{hidden_path} is not read; rename it to have it read.",
                SkippedFileWarning,
                stacklevel=2,
            )


def report_skipped_periodically(
    spark: SparkSession,
    query: StreamingQuery,
    path: str,
    seconds: float = REPORT_INTERVAL_SECONDS,
) -> None:
    """Call `report_skipped` roughly every `seconds` seconds while `query` is active, even when it is idle.

    The directory is listed on Spark's listener thread, so it does not block micro-batches.
    """
    # A listener only receives events for its own session's queries, and a stateful stream runs in a clone of `spark`.
    query_session = SparkSession(spark.sparkContext, query._jsq.sparkSession())
    listener = _SkippedFileListener(query_session, query, path, seconds)
    query_session.streams.addListener(listener)
    if not query.isActive:
        query_session.streams.removeListener(listener)


class _SkippedFileListener(StreamingQueryListener):
    def __init__(
        self, spark: SparkSession, query: StreamingQuery, path: str, seconds: float
    ):
        self._spark = spark
        self._run_id = query.runId
        self._path = path
        self._seconds = seconds
        self._due = time.monotonic() + seconds

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Do nothing; the directory was just checked when the stream was opened."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self._report_if_due()

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        self._report_if_due()

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.runId) == self._run_id:
            self._spark.streams.removeListener(self)

    def _report_if_due(self) -> None:
        if time.monotonic() >= self._due:
            report_skipped(self._spark, self._path)
            self._due = time.monotonic() + self._seconds
