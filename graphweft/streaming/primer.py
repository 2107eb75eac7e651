"""Backfill a stream's deduplication state with views that other writers added to its store."""

from pyspark.sql import DataFrame

from graphweft.filesystem import TextFileStore
from graphweft.jobs.view_graph import FIRST_VERSION, GraphStore
from graphweft.operators.views.events import VIEW_KEY
from graphweft.plans.frames import union_all
from graphweft.sources.tables import file_stream_reader

_SCHEMA = "object_label STRING, object_id BIGINT, user_id BIGINT, view_date DATE"
_KNOWN_VERSION = "_known_version"


class StateBackfillSource:
    """A secondary streaming source that backfills state with views from batch loads or other streams.

    The state contains all views stored before version `_known`. Later views are staged in `path` once,
    followed by an end marker. Until that marker has been processed, `unknown_since` identifies the
    stored views that each micro-batch must still be deduplicated against.
    """

    def __init__(self, store: GraphStore, path: str):
        self._store = store
        self._path = path
        self._folder = TextFileStore(store.spark, path)
        if not self._folder.has(_KNOWN_VERSION):
            self._folder.create(_KNOWN_VERSION, str(FIRST_VERSION))
        self._known = self._offered = int(
            self._folder.read(_KNOWN_VERSION) or FIRST_VERSION
        )
        self._awaited: int | None = None

    @property
    def unknown_since(self) -> int | None:
        """The first version whose views may be missing from the state, or None if it is up to date."""
        return self._known if self._awaited else None

    def stream(self) -> DataFrame:
        """Stream the staged views and end markers (rows with a null label and a version as `object_id`)."""
        return file_stream_reader(self._store.spark).schema(_SCHEMA).parquet(self._path)

    def catch_up(self) -> None:
        """Stage the views that other writers added since the last call; skip the scan if there are none."""
        version = self._store.version
        if version > self._offered:
            end_marker_df = self._store.spark.sql(f"SELECT {version}L AS object_id")
            views_df = self._store.views_since(self._offered).select(*VIEW_KEY)
            union_all(views_df, end_marker_df, pad=True).write.parquet(
                self._path, mode="append"
            )
            self._offered = self._awaited = version

    def acknowledge(self, batch_df: DataFrame) -> None:
        """Record that a micro-batch has been applied to the state and its own views have been stored."""
        if (
            self._awaited
            and not batch_df.where(
                f"object_label IS NULL AND object_id = {self._awaited}"
            ).isEmpty()
        ):
            self._awaited = None
        self._offered = self._store.version
        if not self._awaited:
            self._known = self._offered
            self._folder.create(_KNOWN_VERSION, str(self._known), overwrite=True)
