"""A stored bitmap index of viewers, for querying sets of days without scanning the graph's views."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from graphweft.jobs.view_graph import FIRST_VERSION, ObjectClusteredTable, GraphStore
from graphweft.operators.views.bitmaps import (
    LAYER_SCHEMA,
    ViewerBitmaps,
    build_delta_layers,
)
from graphweft.operators.views.events import OBJECT_KEY
from graphweft.plans.frames import union_all
from graphweft.plans.scratch import temporary_tables
from graphweft.sources.commits import CommitLog


class _LayerTable(ObjectClusteredTable):
    """Stored bitmap layers. Each write's commit token is the first graph version it does not cover."""

    order = (*OBJECT_KEY, "bucket")

    @property
    def file_options(self) -> dict[str, str]:
        # Spark picks broadcast joins by file size, which dictionary encoding could shrink arbitrarily.
        return super().file_options | {"parquet.enable.dictionary": "false"}

    def read_with_version(self) -> tuple[DataFrame, int]:
        contents = self._log().contents
        return self._combine(contents.live), max(
            map(int, contents.tokens), default=FIRST_VERSION
        )


class ViewerIndex:
    """An index over the views in `store` at the time the index is opened; reopen it after a merge.

    A refresh is a single atomic write, and the graph may ingest views concurrently.
    Overwriting or compacting the graph's views invalidates the index, and the next refresh rebuilds it.
    """

    def __init__(self, store: GraphStore):
        contents = CommitLog(store.spark, store.views.path).contents
        self._spark = store.spark
        self._version = max(contents.live, default=FIRST_VERSION - 1) + 1
        self._views = store.views.read().where(f"version < {self._version}")
        snapshot_version = max(contents.snapshot, default=0)
        self._layers = _LayerTable(
            store.spark,
            f"{store.path}/viewer_bitmaps/edition-{snapshot_version}",
            LAYER_SCHEMA,
        )

    def exists(self) -> bool:
        """Return whether the index has been built and is still valid."""
        return _LayerTable.exists(self._spark, self._layers.path)

    def refresh(self) -> DataFrame:
        """Append and return the delta layers for the views added since the last refresh.

        No bitmap is rewritten: the layers hold only the viewers with a new view, however popular the object.
        Finding their earlier views takes one scan of the stored views.
        """
        stored_layers, next_version = self._layers.read_with_version()
        if next_version >= self._version:
            return stored_layers.limit(0)
        with temporary_tables(self._spark):
            return self._layers.append(
                _build_layers_since(self._views, next_version), str(self._version)
            )

    def compact(self) -> DataFrame:
        """Compact the stored layers into a single layer and return it; each layer adds to query cost."""
        _, next_version = self._layers.read_with_version()
        if next_version > self._version:
            raise ValueError(
                "The index has been refreshed since it was opened; open it anew."
            )
        with temporary_tables(self._spark):
            return self._layers.replace(
                ViewerBitmaps.of(self._views.where(f"version < {next_version}")).buckets
            )

    def read(
        self, filter_objects: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> ViewerBitmaps:
        """Return exact bitmaps even if the index is stale; `filter_objects` may filter any table by its object columns."""
        stored_layers, next_version = self._layers.read_with_version()
        pending_layers = (
            [_build_layers_since(filter_objects(self._views), next_version)]
            if next_version < self._version
            else []
        )
        return ViewerBitmaps.from_layers(
            union_all(filter_objects(stored_layers), *pending_layers)
        )


def _build_layers_since(views: DataFrame, version: int) -> DataFrame:
    if version <= FIRST_VERSION:
        return ViewerBitmaps.of(views).buckets
    return build_delta_layers(
        views.where(f"version < {version}"), views.where(f"version >= {version}")
    )
