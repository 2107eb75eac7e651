"""Storage and incremental batch merges for the view graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from graphweft.functions.calendar import week_start
from graphweft.operators.views import events
from graphweft.operators.views.events import OBJECT_KEY, VIEW_KEY, distinct_user_objects
from graphweft.operators.views.graph import ViewGraph, build_vertices
from graphweft.plans.frames import find_missing_rows, run_concurrently, union_all
from graphweft.plans.scratch import materialize, materialize_measured
from graphweft.sources.commits import CommitLog
from graphweft.sources.stored import DistinctTable, KeyedTable, StoredTable
from graphweft.sources.tables import SCHEMAS

FIRST_VERSION = 1
STATUS_SCHEMA = "object_label STRING, object_id BIGINT, hidden BOOLEAN, command_id BIGINT, issued_at TIMESTAMP"
_VERTEX_SCHEMA = "label STRING, uid STRING, entity_id BIGINT"
_LINK_SCHEMA = "object_label STRING, object_id BIGINT, user_id BIGINT"
_VIEW_SCHEMA = f"{_LINK_SCHEMA}, view_date DATE, version BIGINT, week_start DATE"


class ObjectClusteredTable(StoredTable):
    """A table clustered so that a filter on the first `order` column reads few Parquet pages.

    Files are range-partitioned by `order`, which also splits hot keys. Page statistics then skip data within
    each write, and Bloom filters skip the writes that don't contain the id at all.
    """

    order = ("object_id", "object_label", "user_id")

    @property
    def file_options(self) -> dict[str, str]:
        return {
            f"parquet.bloom.filter.enabled#{self.order[0]}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
            "parquet.block.size": str(16 << 20),
            "parquet.page.row.count.limit": "2048",
        }

    def _write(self, df: DataFrame, log: CommitLog) -> None:
        super()._write(self._laid_out(df), log)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*self.partition_by, *self.order)


class _UserClusteredTable(ObjectClusteredTable, DistinctTable):
    """User-object links clustered by user. A single shuffle both sorts and deduplicates each write."""

    order = ("user_id", "object_label", "object_id")

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return (
            df.repartitionByRange(*self.order)
            .distinct()
            .sortWithinPartitions(*self.order)
        )


class GraphStore:
    """The tables of one view graph, stored under a common path.

    Each merge is a union or a maximum, so merges are idempotent and order-independent. Dates use the time
    zone `zone`, which must not change for the life of the store. `views` is sorted by week and object;
    `audience` holds the same user-object links without dates, sorted by user.
    """

    def __init__(self, spark: SparkSession, path: str, zone: str = "UTC"):
        self.spark = spark
        self.path = path
        self.zone = zone
        self.vertices = DistinctTable(spark, f"{path}/vertices", _VERTEX_SCHEMA)
        self.views = ObjectClusteredTable(
            spark, f"{path}/view_edges", _VIEW_SCHEMA, ["week_start"]
        )
        self.audience = _UserClusteredTable(spark, f"{path}/audience", _LINK_SCHEMA)
        self.status = KeyedTable(
            spark, f"{path}/object_status", STATUS_SCHEMA, OBJECT_KEY
        )
        self.rejected_views = open_quarantine_table(
            spark, f"{path}/rejected_views", "view_events", DistinctTable
        )
        self.rejected_commands = open_quarantine_table(
            spark, f"{path}/rejected_commands", "object_commands"
        )

    @property
    def version(self) -> int:
        """The version assigned to the next write of views; it increases with every such write."""
        return CommitLog(self.spark, self.views.path).next

    def read(self) -> ViewGraph:
        """Return the current snapshot of the graph."""
        return ViewGraph(
            self.vertices.read(),
            self.views.read().drop("version", "week_start"),
            self.status.read(),
        )

    def read_audience(self) -> DataFrame:
        """Return the distinct user-object links, derived from the views if there is no audience table."""
        return (
            self.audience.read()
            if self._has_audience()
            else distinct_user_objects(self.views.read())
        )

    def views_since(self, version: int) -> DataFrame:
        """Return the views written at or after `version`."""
        return (
            self.views.read()
            if version <= FIRST_VERSION
            else self.views.read().where(f"version >= {version}")
        )

    def write(self, graph: ViewGraph) -> ViewGraph:
        """Overwrite the stored graph and return the new one."""
        run_concurrently(
            self.spark,
            lambda: self.vertices.replace(graph.vertices),
            lambda: self.views.replace(self._stamped(graph.views)),
            lambda: self.audience.replace(graph.views),
            lambda: self.status.replace(graph.status),
        )
        return self.read()

    def merge(self, view_events: DataFrame, commands: DataFrame | None = None) -> None:
        """Merge a batch of raw events and commands, quarantining invalid rows with a reason."""
        views, week_filter = _materialize_with_week_filter(
            events.valid_views(view_events, self.zone).select(*VIEW_KEY).distinct()
        )
        hide_commands = (
            None
            if commands is None
            else events.valid_commands(commands).where("hidden")
        )
        rejected = events.invalid_views(view_events).distinct()

        def find_new_views() -> DataFrame:
            if not StoredTable.exists(self.spark, self.views.path):
                return views
            return materialize(self.views.missing(views, VIEW_KEY, among=week_filter))

        # Write vertices and links first, so that an interrupted merge never leaves an edge without them.
        new_views, *_ = run_concurrently(
            self.spark,
            lambda: self._add_links(find_new_views()),
            lambda: self.add_vertices(build_vertices(views, hide_commands)),
            lambda: self.rejected_views.insert_missing(rejected, ["event_id"]),
        )
        merge_tasks = [lambda: self.views.append(self._stamped(new_views))]
        if commands is not None:
            merge_tasks.append(lambda: self._merge_commands(commands))
        run_concurrently(self.spark, *merge_tasks)

    def ingest(
        self,
        views: DataFrame,
        rejected: DataFrame,
        token: str,
        dedup_from_version: int | None,
    ) -> None:
        """Append a micro-batch of distinct new views and rejected events without reading any table.

        If `dedup_from_version` is set, the views are first deduplicated against those stored from that version
        on. Vertices, links and rejected events are never looked up; their tables deduplicate on read.
        """
        new_views = views.select(*VIEW_KEY)
        if dedup_from_version is not None:
            new_views, week_filter = _materialize_with_week_filter(new_views)
            new_views = materialize(
                find_missing_rows(
                    self.views_since(dedup_from_version).where(week_filter),
                    new_views,
                    VIEW_KEY,
                )
            )
        run_concurrently(
            self.spark,
            lambda: self._add_links(new_views, token),
            lambda: self.vertices.append(build_vertices(new_views, None), token),
            lambda: self.rejected_views.append(
                rejected.select(*self.rejected_views.columns).distinct(), token
            ),
        )
        self.views.append(self._stamped(new_views), token)

    def add_vertices(self, vertices: DataFrame) -> None:
        """Insert the vertices that are not stored yet; the input must be distinct."""
        if StoredTable.exists(self.spark, self.vertices.path):
            self.vertices.insert_missing(materialize(vertices), ["uid", "label"])
        else:
            self.vertices.append(vertices)

    def _has_audience(self) -> bool:
        return StoredTable.exists(self.spark, self.audience.path)

    def _add_links(self, views: DataFrame, token: str | None = None) -> DataFrame:
        """Append `views` to the audience table and return them; backfill from stored views if it is missing."""
        links = (
            views
            if self._has_audience()
            else union_all(views, self.views.read(), pad=True)
        )
        self.audience.append(links, token)
        return views

    def _stamped(self, views: DataFrame) -> DataFrame:
        return views.withColumns(
            {"version": expr(f"{self.version}L"), "week_start": week_start("view_date")}
        )

    def _merge_commands(self, commands: DataFrame) -> None:
        updates = events.valid_commands(commands)
        current_status = self.status.read(only=updates.select(*OBJECT_KEY).distinct())
        self.status.upsert(events.latest_status(union_all(current_status, updates)))
        self.rejected_commands.insert_missing(
            events.invalid_commands(commands).distinct(), ["command_id"]
        )


def open_quarantine_table(
    spark: SparkSession,
    path: str,
    source_table: str,
    table_cls: type[StoredTable] = StoredTable,
) -> StoredTable:
    """Open a table for the rejected rows of `source_table`, with an added `reason` column."""
    return table_cls(spark, path, f"{SCHEMAS[source_table]}, reason STRING")


def _materialize_with_week_filter(views: DataFrame) -> tuple[DataFrame, Column]:
    """Materialize views with their `week_start` and return them with a predicate matching those weeks.

    The list of weeks is bounded by the calendar. It lets a merge prune all other week partitions.
    """
    views, weeks = materialize_measured(
        views.withColumn("week_start", week_start("view_date")),
        "array_join(CAST(collect_set(week_start) AS ARRAY<STRING>), ' ')",
    )
    return views, col("week_start").cast("string").isin(weeks.split())
