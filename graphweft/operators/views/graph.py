"""The view graph as vertex and edge tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from graphweft.functions.uids import (
    DELETED_EDGE,
    STATUS_LABEL,
    USER_LABEL,
    VIEW_EDGE,
    object_uid,
    user_uid,
)
from graphweft.operators.views.events import (
    OBJECT_KEY,
    VIEW_KEY,
    latest_status,
    valid_commands,
    valid_views,
)
from graphweft.plans.frames import aggregate, union_all

_IS_OBJECT = "uid <=> concat(label, entity_id)"


@dataclass(frozen=True)
class ViewGraph:
    """Users, objects and the edges between them.

    `vertices` is (label, uid, entity_id), `views` has one row per user, object and day, and
    `status` holds the latest command of each object that ever had one.
    """

    vertices: DataFrame
    views: DataFrame
    status: DataFrame

    @classmethod
    def from_events(cls, events: DataFrame, commands: DataFrame) -> "ViewGraph":
        """Build the graph from raw view events and commands."""
        views = valid_views(events).select(*VIEW_KEY)
        status_changes = valid_commands(commands)
        vertices = build_vertices(views, status_changes.where("hidden"))
        return cls(vertices, views.distinct(), latest_status(status_changes))

    @property
    def hidden(self) -> DataFrame:
        """The soft-deleted objects."""
        return self.status.where("hidden").select(*OBJECT_KEY)

    @property
    def visible(self) -> DataFrame:
        """The objects that aren't soft-deleted."""
        objects = (
            self.vertices.where(_IS_OBJECT)
            .select("entity_id", "label")
            .toDF(*OBJECT_KEY)
        )
        return objects.join(self.hidden, OBJECT_KEY, "left_anti")

    @property
    def edges(self) -> DataFrame:
        """View edges from users to objects, and deleted edges from hidden objects to `Status`."""
        return union_all(view_edges(self.views), build_deleted_edges(self.hidden))

    def without_label(self, label: str) -> "ViewGraph":
        """Return the graph without the objects of `label` and their edges; all users are kept."""
        has_other_label = col("object_label") != label
        vertices = self.vertices.where((col("label") != label) | ~expr(_IS_OBJECT))
        return ViewGraph(
            vertices,
            self.views.where(has_other_label),
            self.status.where(has_other_label),
        )

    def vertex_degrees(self) -> DataFrame:
        """Return (label, uid, n_view_edges, hidden) for each user and object."""
        endpoints = self.edges.selectExpr(
            "stack(2, src_label, src, dst_label, dst) AS (label, uid)", "edge_label"
        )
        all_vertices = self.vertices.selectExpr(
            "label", "uid", "CAST(NULL AS STRING) AS edge_label"
        )
        return aggregate(
            union_all(endpoints, all_vertices).where(f"uid != '{STATUS_LABEL}'"),
            ["label", "uid"],
            f"count_if(edge_label = '{VIEW_EDGE}') AS n_view_edges",
            f"any(edge_label <=> '{DELETED_EDGE}') AS hidden",
        )


def build_vertices(
    views: DataFrame, other_objects: DataFrame | None = None
) -> DataFrame:
    """Build distinct vertices for the users and objects in `views`, any `other_objects`, and `Status`."""
    objects = views.select(*OBJECT_KEY)
    if other_objects is not None:
        objects = union_all(objects, other_objects.select(*OBJECT_KEY))
    columns = ("label", "uid", "entity_id")
    return union_all(
        views.select("user_id")
        .distinct()
        .select(lit(USER_LABEL), user_uid(), "user_id")
        .toDF(*columns),
        objects.distinct()
        .select("object_label", object_uid(), "object_id")
        .toDF(*columns),
        _status_vertex(views.sparkSession),
    )


def view_edges(views: DataFrame) -> DataFrame:
    """Build one edge per row of `views`, with the uid, label and id of both endpoints."""
    return views.withColumns({"src": user_uid(), "dst": object_uid()}).selectExpr(
        "src",
        f"'{USER_LABEL}' AS src_label",
        "user_id AS src_id",
        "dst",
        "object_label AS dst_label",
        "object_id AS dst_id",
        f"'{VIEW_EDGE}' AS edge_label",
        "view_date",
    )


def build_deleted_edges(hidden: DataFrame) -> DataFrame:
    """Build one edge from each hidden object to `Status`, whose id in the edge table is 0."""
    return hidden.withColumn("src", object_uid()).selectExpr(
        "src",
        "object_label AS src_label",
        "object_id AS src_id",
        f"'{STATUS_LABEL}' AS dst",
        f"'{STATUS_LABEL}' AS dst_label",
        "0L AS dst_id",
        f"'{DELETED_EDGE}' AS edge_label",
        "CAST(NULL AS DATE) AS view_date",
    )


def filter_vertices(
    vertices: DataFrame, uids: Sequence[str] | None = None, **properties: Any
) -> DataFrame:
    """Filter vertices by uid and by the value of any column, such as `label="job"`."""
    if uids is not None:
        vertices = vertices.where(col("uid").isin(list(uids)))
    for name, value in properties.items():
        vertices = vertices.where(col(name).eqNullSafe(value))
    return vertices


def _status_vertex(spark: SparkSession) -> DataFrame:
    return spark.sql(
        f"SELECT '{STATUS_LABEL}' AS label, '{STATUS_LABEL}' AS uid, BIGINT(NULL) AS entity_id"
    )
