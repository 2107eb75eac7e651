"""Class and property hierarchies."""

from pyspark.sql import DataFrame

from graphweft.plans.caching import computed_once
from graphweft.plans.frames import create_names_table, union_all
from graphweft.plans.paths import shortest_paths


class Hierarchy:
    """Reflexive, transitive subsumption over (sub, sup) edges, which may contain duplicates and cycles."""

    def __init__(self, steps: DataFrame):
        self.steps = steps

    @computed_once
    def closure(self) -> DataFrame:
        """The transitive closure as (sub, sup, distance), with shortest-path distances and no self-pairs."""
        paths = shortest_paths(self.steps.selectExpr("sub AS src", "sup AS dst"))
        return paths.where("src != dst").toDF("sub", "sup", "distance")

    def descendants(self, roots: DataFrame) -> DataFrame:
        """Return (root, member) pairs for a DataFrame of distinct `root` values, including each root itself."""
        return union_all(
            roots.selectExpr("root", "root AS member"), self._strictly_under(roots)
        )

    def under(self, *roots: str) -> DataFrame:
        """Return the `descendants` of roots given by name."""
        return self.descendants(
            create_names_table(self.steps.sparkSession, "root", *roots)
        )

    def with_ancestors(
        self, df: DataFrame, column: str, output_column: str
    ) -> DataFrame:
        """Repeat each row for the node in `column` and each of its ancestors, stored in `output_column`."""
        exploded = df.selectExpr("*", "explode(array(false, true)) AS _climbs")
        ancestors = self.closure.selectExpr(
            f"sub AS {column}", "sup AS _above", "true AS _climbs"
        )
        return (
            exploded.join(ancestors, [column, "_climbs"], "left")
            .where("NOT _climbs OR _above IS NOT NULL")
            .selectExpr(*df.columns, f"coalesce(_above, {column}) AS {output_column}")
        )

    def inherit(self, df: DataFrame, column: str = "cls") -> DataFrame:
        """Repeat each row for the node in `column` and each of its descendants, adding a `distance` column."""
        payload_columns = [name for name in df.columns if name != column]
        inherited = df.withColumnRenamed(column, "sup").join(self.closure, "sup")
        return union_all(
            df.selectExpr("*", "0 AS distance"),
            inherited.selectExpr(f"sub AS {column}", *payload_columns, "distance"),
        )

    def _strictly_under(self, roots: DataFrame) -> DataFrame:
        paths = shortest_paths(
            self.steps.selectExpr("sup AS src", "sub AS dst"), roots.toDF("src")
        )
        return paths.where("src != dst").selectExpr("src AS root", "dst AS member")


class ClosedHierarchy(Hierarchy):
    """A hierarchy whose edges are already distinct and transitively closed, such as a reasoner's output."""

    @property
    def closure(self) -> DataFrame:
        return self.steps.where("sub != sup").selectExpr("sub", "sup", "1 AS distance")

    def _strictly_under(self, roots: DataFrame) -> DataFrame:
        return self.closure.selectExpr("sup AS root", "sub AS member").join(
            roots, "root", "left_semi"
        )
