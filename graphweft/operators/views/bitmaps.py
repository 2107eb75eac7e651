"""Daily viewer bitmaps per object, for exact distinct counts over any set of days.

Three techniques keep the bitmaps small and limit skew:

* A viewer who visited on only one day can't be double-counted, and so needs no bit.
* Returning viewers get dense bit positions starting at 0 for each object. A bitmap's length therefore depends
  on the number of returning viewers, not on their ids.
* A popular object's viewers are hashed into buckets, whose counts are additive. Queries are replicated to the
  buckets, so no bitmap is ever shuffled once per query.

A bitmap is an array of 64-bit words. Spark's built-in bitmap aggregates take 4 KB per group, whereas most objects
need a single word.

Since counts are additive over viewers, they can also be subtracted. New views therefore modify no bitmap: they append
a delta *layer* with their viewers' earlier visits and `sign` -1, and another with all their visits and `sign` +1.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from graphweft.operators.views.bitmap_packing import pack_buckets
from graphweft.operators.views.events import USER_OBJECT_KEY, OBJECT_KEY, VIEW_KEY
from graphweft.plans.frames import (
    aggregate,
    skew_join,
    spread,
    run_concurrently,
    union_all,
)
from graphweft.plans.scratch import materialize

VIEWS_PER_BUCKET = 1 << 16
_DAILY_FIELD = "daily MAP<DATE, STRUCT<n_viewers: BIGINT, n_first: BIGINT, n_once: BIGINT, bitmap: ARRAY<BIGINT>>>"
LAYER_SCHEMA = (
    f"object_id BIGINT, object_label STRING, bucket BIGINT, sign INT, {_DAILY_FIELD}"
)

_BUCKET_KEY = [*OBJECT_KEY, "bucket"]


@dataclass(frozen=True)
class ViewerBitmaps:
    """Bitmap index of viewers: `buckets` holds `daily` counts and bitmaps, and `popular` lists multi-bucket objects."""

    buckets: DataFrame
    popular: DataFrame

    @classmethod
    def from_layers(cls, layers: DataFrame) -> "ViewerBitmaps":
        """Build the index from stored `buckets` rows; an object's bucket count may differ between layers."""
        return cls(
            layers,
            materialize(
                aggregate(
                    layers.where("bucket > 0"),
                    OBJECT_KEY,
                    "max(bucket) + 1 AS n_buckets",
                )
            ),
        )

    @classmethod
    def of(
        cls, views: "DataFrame | ViewerBitmaps", objects: DataFrame | None = None
    ) -> "ViewerBitmaps":
        """Index the views of all objects, or only of those in `objects`; an existing index is returned unchanged."""
        if isinstance(views, ViewerBitmaps):
            return views
        bucket_counts = aggregate(
            views, OBJECT_KEY, f"ceil(count(*) / {VIEWS_PER_BUCKET}) AS n_buckets"
        )
        popular = materialize(bucket_counts.where("n_buckets > 1"))
        views = views.select(*VIEW_KEY).where("view_date IS NOT NULL")
        if objects is not None:
            views = skew_join(
                views, objects.select(*OBJECT_KEY).distinct(), OBJECT_KEY, "left_semi"
            )
        bucketed_views = skew_join(views, popular, OBJECT_KEY, "left").selectExpr(
            *VIEW_KEY, "pmod(xxhash64(user_id), coalesce(n_buckets, 1)) AS bucket"
        )
        sorted_views = spread(bucketed_views, *_BUCKET_KEY).sortWithinPartitions(
            *_BUCKET_KEY
        )
        key_schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in bucketed_views.select(*_BUCKET_KEY).dtypes
        )
        # Each map has one entry per day, so its size is bounded by the date range.
        buckets = sorted_views.mapInArrow(
            partial(pack_buckets, _BUCKET_KEY), f"{key_schema}, {_DAILY_FIELD}"
        )
        return cls(materialize(buckets.withColumn("sign", lit(1))), popular)

    def daily_counts(self) -> DataFrame:
        """Return distinct viewers (`n_viewers`) and first-time viewers (`n_first`) per object and day with a view."""
        count_cols = ("n_viewers", "n_first")
        # Shuffle each object's layers as a few arrays without the bitmaps, rather than as one row per day.
        count_arrays = self.buckets.selectExpr(
            *OBJECT_KEY,
            "sign",
            "map_keys(daily) AS view_date",
            *(f"map_values(daily).{name} AS {name}" for name in count_cols),
        )
        daily_rows = spread(count_arrays, *OBJECT_KEY).selectExpr(
            *OBJECT_KEY,
            "sign",
            f"inline(arrays_zip(view_date, {', '.join(count_cols)}))",
        )
        return aggregate(
            daily_rows,
            [*OBJECT_KEY, "view_date"],
            *(f"sum(sign * {name}) AS {name}" for name in count_cols),
        )

    def count(self, queries: DataFrame, by: Sequence[str]) -> DataFrame:
        """Count the distinct viewers of each query's object across its distinct `days`, as `n_viewers`.

        The object key and the `by` columns must uniquely identify a query. Queries for unknown objects return no row.
        """
        return aggregate(
            self.count_per_bucket(queries, by),
            [*OBJECT_KEY, *by],
            "sum(n_viewers) AS n_viewers",
        )

    def count_per_bucket(self, queries: DataFrame, by: Sequence[str]) -> DataFrame:
        """Like `count`, but return partial counts that the caller must sum per query."""
        replicated_queries = skew_join(
            queries, self.popular, OBJECT_KEY, "left"
        ).selectExpr(
            *queries.columns,
            "explode(sequence(0L, coalesce(n_buckets, 1) - 1)) AS bucket",
        )
        n_once = "aggregate(days, 0L, (n, day) -> n + coalesce(daily[day].n_once, 0))"
        bitmap_or = "zip_with(seen, coalesce(daily[day].bitmap, array()), (a, b) -> coalesce(a, 0) | coalesce(b, 0))"
        returning_bitmap = f"aggregate(days, array(0L), (seen, day) -> {bitmap_or})"
        n_viewers = f"sign * aggregate({returning_bitmap}, {n_once}, (n, word) -> n + bit_count(word)) AS n_viewers"
        return (
            spread(replicated_queries, *_BUCKET_KEY)
            .join(self.buckets, _BUCKET_KEY)
            .selectExpr(*OBJECT_KEY, *by, n_viewers)
        )


def build_delta_layers(old_views: DataFrame, new_views: DataFrame) -> DataFrame:
    """Return the rows to append to the `buckets` of `old_views` so that the counts include `new_views`."""
    new_views = materialize(new_views.select(*VIEW_KEY))
    prior_views = materialize(
        old_views.join(new_views, USER_OBJECT_KEY, "left_semi").select(*VIEW_KEY)
    )
    before, after = run_concurrently(
        new_views.sparkSession,
        lambda: ViewerBitmaps.of(prior_views),
        lambda: ViewerBitmaps.of(union_all(prior_views, new_views)),
    )
    return union_all(before.buckets.withColumn("sign", lit(-1)), after.buckets)
