"""Top-k rankings (charts) of the most viewed objects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from graphweft.functions.calendar import parse_distinct_dates, week_start
from graphweft.operators.views.bitmaps import ViewerBitmaps
from graphweft.operators.views.events import OBJECT_KEY
from graphweft.plans.frames import aggregate, run_concurrently, union_all
from graphweft.plans.ranking import join_top_ranks, top_k
from graphweft.plans.scratch import materialize, materialize_measured

DEFAULT_PAGE_SIZE = 10

# Popular objects considered per rank when computing the pruning threshold. Affects performance, never the result.
_CANDIDATES_PER_RANK = 4

_DAY_KEY = ["view_date", "object_label"]
_WEEK_KEY = ["week_start", "object_label"]


def weekly_top_objects(
    views: DataFrame, hidden: DataFrame, k: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the `k` most viewed visible objects per label and week, with their rank in the previous week.

    The previous rank is computed by counting higher-ranked objects, which avoids ranking any week in full.
    """
    weekly_counts = aggregate(
        views.withColumn("week_start", week_start("view_date")),
        [*_WEEK_KEY, "object_id"],
        "count(DISTINCT user_id) AS n_viewers",
    )
    weekly_counts = materialize(weekly_counts.join(hidden, OBJECT_KEY, "left_anti"))
    top_objects = top_k(weekly_counts, _WEEK_KEY, [desc("n_viewers"), "object_id"], k)

    previous_counts = weekly_counts.selectExpr(
        "date_add(week_start, 7) AS week_start",
        "object_label",
        "object_id",
        "n_viewers AS n_before",
    )
    top_with_previous = top_objects.join(
        previous_counts, [*_WEEK_KEY, "object_id"], "left"
    )
    comparison_counts = previous_counts.toDF(*_WEEK_KEY, "rival_id", "n_rival")
    ranked_at_or_above = (
        comparison_counts.join(top_with_previous, _WEEK_KEY)
        .where("n_rival > n_before OR (n_rival = n_before AND rival_id <= object_id)")
        .selectExpr(*top_objects.columns, "1L AS ahead")
    )
    return aggregate(
        union_all(
            ranked_at_or_above,
            top_with_previous.selectExpr(*top_objects.columns, "BIGINT(NULL) AS ahead"),
        ),
        ["object_label", "week_start", "rank", "object_id", "n_viewers"],
        "sum(ahead) AS previous_rank",
    )


def most_viewed_by_dates(
    requests: DataFrame, views: DataFrame | ViewerBitmaps, visible: DataFrame
) -> DataFrame:
    """Rank the visible objects of each request's label by distinct viewers on its `dates`.

    Returns (request_id, rank, object_id, n_viewers) up to `page_size`, padded with objects that have
    no viewers. Requests for the same label and days share one chart, and objects that can't reach its
    top k are pruned before scoring, so the cost is far below that of a cross join of charts and objects.
    """
    parsed_requests = requests.select(
        "request_id",
        "object_label",
        parse_distinct_dates("dates").alias("days"),
        expr(f"coalesce(page_size, {DEFAULT_PAGE_SIZE}) AS page_size"),
    ).where("page_size > 0")
    distinct_charts = aggregate(
        parsed_requests, ["object_label", "days"], "max(page_size) AS depth"
    )
    (charts, k), bitmaps, visible = run_concurrently(
        requests.sparkSession,
        lambda: materialize_measured(
            distinct_charts.selectExpr("monotonically_increasing_id() AS chart", "*"),
            "coalesce(max(depth), 1)",
        ),
        lambda: ViewerBitmaps.of(views),
        lambda: materialize(visible.select(*OBJECT_KEY)),
    )

    candidates = _top_k_candidates(
        charts, _daily_counts(bitmaps, visible), k
    ).distinct()
    partial_counts = bitmaps.count_per_bucket(
        candidates.join(charts, "chart"), ["chart", "depth"]
    ).drop("object_label")
    lowest_ids = top_k(visible, ["object_label"], ["object_id"], k)
    padding = join_top_ranks(charts, lowest_ids, ["object_label"], "depth").selectExpr(
        "chart", "depth", "object_id", "0L AS n_viewers"
    )
    totals = aggregate(
        union_all(partial_counts, padding),
        ["chart", "depth", "object_id"],
        "sum(n_viewers) AS n_viewers",
    )
    ranked = top_k(totals, ["chart"], [desc("n_viewers"), "object_id"], k, "depth")
    chart_requests = parsed_requests.join(
        charts.drop("depth"), ["object_label", "days"]
    )
    pages = join_top_ranks(chart_requests, ranked, ["chart"], "page_size")
    return pages.select("request_id", "rank", "object_id", "n_viewers")


def _daily_counts(bitmaps: ViewerBitmaps, visible: DataFrame) -> DataFrame:
    """Return the daily, first-time and all-time viewer counts per visible object and day."""
    total_viewers = F.sum("n_first").over(Window.partitionBy(*OBJECT_KEY))
    return materialize(
        bitmaps.daily_counts()
        .withColumn("n_total", total_viewers)
        .join(visible, OBJECT_KEY, "left_semi")
    )


def _top_k_candidates(charts: DataFrame, daily_counts: DataFrame, k: int) -> DataFrame:
    """Return the (chart, object_id) pairs that can't be pruned, possibly with duplicates.

    A first visit falls on exactly one day, so the sum of first visits is a lower bound on an object's
    viewers. Computing it for a few popular objects gives a threshold (`bar`) that the last rank must reach.
    To reach it over n days, an object needs that many viewers overall, and at least 1/n of them on one day.
    """
    chart_days = charts.selectExpr(
        "chart",
        "depth",
        "object_label",
        "size(days) AS n_days",
        "explode(days) AS view_date",
    )
    popular_objects = top_k(
        daily_counts, _DAY_KEY, [desc("n_total"), "object_id"], _CANDIDATES_PER_RANK * k
    )
    lower_bounds = aggregate(
        join_top_ranks(
            chart_days, popular_objects, _DAY_KEY, f"{_CANDIDATES_PER_RANK}L * depth"
        ),
        ["chart", "depth", "object_id"],
        "sum(n_first) AS bar",
    )
    thresholds = top_k(
        lower_bounds, ["chart"], [desc("bar"), "object_id"], k, "depth"
    ).where("rank = depth")

    # Add the bit length to the join key so that low-traffic objects never match high-threshold charts.
    daily_thresholds = (
        chart_days.join(thresholds.select("chart", "bar"), "chart", "left")
        .selectExpr("chart", *_DAY_KEY, "n_days", "greatest(bar, 1) AS bar")
        .selectExpr("*", "(bar + n_days - 1) DIV n_days AS daily_bar")
        .selectExpr("*", "length(bin(daily_bar)) AS magnitude")
    )
    counts_by_magnitude = daily_counts.selectExpr(
        "*", "explode(sequence(1, length(bin(n_viewers)))) AS magnitude"
    )
    candidates = counts_by_magnitude.join(
        daily_thresholds, [*_DAY_KEY, "magnitude"]
    ).where("n_viewers >= daily_bar AND n_total >= bar")
    return candidates.select("chart", "object_id")
