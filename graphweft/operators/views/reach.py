"""Reach metrics: distinct viewers of each object per day, per week and overall."""

from pyspark.sql import DataFrame

from graphweft.functions.calendar import week_start
from graphweft.operators.views.bitmaps import ViewerBitmaps
from graphweft.operators.views.events import OBJECT_KEY, collect_visit_days
from graphweft.plans.frames import aggregate

# 2^12 registers keep a sketch within a few kilobytes and its standard error near 1.6%.
SKETCH_PRECISION = 12


def daily_viewers(views: DataFrame) -> DataFrame:
    """Count each object's distinct viewers (`n_viewers`) and first-time viewers (`n_new`) per day."""
    visits = collect_visit_days(views).selectExpr(
        *OBJECT_KEY, "posexplode(visits) AS (visit, view_date)"
    )
    group_keys = ["object_label", "object_id", "view_date"]
    return aggregate(
        visits, group_keys, "count(*) AS n_viewers", "count_if(visit = 0) AS n_new"
    )


def rolling_viewers(views: DataFrame, n_days: int) -> DataFrame:
    """For each object and day with a view, count exact distinct viewers over the `n_days` window ending on that day."""
    if n_days < 1:
        raise ValueError("A window has at least one day.")
    bitmaps = ViewerBitmaps.of(views)
    window_days_expr = f"transform(sequence(0, {n_days - 1}), back -> date_sub(view_date, back)) AS days"
    counts = bitmaps.count(
        bitmaps.daily_counts().selectExpr(*OBJECT_KEY, "view_date", window_days_expr),
        ["view_date"],
    )
    return counts.select("object_label", "object_id", "view_date", "n_viewers")


def daily_sketches(views: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the viewers of each object and day."""
    sketch_expr = f"hll_sketch_agg(user_id, {SKETCH_PRECISION}) AS sketch"
    return aggregate(views, [*OBJECT_KEY, "view_date"], sketch_expr)


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct viewers per object and `period`, which is a week's start date (Sunday) or `all`."""
    period_sketches = sketches.withColumn("week", week_start("view_date")).selectExpr(
        *OBJECT_KEY, "explode(array(CAST(week AS STRING), 'all')) AS period", "sketch"
    )
    estimate_expr = (
        "greatest(hll_sketch_estimate(hll_union_agg(sketch)), 1) AS approx_viewers"
    )
    estimates = aggregate(period_sketches, [*OBJECT_KEY, "period"], estimate_expr)
    return estimates.select("object_label", "object_id", "period", "approx_viewers")
