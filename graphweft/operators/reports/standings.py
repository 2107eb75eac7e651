"""Attack counts and alliance rankings. All functions take the output of `parse_reports`.

Reports with a null alliance form a separate group, which sorts last in ties.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from graphweft.plans.frames import aggregate, union_all, with_group_total
from graphweft.plans.ranking import rank_all

TUTORIAL_MAP = "tutorial"
TOP_ALLIANCES = 20


def exclude_tutorial(reports: DataFrame, tutorial_map: str = TUTORIAL_MAP) -> DataFrame:
    """Filter out tutorial reports. This also drops corrupt records and reports with a null map."""
    return reports.where(col("map") != tutorial_map)


def distinct_values(reports: DataFrame, field: str) -> DataFrame:
    """Return the distinct values of `field`, including null, across all non-corrupt reports."""
    return reports.where("corrupt_record IS NULL").select(field).distinct()


def attacks_per_alliance(reports: DataFrame) -> DataFrame:
    """Count attacks per alliance, excluding the tutorial. Also supports streaming DataFrames."""
    return aggregate(
        exclude_tutorial(reports), ["user_alliance"], "count(*) AS n_attacks"
    )


def top_alliances(reports: DataFrame, k: int = TOP_ALLIANCES) -> DataFrame:
    """Return the top `k` alliances by attack count, as (user_alliance, n_attacks, rank)."""
    sort_keys = attacks_per_alliance(reports).selectExpr(
        "struct(-n_attacks AS fewer, user_alliance IS NULL AS unnamed, user_alliance) AS entry"
    )
    top_k = (
        sort_keys.orderBy("entry")
        .limit(k)
        .selectExpr("sort_array(collect_list(entry)) AS entries")
    )
    return top_k.selectExpr("posexplode(entries) AS (place, entry)").selectExpr(
        "entry.user_alliance", "-entry.fewer AS n_attacks", "place + 1L AS rank"
    )


def summarize_reports(reports: DataFrame, k: int = TOP_ALLIANCES) -> DataFrame:
    """Combine players, alliances, top alliances and totals into one (section, name, n, rank) table."""
    null_count = "BIGINT(NULL) AS n"
    null_rank = "BIGINT(NULL) AS rank"
    name_sections = (
        distinct_values(reports, field).selectExpr(
            f"'{section}' AS section", f"{field} AS name", null_count, null_rank
        )
        for section, field in (("player", "user_name"), ("alliance", "user_alliance"))
    )
    top_k = top_alliances(reports, k).selectExpr(
        "'top_alliance' AS section", "user_alliance AS name", "n_attacks AS n", "rank"
    )
    totals = reports.selectExpr(
        "'total' AS section",
        "count_if(corrupt_record IS NULL) AS reports",
        f"count_if(map != '{TUTORIAL_MAP}') AS outside_tutorial",
        "count(corrupt_record) AS corrupt",
    ).unpivot("section", None, "name", "n")
    return union_all(*name_sections, top_k, totals.selectExpr("*", null_rank))


def rank_alliances_per_map(reports: DataFrame) -> DataFrame:
    """Rank the alliances on each map by attack count, with their player count and share of the map's attacks."""
    counts = aggregate(
        exclude_tutorial(reports),
        ["map", "user_alliance"],
        "count(*) AS n_attacks",
        "count(DISTINCT user_name) AS n_players",
    )
    ranked = rank_all(
        counts, ["map"], [desc("n_attacks"), asc_nulls_last("user_alliance")]
    )
    return with_group_total(ranked, ["map"], "sum(n_attacks) AS total").selectExpr(
        *counts.columns, "n_attacks / total AS share", "rank"
    )
