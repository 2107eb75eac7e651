"""Row keys for joining back to documents whose ids may be null or duplicated.

A row key combines the id with a content hash, so rows that share a key are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from graphweft.plans.frames import skew_join, union_all
from graphweft.plans.scratch import materialize_measured

ROW_KEY = ["row_id", "row_hash"]
ROW_KEY_SCHEMA = "row_id BIGINT, row_hash BIGINT"


def row_key_exprs(content_cols: Sequence[str] = ("text",)) -> list[str]:
    """Return SQL expressions for the non-null row key, derived from `doc_id` and `content_cols`."""
    hash_args = ", ".join(
        f"{name} IS NULL, {name}" for name in ("doc_id", *content_cols)
    )
    return [
        "coalesce(CAST(doc_id AS BIGINT), 0) AS row_id",
        f"xxhash64({hash_args}) AS row_hash",
    ]


def resample_rows(
    docs: DataFrame, counts: DataFrame, content_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Return `n_copies` of each document that occurs `n_rows` times in `docs`, preserving all columns.

    `counts` has one row per key. Only keys whose count changes are joined, so documents are not shuffled
    as long as those keys fit under Spark's broadcast threshold; above it, the join shuffles each once.
    When the count of a duplicated row changes, an arbitrary duplicate is used for all output copies.
    """
    dedup_condition = "n_rows > 1 AND n_copies > 0"
    changed_counts, needs_dedup = materialize_measured(
        counts.where("n_copies != n_rows").select(*ROW_KEY, "n_rows", "n_copies"),
        f"bool_or({dedup_condition})",
    )
    keyed = docs.selectExpr("struct(*) AS document", *row_key_exprs(content_cols))
    retained = keyed.join(changed_counts, ROW_KEY, "left").where(
        "n_rows IS NULL OR (n_rows = 1 AND n_copies > 0)"
    )
    if needs_dedup:
        retained = union_all(
            retained,
            skew_join(
                keyed, changed_counts.where(dedup_condition), ROW_KEY
            ).dropDuplicates(ROW_KEY),
        )
    return retained.selectExpr(
        "document", "explode(sequence(1, coalesce(n_copies, 1)))"
    ).select("document.*")
