"""Audience similarity join using prefix filtering and MinHash candidate pruning.

See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (WWW 2008).
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from graphweft.operators.views.events import OBJECT_KEY, VIEWER_KEY
from graphweft.plans.frames import aggregate, skew_join, with_group_total
from graphweft.plans.pairs import Pairing
from graphweft.plans.scratch import materialize

# Number of hash buckets (tiers) for users with a similar activity level.
_TIERS_PER_LEVEL = 64
# Bounds are relaxed by this factor so that floating-point error never drops a pair.
_ROUNDING_FACTOR = 1 - 1e-9
# A sketch packs the low four bits of each MinHash value into 64-bit words.
_SKETCH_WORDS, _HASHES_PER_WORD = 4, 16
# Allowed sketch mismatches above the count expected at the threshold, in standard deviations.
_TOLERANCE = 3.5
# Audiences up to this size skip the sketch filter because exact verification is just as cheap.
_ALWAYS_CHECKED = 16


def find_similar_objects(audience: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find same-label object pairs whose audiences have a Jaccard similarity of at least `threshold`.

    Returns (object_label, object_a, object_b, n_shared, similarity). Viewers are ordered by ascending
    activity. Two similar objects must share a viewer in their prefixes under that order, so only
    prefix viewers generate candidates, which mostly excludes crawlers. Large audiences are verified
    only if their sketches approximately match. The false negative rate is about 1 in 5,000 at the
    threshold and zero for identical audiences; all returned values are exact.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    # Minimum overlap of two similar objects, as a fraction of the sum of their audience sizes.
    min_overlap_ratio = _ROUNDING_FACTOR * threshold / (1 + threshold)

    prefixes = _with_suffix_size(audience).where(
        f"remaining >= {_ROUNDING_FACTOR * threshold}D * size"
    )
    sketched_prefixes = materialize(
        skew_join(prefixes, _build_sketches(audience), OBJECT_KEY)
    )
    small_prefixes = sketched_prefixes.where(
        f"remaining >= {2 * min_overlap_ratio}D * size"
    )
    candidates = (
        Pairing(
            _as_join_side(small_prefixes, "small"),
            _as_join_side(sketched_prefixes, "large"),
            VIEWER_KEY,
        )
        .pairs()
        .where(
            "small_size < large_size OR (small_size = large_size AND small_id < large_id)"
        )
        .where(
            f"least(small_remaining, large_remaining) >= {min_overlap_ratio}D * (small_size + large_size)"
        )
        .where(
            f"small_size <= {_ALWAYS_CHECKED} OR {_sketch_match_condition(threshold)}"
        )
        .selectExpr(
            "object_label", "small_id", "large_id", "small_size + large_size AS sizes"
        )
        .distinct()
    )

    def select_viewers(side: str) -> DataFrame:
        return audience.selectExpr(*VIEWER_KEY, f"object_id AS {side}_id")

    candidate_viewers = Pairing(
        materialize(candidates), select_viewers("small"), ["small_id", "object_label"]
    ).pairs()
    shared_viewers = candidate_viewers.join(
        select_viewers("large"), [*VIEWER_KEY, "large_id"], "left_semi"
    )
    scored_pairs = aggregate(
        shared_viewers, candidates.columns, "count(*) AS n_shared"
    ).selectExpr(
        "object_label",
        "least(small_id, large_id) AS object_a",
        "greatest(small_id, large_id) AS object_b",
        "n_shared",
        "n_shared / (sizes - n_shared) AS similarity",
    )
    return scored_pairs.where(col("similarity") >= threshold)


def _with_suffix_size(audience: DataFrame) -> DataFrame:
    """Add each object's audience `size` and `remaining`, the suffix size starting at the current viewer.

    Viewers are bucketed into coarse tiers, so each window partition has one row per tier rather than
    per viewer. `remaining` includes the whole current tier, making it a conservative upper bound.
    """
    tier_expr = f"floor(4 * log2(activity)) * {_TIERS_PER_LEVEL} + pmod(hash(user_id), {_TIERS_PER_LEVEL})"
    tiered_audience = materialize(
        with_group_total(audience, VIEWER_KEY, "count(*) AS activity").selectExpr(
            "*", f"{tier_expr} AS tier"
        )
    )
    object_window = Window.partitionBy(*OBJECT_KEY)
    suffix_sizes = aggregate(
        tiered_audience, [*OBJECT_KEY, "tier"], "count(*) AS n"
    ).select(
        *OBJECT_KEY,
        "tier",
        F.sum("n").over(object_window.orderBy(desc("tier"))).alias("remaining"),
        F.sum("n").over(object_window).alias("size"),
    )
    return (
        tiered_audience.where("activity > 1")
        .join(suffix_sizes, [*OBJECT_KEY, "tier"])
        .drop("activity", "tier")
    )


def _build_sketches(audience: DataFrame) -> DataFrame:
    def build_word_expr(word_index: int) -> str:
        min_hashes = (
            f"min(xxhash64(user_id, {word_index}, {hash_index}))"
            for hash_index in range(_HASHES_PER_WORD)
        )
        return " | ".join(
            f"shiftleft({min_hash} & 15, {4 * hash_index})"
            for hash_index, min_hash in enumerate(min_hashes)
        )

    return aggregate(
        audience,
        OBJECT_KEY,
        f"array({', '.join(map(build_word_expr, range(_SKETCH_WORDS)))}) AS sketch",
    )


def _sketch_match_condition(threshold: float) -> str:
    def build_mismatch_count_expr(word_index: int) -> str:
        diff_bits = " | ".join(
            f"shiftright(small_sketch[{word_index}] ^ large_sketch[{word_index}], {shift})"
            for shift in range(4)
        )
        return f"bit_count(({diff_bits}) & {0x1111111111111111})"

    n_hashes = _SKETCH_WORDS * _HASHES_PER_WORD
    mismatch_prob = (1 - threshold) * 15 / 16
    max_mismatches = n_hashes * mismatch_prob + _TOLERANCE * math.sqrt(
        n_hashes * mismatch_prob * (1 - mismatch_prob)
    )
    return f"{' + '.join(map(build_mismatch_count_expr, range(_SKETCH_WORDS)))} <= {math.ceil(max_mismatches)}"


def _as_join_side(prefixes: DataFrame, side: str) -> DataFrame:
    aliased_columns = (
        f"{column} AS {side}_{column}" for column in ("size", "remaining", "sketch")
    )
    return prefixes.selectExpr(*VIEWER_KEY, f"object_id AS {side}_id", *aliased_columns)
