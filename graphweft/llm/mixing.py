"""Mix sources to target weights with Sainte-Laguë apportionment, using only built-in Spark SQL.

Each source's documents are concatenated in a seeded order, once per epoch, and split into blocks with a
fixed word count. Each block of the mix is allocated in turn to the source with the highest quotient
target / (2 * allocated blocks + 1), until that source reaches its target. Its last block is truncated to
fit, so even a source smaller than a block gets its share. Splitting that sequence into shards gives every
shard integer quotas close to the weights. A seeded sample of blocks then fills the quotas.

Planning shuffles only document sizes, and every step distributes a large source across many tasks.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, get, lit, when

from graphweft.llm.rows import ROW_KEY, row_key_exprs, resample_rows
from graphweft.llm.words import split_words
from graphweft.plans.frames import aggregate, skew_join
from graphweft.plans.ranking import with_running_aggregates, rank_all
from graphweft.plans.scratch import materialize, materialize_measured

Weights = Sequence[float] | Mapping[str | None, float]

_CONTENT_COLUMNS = ("text", "source")
_SLOTS_PER_ROW = 4096


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    * `documents` has (doc_id, source, size, source_size, target, taken, n_copies, first_shard) per input
      row. `taken` counts sampled words, including repeats, and `n_copies` rounds that to whole documents.
    * `quotas` has (shard, source, n_blocks).
    * `pieces` has the document spans in each block: (shard, source, block, doc_id, first_word, n_words).
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    block_words: int


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Allocate `budget` times the word count of (doc_id, text, source) rows across sources by weight.

    `weights` is either a mapping from source to weight, defaulting to 0, or a sequence cycled over the
    sources in code point order. Null counts as a source and sorts last. Each source is capped at
    `max_epochs` times its word count, and the excess is redistributed to the others. Null and blank texts
    have size 0 and are never sampled. Duplicate rows count separately. Quotient ties go to the earlier
    source, and the result depends only on the rows and the seed. Every source meets its target to the
    nearest word. Texts are never truncated for counting, so each must fit in a task's memory.
    """
    doc_sizes, total_words = materialize_measured(
        docs.selectExpr(
            "doc_id",
            *row_key_exprs(_CONTENT_COLUMNS),
            "struct(source) AS origin",
            f"CAST(size({split_words('text')}) AS BIGINT) AS size",
        ),
        "coalesce(sum(size), 0)",
    )
    sources = materialize(
        _compute_source_targets(doc_sizes, weights, budget * total_words, max_epochs)
    )
    quotas = materialize(_allocate_shard_quotas(sources, block_words, shard_blocks))
    remaining = f"block * {block_words} + block_size - start - first_word"
    spans = (
        _split_into_blocks(doc_sizes, sources, max_epochs, block_words, seed)
        .join(_select_blocks(quotas, block_words, seed), ["source_no", "block"], "left")
        .withColumns(
            {
                "shard": expr(f"if({remaining} > 0, shard, NULL)"),
                "n_words": expr(f"least(n_words, {remaining})"),
            }
        )
    )
    doc_columns = ["doc_id", *ROW_KEY, "source", "size", "source_size", "target"]
    documents = aggregate(
        spans,
        [*doc_columns, "ordinal"],
        "sum(if(shard IS NULL, 0, n_words)) AS taken",
        "count_if(shard IS NOT NULL AND size DIV 2 - first_word BETWEEN 0 AND n_words - 1) AS n_copies",
        "min(shard) AS first_shard",
    )
    return MixPlan(
        documents.drop("ordinal"),
        quotas.select("shard", "origin.source", "n_blocks"),
        spans.where("shard IS NOT NULL").select(
            "shard", "source", "block", "doc_id", "first_word", "n_words"
        ),
        block_words,
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Resample `docs`, emitting each full row once for every time the plan samples its middle word."""
    counts = aggregate(
        plan.documents, ROW_KEY, "count(*) AS n_rows", "sum(n_copies) AS n_copies"
    )
    return resample_rows(docs, counts, _CONTENT_COLUMNS)


def _get_source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("There must be weights, and none may be negative or infinite.")
    if isinstance(weights, Mapping):
        source = col("origin.source")
        return coalesce(
            *(when(source.eqNullSafe(name), float(w)) for name, w in weights.items()),
            lit(0.0),
        )
    return get(
        lit([float(value) for value in values]),
        expr(f"int((source_no - 1) % {len(values)})"),
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, word_budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target`: its weight times a common scale factor, capped at its `capacity`.

    This is water-filling: sources saturate in order of capacity / weight. Assuming that all sources before
    a given one are saturated yields a lower bound on the scale, which is exact for the first unsaturated one.
    """
    totals = aggregate(doc_sizes, ["origin"], "sum(size) AS source_size").withColumn(
        "mix", lit(0)
    )
    sources, total_weight = materialize_measured(
        rank_all(totals, ["mix"], [col("origin.source").asc_nulls_last()])
        .withColumnRenamed("rank", "source_no")
        .withColumns(
            {
                "weight": _get_source_weight(weights),
                "capacity": expr(f"source_size * {max_epochs}"),
            }
        ),
        "coalesce(sum(weight), 0)",
    )
    weighted = sources.where("weight > 0").selectExpr(
        "*",
        "capacity / weight AS full_at",
        "capacity AS capacity_so_far",
        "weight AS weight_so_far",
    )
    cumulative = with_running_aggregates(
        weighted,
        ["mix"],
        ["full_at", "source_no"],
        sums=["capacity_so_far", "weight_so_far"],
    )
    remaining_words = f"{word_budget}D - capacity_so_far + capacity"
    (scale,) = cumulative.selectExpr(
        f"max(({remaining_words}) / ({total_weight}D - weight_so_far + weight))"
    ).first()
    return sources.withColumn(
        "target", expr(f"least(double(capacity), weight * {scale or 0}D)")
    )


def _allocate_shard_quotas(
    sources: DataFrame, block_words: int, shard_blocks: int
) -> DataFrame:
    """Assign block slots to shards by descending quotient, and count each source's slots per shard.

    A source gets one quotient per slot that its target requires. These rows are generated across many tasks.
    """
    active_sources = sources.selectExpr("*", "BIGINT(round(target)) AS due").where(
        "due > 0"
    )
    active_sources = active_sources.withColumn(
        "last", expr(f"(due - 1) DIV {block_words}")
    )
    quotients = (
        active_sources.withColumn(
            "first", expr(f"explode(sequence(0, last, {_SLOTS_PER_ROW}))")
        )
        .repartition("source_no", "first")
        .withColumn(
            "seat",
            expr(
                f"explode(sequence(first, least(first + {_SLOTS_PER_ROW - 1}, last)))"
            ),
        )
        .selectExpr("mix", "source_no", "seat", "target / (2 * seat + 1) AS quotient")
    )
    ranked_slots = rank_all(quotients, ["mix"], [desc("quotient"), "source_no", "seat"])
    quotas = aggregate(
        ranked_slots.withColumn("shard", expr(f"(rank - 1) DIV {shard_blocks}")),
        ["shard", "source_no"],
        "min(seat) AS first_seat",
        "count(*) AS n_blocks",
    )
    return skew_join(
        quotas,
        active_sources.select("source_no", "origin", "capacity", "due"),
        ["source_no"],
    )


def _select_blocks(quotas: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Fill the quotas with consecutive blocks from a seeded offset, wrapping around; a partial block goes last.

    The documents are already in random order, so this is a random sample that splits very few of them.
    """
    slots = quotas.repartition("shard", "source_no").selectExpr(
        "*",
        f"capacity DIV {block_words} AS n_full",
        "explode(sequence(first_seat, first_seat + n_blocks - 1)) AS seat",
    )
    block = f"if(seat < n_full, (seat + pmod(xxhash64(origin, {seed}L), n_full)) % n_full, seat)"
    block_size = f"least(due - seat * {block_words}, {block_words})"
    # Force a sort-merge join: Spark would estimate the exploded blocks' size from the quotas and broadcast them.
    return slots.selectExpr(
        "shard", "source_no", f"{block} AS block", f"{block_size} AS block_size"
    ).hint("merge")


def _split_into_blocks(
    doc_sizes: DataFrame,
    sources: DataFrame,
    max_epochs: int,
    block_words: int,
    seed: int,
) -> DataFrame:
    """Split every document into per-block spans for each epoch; an empty document gets one with a null block."""
    hashed = doc_sizes.selectExpr(
        "*", f"xxhash64(row_hash, {seed}L) AS lot", "size AS stop", "1L AS ordinal"
    )
    with_offsets = with_running_aggregates(
        hashed, ["origin"], ["lot", *ROW_KEY], sums=["stop", "ordinal"]
    )
    starts = f"transform(sequence(0, {max_epochs - 1}), epoch -> epoch * source_size + stop - size)"
    blocks = f"if(size > 0, sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}), NULL)"
    return (
        skew_join(with_offsets, sources, ["origin"])
        .selectExpr("*", "origin.source", f"explode({starts}) AS start")
        .withColumn("block", expr(f"explode_outer({blocks})"))
        .withColumn("first_word", expr(f"greatest(block * {block_words} - start, 0)"))
        .withColumn(
            "n_words",
            expr(f"least((block + 1) * {block_words} - start, size) - first_word"),
        )
    )
