"""Near-duplicate detection using SimHash fingerprints and a Gray-order index.

Fingerprints are deduplicated before the search, which shuffles only fingerprints.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from graphweft.llm.gray_index import find_near_duplicate_edges
from graphweft.llm.rows import ROW_KEY, ROW_KEY_SCHEMA, row_key_exprs, resample_rows
from graphweft.llm.words import WordArray, enumerate_groups, split_batches
from graphweft.plans.components import connected_components
from graphweft.plans.frames import aggregate, skew_join
from graphweft.plans.scratch import materialize, materialize_result

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's doc_id, row key and 64-bit fingerprint `code`.

    ASCII letters are lowercased, and every shingle, including duplicates, is hashed with XXH64. A bit is
    set if it is set in more than half of the hashes. A text shorter than `shingle_words` is treated as a
    single shingle, and a null or blank text has fingerprint 0.
    """
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", *row_key_exprs(), "text"
    )
    schema = f"doc_id BIGINT, {ROW_KEY_SCHEMA}, code BIGINT"
    return texts.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row, with the fingerprint in hex.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id` is the
    smallest doc_id in the connected component, and is null only if all its ids are null. Each text is
    hashed in full, regardless of length, and must fit in a single task's memory.
    """
    return _with_representatives(docs, shingle_words, max_distance).selectExpr(
        "doc_id",
        "format_string('%016x', code) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each group, preserving all columns."""
    is_representative = " AND ".join(f"{name} = leader.{name}" for name in ROW_KEY)
    grouped = _with_representatives(docs, shingle_words, max_distance)
    return resample_rows(
        docs,
        aggregate(
            grouped,
            ROW_KEY,
            "count(*) AS n_rows",
            f"max(int({is_representative})) AS n_copies",
        ),
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    return skew_join(
        fingerprints, _find_representatives(fingerprints, max_distance), ["code"]
    )


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct `code` to `leader`, the row with the smallest doc_id (nulls last) in its group."""

    def build() -> DataFrame:
        sort_key = f"struct(doc_id IS NULL AS unnamed, doc_id, {', '.join(ROW_KEY)})"
        codes = materialize(
            aggregate(fingerprints, ["code"], f"min({sort_key}) AS first")
        )
        components = connected_components(
            find_near_duplicate_edges(codes.select("code"), max_distance)
        )
        members = materialize(
            codes.join(components.withColumnRenamed("node", "code"), "code")
        )
        representatives = skew_join(
            members,
            aggregate(members, ["component"], "min(first) AS leader"),
            ["component"],
        )
        return codes.join(
            representatives.select("code", "leader"), "code", "left"
        ).selectExpr("code", "coalesce(leader, first) AS leader")

    return materialize_result(fingerprints.sparkSession, build)


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = WordArray(pc.ascii_lower(batch["text"]))
        widths = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(words.counts > 0, words.counts - widths + 1, 0)
        row_idx, position = enumerate_groups(n_shingles)
        starts = words.first[row_idx] + position
        shingles = words.phrases(starts, starts + widths[row_idx])
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
        )

        # Deriving bit counts from per-text byte histograms is much cheaper than unpacking every hash.
        bin_offsets = row_idx * 256
        bit_counts = [
            np.bincount(bin_offsets + byte_values, minlength=len(batch) * 256).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
            for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        yield batch.drop_columns("text").append_column(
            "code", pa.array(bits.view("<i8").ravel())
        )
