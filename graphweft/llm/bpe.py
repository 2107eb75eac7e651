"""Encoding and decoding whole corpora with a byte-level BPE vocabulary.

Both directions are map-only. `token_ids` holds a document's ids as little-endian unsigned 32-bit
integers, ready to be concatenated into training files.
"""

import os
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from graphweft.llm.byte_bpe import ID_BYTES, Encoder, Vocabulary
from graphweft.llm.words import split_batches


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a vocabulary file, by default `byte_bpe_50k.json` in the folder `$TOKENIZER_DIR`.

    The vocabulary travels with the tasks, so executors don't need the file.
    """
    if not (path or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Give the path of a vocabulary file, or set TOKENIZER_DIR to its folder."
        )
    return Vocabulary(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Return (doc_id, n_tokens, token_ids) for the full text of every row; null text has no tokens.

    Special tokens are not inserted, but any that appear in the text are encoded to their ids. With
    `round_trip`, the same pass decodes the ids into a `decoded` column. Each text must fit in a task's memory.
    """
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS BINARY) AS text"
    )
    schema = (
        "doc_id BIGINT, n_tokens BIGINT, token_ids BINARY"
        + ", decoded STRING" * round_trip
    )
    return texts.mapInArrow(partial(_encode_batches, vocabulary, round_trip), schema)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode (doc_id, token_ids) rows into (doc_id, text), keeping special tokens; null decodes to ''."""
    packed = encoded.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(token_ids, X'') AS token_ids"
    )
    return packed.mapInArrow(
        partial(_decode_batches, vocabulary), "doc_id BIGINT, text STRING"
    )


def _encode_batches(
    vocabulary: Vocabulary, round_trip: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each distinct text once per batch, since a data mixture places copies of a document next to each other."""
    encoder = Encoder(vocabulary)
    for batch in split_batches(batches, "text"):
        texts = batch["text"].fill_null(b"").dictionary_encode()
        packed = [
            encoder.encode(text.decode(errors="replace"))
            for text in texts.dictionary.to_pylist()
        ]
        columns = {
            "n_tokens": [len(ids) // ID_BYTES for ids in packed],
            "token_ids": packed,
        }
        distinct_results = pa.record_batch(
            columns | {"decoded": vocabulary.decode(packed)} if round_trip else columns
        )
        yield distinct_results.take(texts.indices).add_column(
            0, "doc_id", batch["doc_id"]
        )


def _decode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "token_ids"):
        texts = vocabulary.decode(batch["token_ids"].to_pylist())
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})
