"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import random
import struct
import sys

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from graphweft.llm import bpe, queries
from graphweft.llm.byte_bpe import Encoder
from tests.support import assert_rows, table


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


def test_query_matches_reference_tokenizer(spark, corpus_dir, documents, library):
    expected = []
    for doc in documents:
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        payloads = (
            pack_ids(ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows(queries.token_digests(spark, corpus_dir), expected)


def test_encoding_random_unicode_matches_reference_tokenizer(vocabulary, library):
    rng = random.Random(0)
    encoder = Encoder(vocabulary)
    common = [
        *"aeinst '  \n\t\r\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}.!1²é",
        "'ll",
        "'S",
        "aaa",
        "<|endoftext|>",
        "<|endof",
    ]
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode // 4)
        if not 0xD800 <= code_point < 0xE000
    ]
    for _ in range(3000):
        text = "".join(
            rng.choice(common if rng.random() < 0.8 else chars)
            for _ in range(rng.randrange(25))
        )
        assert encoder.encode(text) == pack_ids(
            library.encode(text, add_special_tokens=False).ids
        ), text


def test_decoding_random_ids_matches_reference_tokenizer(vocabulary, library):
    rng = random.Random(0)
    id_lists = [
        [rng.randrange(rng.choice([256, 51_000])) for _ in range(n % 12)]
        for n in range(2000)
    ]
    assert vocabulary.decode(
        [pack_ids(ids) for ids in id_lists]
    ) == library.decode_batch(id_lists, skip_special_tokens=False)


def test_round_trips_edge_case_rows(spark, cluttered, documents, vocabulary):
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(cluttered("documents"), vocabulary), vocabulary
    )
    assert_rows(decoded_df, [(doc["doc_id"], doc["text"] or "") for doc in documents])
    null_tokens_df = table(spark, "doc_id BIGINT, token_ids BINARY", [(1, None)])
    assert_rows(bpe.decode_documents(null_tokens_df, vocabulary), [(1, "")])


def test_encodes_duplicate_texts_once_and_returns_every_row(
    vocabulary, library, monkeypatch
):
    calls, original_encode = [], Encoder.encode
    monkeypatch.setattr(
        Encoder,
        "encode",
        lambda self, text: calls.append(text) or original_encode(self, text),
    )
    doc_ids = [1, 1, 2, None, 3, 4]
    texts = ["once more", "once more", None, "other", "", "once more"]
    batch = pa.record_batch(
        {"doc_id": doc_ids, "text": pa.array(texts).cast(pa.binary())}
    )
    (result,) = bpe._encode_batches(vocabulary, True, [batch])

    token_ids = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = [
        (doc_id, len(ids), pack_ids(ids), text or "")
        for doc_id, ids, text in zip(doc_ids, token_ids, texts)
    ]
    assert [tuple(row.values()) for row in result.to_pylist()] == expected
    assert calls == ["once more", "", "other"]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
