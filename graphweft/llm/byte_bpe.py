"""Byte-level BPE for a single text: pre-tokenization, merging by rank, and decoding."""

import heapq
import json
import re
import struct
import sys
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.normalizers import Replace

from graphweft.llm.words import counts_to_offsets, find_run_starts

ID_BYTES = 4
# Bytes that a byte-level vocabulary represents as themselves; the others are remapped to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Regex that splits text into pieces before merging, with placeholders for letters, numbers and whitespace.
_PRETOKENIZE_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_MAX_BMP_CODE_POINT = 0xFFFF
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
_TOMBSTONE = -1
_CACHED_PIECES, _CACHED_LENGTH = 500_000, 64


class Vocabulary:
    """The tokens and merges of a byte-level BPE file in the JSON format of the tokenizers library."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        token_to_id = spec["model"]["vocab"]
        remapped_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_to_char = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
            b: chr(256 + n) for n, b in enumerate(remapped_bytes)
        }
        self.byte_ids = [token_to_id[byte_to_char[byte]] for byte in range(256)]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self.ranks = {
            (token_to_id[left], token_to_id[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self.merged_ids = [token_to_id[left + right] for left, right in pairs]

        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        class_ranges = {
            name: _get_code_point_ranges(char_class)
            for name, char_class in _CHAR_CLASSES.items()
        }
        # Most texts stay in the Basic Multilingual Plane, where `re` tests a character class with one lookup.
        self.basic_pattern = _compile_pretokenize_pattern(
            class_ranges, _MAX_BMP_CODE_POINT
        )
        self.full_pattern = _compile_pretokenize_pattern(class_ranges, sys.maxunicode)

        char_to_byte = {char: byte for byte, char in byte_to_char.items()}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.added.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def merge(self, piece: bytes) -> list[int]:
        """Apply the merges to one piece, lowest rank first and leftmost first, in O(n log n).

        Symbols form a doubly linked list, and a heap holds every adjacent pair that can merge. A heap
        entry is stale when the pair now at its position has a different rank.
        """
        ranks = self.ranks
        symbols = [self.byte_ids[byte] for byte in piece]
        heap = [
            (ranks[pair], index)
            for index, pair in enumerate(pairwise(symbols))
            if pair in ranks
        ]
        heapq.heapify(heap)
        # One sentinel serves both ends of the list, since index -1 is the last element.
        symbols.append(_TOMBSTONE)
        prev_index = list(range(-1, len(piece)))
        next_index = list(range(1, len(symbols)))
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_index[left]
            if ranks.get((symbols[left], symbols[right])) != rank:
                continue
            symbols[left], symbols[right] = self.merged_ids[rank], _TOMBSTONE
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for first, second in ((prev_index[left], left), (left, next_index[left])):
                if (rank := ranks.get((symbols[first], symbols[second]))) is not None:
                    heapq.heappush(heap, (rank, first))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]

    def decode(self, packed: Sequence[bytes]) -> list[str]:
        """Decode each row's packed ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        if any(len(row) % ID_BYTES for row in packed):
            raise ValueError(f"Token ids take {ID_BYTES} bytes each.")
        ids = np.minimum(
            np.frombuffer(b"".join(packed), "<u4"), len(self.spellings) - 1
        )
        offsets = counts_to_offsets([len(row) // ID_BYTES for row in packed])
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, self.spellings.take(ids)), b""
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


class Encoder(dict):
    """A text encoder with a bounded cache of the packed ids of short pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def encode(self, text: str) -> bytes:
        """Return the token ids as little-endian unsigned 32-bit integers; added tokens are matched first."""
        vocabulary, packed = self.vocabulary, []
        pattern = (
            vocabulary.full_pattern
            if _NON_BMP_PATTERN.search(text)
            else vocabulary.basic_pattern
        )
        for index, part in enumerate(vocabulary.added_pattern.split(text)):
            if index % 2:
                packed.append(struct.pack("<I", vocabulary.added[part]))
            else:
                packed += map(self.__getitem__, pattern.findall(part))
        return b"".join(packed)

    def __missing__(self, piece: str) -> bytes:
        ids = self.vocabulary.merge(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= _CACHED_PIECES:
            self.clear()
        if len(piece) <= _CACHED_LENGTH:
            self[piece] = packed
        return packed


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (spec["normalizer"] or pre_tokenizer.get("add_prefix_space"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not model.get("ignore_merges")
        and not any(
            token[key]
            for token in spec["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE without a normalizer or a prefix space is supported."
        )


def _compile_pretokenize_pattern(
    class_ranges: dict[str, list[tuple[int, int]]], max_code_point: int
) -> re.Pattern:
    """Compile the pre-tokenization regex for texts with code points up to `max_code_point`."""
    class_patterns = {
        name: "".join(
            f"\\U{low:08x}-\\U{min(high, max_code_point):08x}"
            for low, high in ranges
            if low <= max_code_point
        )
        for name, ranges in class_ranges.items()
    }
    return re.compile(_PRETOKENIZE_TEMPLATE.format(**class_patterns))


def _get_code_point_ranges(char_class: str) -> list[tuple[int, int]]:
    """Return the code point ranges of a character class in the Unicode version of the tokenizers library.

    Python's own tables use a different version, which would split text with newer letters differently.
    """
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    class_filter = Replace(Regex(f"[^{char_class}]+"), "")
    matched_chars = "".join(
        class_filter.normalize_str(chunk.tobytes().decode("utf-32-le"))
        for chunk in np.array_split(code_points, 256)
    )
    matched_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
    return [
        (int(run[0]), int(run[-1]))
        for run in np.split(
            matched_points,
            find_run_starts(matched_points - np.arange(len(matched_points)))[1:],
        )
    ]
