"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import duckdb
import numpy as np
import xxhash

from graphweft.llm.tables import SCHEMAS
from tests.support import rows


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet/*.parquet'"
            )
        return rows(connection.sql(sql).to_arrow_table())


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated_positions(texts: Sequence[str | None], window: int) -> list[set[int]]:
    """For each text, return the word positions covered by n-grams that occur more than once in the corpus."""
    tokenized = [words(text) for text in texts]
    doc_ngrams = [
        [" ".join(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in doc_ngrams
    ]


def compute_simhash(text: str | None) -> int:
    tokens = words((text or "").encode().lower().decode())
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(bits))) for bits in zip(*bit_strings)
        ),
        2,
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups |= dict.fromkeys(groups[b], groups[a])
    return {node: min(group) for node, group in groups.items()}


def hamming_components(codes: Iterable[int], max_distance: int) -> dict[int, int]:
    codes = sorted(set(codes))
    pairs = ((a, b) for i, a in enumerate(codes) for b in codes[:i])
    return components(
        codes,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_periodic_runs(
    symbols: Sequence, min_length: int, min_periods: int
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) runs sorted by start and period, keeping the smallest period per span."""
    symbol_ids = np.unique(np.array(symbols, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(symbols) // min_periods + 1):
        if np.diff(symbol_ids[::period]).all():
            continue
        match_mask = (symbol_ids[period:] == symbol_ids[:-period]).tobytes()
        for match in re.finditer(b"\1+", match_mask):
            if len(match[0]) + period >= max(min_length, min_periods * period):
                period_by_span.setdefault(
                    (match.start(), len(match[0]) + period), period
                )
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_repeats(
    symbols: Sequence[str], runs: Iterable[tuple[int, int, int]]
) -> list[str]:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [symbol for i, symbol in enumerate(symbols) if i not in dropped]


def remove_common_lines(
    docs: Sequence[tuple], indexed_docs: Iterable[tuple], min_docs: int
) -> list[tuple]:
    """Drop lines found in at least `min_docs` indexed documents and return (doc_id, n_lines, n_dropped, text) rows."""

    def normalize(line: str) -> bytes:
        return line.encode().strip().lower()

    counts = Counter(
        key
        for _, text in set(indexed_docs)
        for key in set(map(normalize, (text or "").split("\n")))
        if key
    )
    cleaned = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if counts[normalize(line)] < min_docs]
        cleaned.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return cleaned


def trie_nodes(conversations: Mapping[int, Sequence[tuple[str, str]]]) -> list[tuple]:
    """Compute the first eight columns of the prefix trie by enumerating every prefix."""
    ids_by_prefix = defaultdict(list)
    child_counts = Counter()
    leaf_counts = Counter()
    words_saved = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    nodes = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, parent = ids_by_prefix[prefix], prefix[:-1]
        n_leaves = leaf_counts[prefix] or 1
        n_saved = words_saved[prefix] + (len(ids) - 1) * len(
            words(prefix[-1][1] if prefix else "")
        )
        terminal_hash = sha256(
            ",".join(
                str(conv_id)
                for conv_id in ids
                if len(conversations[conv_id]) == len(prefix)
            )
        )
        parent_id = ids_by_prefix[parent][0] if prefix else None
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                child_counts[prefix],
                n_leaves,
                n_saved,
                terminal_hash,
            )
        )
        child_counts[parent] += 1
        leaf_counts[parent] += n_leaves
        words_saved[parent] += n_saved
    return nodes
