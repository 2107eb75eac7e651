"""Stateful streaming reassembly of out-of-order numbered log lines, keyed by file and block.

A block's lines are split into *fragments*: one per header, plus a leading fragment for the lines before
the first header. A late line extends a fragment, and a late header splits one. A fragment whose lines are
contiguous up to the next header can no longer change, so it is *sealed* and its text is evicted from the
state. This limits the state to little more than the records that may still be updated.
"""

import sys
import zlib
from collections.abc import Iterable, Iterator, Set

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from graphweft.functions.log_lines import is_header
from graphweft.operators.logs.records import BLOCK_BITS
from graphweft.plans.frames import aggregate, union_all

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FRAGMENT_SCHEMA = "file_name STRING, block BIGINT, header_no BIGINT, first_line_no BIGINT, n_lines BIGINT, text STRING"
FRAGMENT_KEY = ["file_name", "block", "header_no"]

_BLOCK_KEY = ["file_name", "block"]
_BLOCK_SIZE = 1 << BLOCK_BITS
# Lines are keyed by their offset in the block, and fragments by the offset of their header.
_LEADING_HEADER_NO = -1
_CHANGES_SCHEMA = "file_name STRING, block BIGINT, header BIGINT, first BIGINT, n_lines BIGINT, text BINARY"
_STATE_SCHEMA = (
    "places ARRAY<INT>, lines ARRAY<BINARY>, headers ARRAY<INT>, sealed BINARY"
)


def stream_fragment_updates(lines: DataFrame) -> DataFrame:
    """Convert a stream of (file_name, line_no, line) rows into the fragments updated by each micro-batch.

    A leading fragment has a null `header_no` and is emitted with 0 lines once all its lines have been
    reassigned to a header. Redelivered lines are ignored.
    """
    keyed_lines = (
        lines.dropna(subset=["file_name", "line_no", "line"])
        .withColumn("is_header", is_header())
        .selectExpr(
            "file_name",
            f"shiftright(line_no, {BLOCK_BITS}) AS block",
            f"pmod(line_no, {_BLOCK_SIZE}) AS place",
            "BINARY(line) AS line",
            "is_header",
        )
    )
    changes = keyed_lines.groupBy(*_BLOCK_KEY).applyInPandasWithState(
        _update_block_state,
        _CHANGES_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes.selectExpr(
        *_BLOCK_KEY,
        f"shiftleft(block, {BLOCK_BITS}) + nullif(header, {_LEADING_HEADER_NO}) AS header_no",
        f"shiftleft(block, {BLOCK_BITS}) + first AS first_line_no",
        "n_lines",
        "STRING(text) AS text",
    )


def whole_records(fragments: DataFrame) -> DataFrame:
    """Merge the current fragments into (file_name, first_line_no, has_header, n_lines, record_text) rows.

    Most fragments are already complete records. A leading fragment continues the last record of the
    preceding blocks, which is found with a window over one row per block.
    """
    preceding_window = "PARTITION BY file_name ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    previous_headers = aggregate(
        fragments, _BLOCK_KEY, "max(header_no) AS last_header"
    ).selectExpr(
        *_BLOCK_KEY, f"max(last_header) OVER ({preceding_window}) AS header_no"
    )
    continuations = aggregate(
        fragments.where("header_no IS NULL")
        .drop("header_no")
        .join(previous_headers, _BLOCK_KEY),
        ["file_name", "header_no"],
        "min(first_line_no) AS tail_start",
        "sum(n_lines) AS tail_lines",
        r"array_join(sort_array(collect_list(struct(block, text))).text, '\n') AS tail",
    )
    with_header = fragments.where("header_no IS NOT NULL").join(
        continuations, ["file_name", "header_no"], "left"
    )
    return union_all(
        with_header, continuations.where("header_no IS NULL"), pad=True
    ).selectExpr(
        "file_name",
        "coalesce(header_no, tail_start) AS first_line_no",
        "header_no IS NOT NULL AS has_header",
        "coalesce(n_lines, 0) + coalesce(tail_lines, 0) AS n_lines",
        r"concat_ws('\n', text, tail) AS record_text",
    )


def _update_block_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    offsets, texts, header_offsets, compressed_mask = state.getOption or (
        (),
        (),
        (),
        None,
    )
    lines = dict(zip(offsets, texts))
    headers = set(header_offsets)
    sealed = bytearray(
        zlib.decompress(compressed_mask) if compressed_mask else _BLOCK_SIZE + 1
    )

    old_fragments = _pieces(lines, headers)
    for batch in arrivals:
        for offset, line, starts_record in zip(
            *(batch[name].tolist() for name in ("place", "line", "is_header"))
        ):
            if not sealed[offset] and offset not in lines:
                lines[offset] = line
                if starts_record:
                    headers.add(offset)
    new_fragments = _pieces(lines, headers)
    changes = [
        (
            *key,
            header,
            min(fragment, default=0),
            len(fragment),
            b"\n".join(map(lines.get, fragment)),
        )
        for header, fragment in new_fragments.items()
        if fragment != old_fragments.get(header)
    ]

    for header, fragment in new_fragments.items():
        stop = header + len(fragment)
        if header != _LEADING_HEADER_NO and (stop in headers or sealed[stop]):
            sealed[header:stop] = b"\1" * len(fragment)
    offsets = [offset for offset in lines if not sealed[offset]]
    state.update(
        (
            offsets,
            list(map(lines.get, offsets)),
            list(headers.intersection(offsets)),
            zlib.compress(sealed),
        )
    )
    if changes:
        yield pd.DataFrame(
            changes, columns=[*_BLOCK_KEY, "header", "first", "n_lines", "text"]
        )


def _pieces(offsets: Iterable[int], headers: Set[int]) -> dict[int, list[int]]:
    fragments: dict[int, list[int]] = {_LEADING_HEADER_NO: []}
    fragment = fragments[_LEADING_HEADER_NO]
    for offset in sorted(offsets):
        if offset in headers:
            fragment = fragments[offset] = []
        fragment.append(offset)
    return fragments
