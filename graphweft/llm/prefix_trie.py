"""Build a trie of conversation prefixes to measure how many tokens prefix sharing would save.

Each turn gets a 128-bit id, a truncated SHA-256 of its role and text. A conversation's key is the
concatenation of its big-endian turn ids. Only keys and word counts are shuffled, never texts.

Spark range-partitions and sorts the keys, and each task loads its partition into adaptive radix trees, one
bounded *slice* at a time. A very common prefix or a heavily duplicated conversation is therefore spread across
many tasks. A radix tree branches on single bytes, and only depths aligned to whole turns become trie nodes.
Only *boundary nodes*, those on the path to a slice's first or last key, can also appear in other slices;
Spark merges those.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from graphweft.llm.radix_tree import Node, RadixTree, find_first_mismatch
from graphweft.llm.words import WordArray, split_batches
from graphweft.plans.frames import aggregate, skew_join, union_all
from graphweft.plans.scratch import materialize

ID_BYTES = 16

_SUM_COLUMNS = ["n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"]
_NODE_SCHEMA = pa.schema(
    {"node_id": pa.binary(), "parent_id": pa.binary(), "ends_digest": pa.binary()}
    | dict.fromkeys(
        ["depth", "conv_id", "parent_conv_id", "n_words", *_SUM_COLUMNS], pa.int64()
    )
)
# A boundary node carries its slice id, and the raw ids of the conversations ending at it instead of their digest.
_SLICED_NODE_SCHEMA = _NODE_SCHEMA.append(pa.field("slice", pa.int64())).append(
    pa.field("ends", pa.binary())
)
_ROWS_AT_ONCE = 4096


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, slice_size: int = 10_000
) -> DataFrame:
    """Return one row per distinct conversation prefix in the (conv_id, turn, role, text) rows.

    A node is a prefix of `depth` turns; its members are the conversations with that prefix. Its columns are
    `conv_id` and `parent_conv_id`, the smallest member ids of the node and its parent; `n_convs`;
    `n_children`; `n_leaves` in its subtree; `saved_tokens`, the extra words its subtree would store
    without prefix sharing; `ends_sha256`, the digest of the ascending, comma-joined ids of the
    `n_ends` members that end at it; `n_words` in its last turn; and `node_id` and `parent_id`. The root has
    depth 0 and no parent. `conv_ids` may list additional conversations; those without turns end at the root.

    Turns are ordered by `turn`, nulls first, with ties broken by turn id; a duplicate row counts as another turn.
    A null role or text is treated as empty, rows with a null conv_id are dropped, and other columns are ignored.
    With no conversations the result is empty. A task's memory must hold any one text, and about a kilobyte per turn
    of any one conversation. `slice_size` caps the conversations per radix tree and does not affect the result.
    """
    keys = _build_conversation_keys(turns, conv_ids)
    sorted_keys = (
        materialize(keys)
        .orderBy("key", "conv_id")
        .withColumn("position", monotonically_increasing_id())
    )
    slice_nodes = materialize(
        sorted_keys.mapInArrow(
            partial(_build_slices, slice_size), from_arrow_schema(_SLICED_NODE_SCHEMA)
        )
    )

    boundary_nodes = materialize(
        _merge_boundary_nodes(slice_nodes.where("slice IS NOT NULL"))
    )
    nodes = union_all(
        slice_nodes.where("slice IS NULL").select(*_NODE_SCHEMA.names), boundary_nodes
    )
    parents = boundary_nodes.selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    backfilled = skew_join(
        nodes.where("parent_conv_id IS NULL").drop("parent_conv_id"),
        parents,
        ["parent_id"],
        "left",
    )
    return union_all(nodes.where("parent_conv_id IS NOT NULL"), backfilled).selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        *(name for name in _SUM_COLUMNS if name != "n_ends"),
        "translate(hex(ends_digest), 'ABCDEF', 'abcdef') AS ends_sha256",
        "n_ends",
        "n_words",
        "node_id",
        "parent_id",
    )


def _build_conversation_keys(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return each conversation's `key` and its per-turn word counts, `sizes`."""
    valid_turns = (
        turns.where("conv_id IS NOT NULL")
        .select("conv_id", "turn", "role", "text")
        .fillna("", ["role", "text"])
    )
    hashed_turns = valid_turns.selectExpr(
        "BIGINT(conv_id) AS conv_id",
        "BIGINT(turn) AS turn",
        f"left(sha2(concat(octet_length(role), ' ', role, text), 256), {2 * ID_BYTES}) AS turn_id",
        "BINARY(text) AS text",
    )
    word_counts = hashed_turns.mapInArrow(
        _count_words, "conv_id BIGINT, turn BIGINT, turn_id STRING, n_words BIGINT"
    )
    turn_structs = word_counts.selectExpr(
        "conv_id", "struct(turn, turn_id, n_words) AS step"
    )
    if conv_ids is not None:
        turn_structs = union_all(
            turn_structs,
            conv_ids.selectExpr("BIGINT(conv_id) AS conv_id").dropna(),
            pad=True,
        )
    return aggregate(
        turn_structs, ["conv_id"], "sort_array(collect_list(step)) AS steps"
    ).selectExpr(
        "conv_id",
        "unhex(array_join(steps.turn_id, '')) AS key",
        "steps.n_words AS sizes",
    )


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge each boundary node's partial aggregates, correcting for nodes continued from an earlier slice.

    A slice counts a continued node as a new child whose text must be stored again, and the previous slice may
    have counted it as a leaf. The continued nodes of a slice form a single path from the root.

    Digests can't be merged, so the ids that end at a node are streamed through one task, one slice at a time.
    """
    with_previous = partial_nodes.selectExpr(
        "*", "lag(n_children) OVER (PARTITION BY node_id ORDER BY slice) AS n_earlier"
    )
    bottom_up_window = "OVER (PARTITION BY slice, n_earlier IS NULL ORDER BY depth DESC ROWS UNBOUNDED PRECEDING)"
    corrected = with_previous.withColumns(
        {
            "n_children": expr(
                f"n_children - INT(count(n_earlier) {bottom_up_window} > 1)"
            ),
            "n_leaves": expr(f"n_leaves - count_if(n_earlier = 0) {bottom_up_window}"),
            "saved_tokens": expr(
                f"saved_tokens + sum(if(n_earlier IS NULL, 0, n_words)) {bottom_up_window}"
            ),
        }
    )
    by_node = corrected.repartition("node_id").sortWithinPartitions("node_id", "slice")
    return by_node.mapInArrow(_merge_partial_nodes, from_arrow_schema(_NODE_SCHEMA))


@dataclass(slots=True)
class _Subtree:
    """Aggregate statistics for a radix subtree, with the per-turn word counts of one of its conversations."""

    conv_id: int
    sizes: list[int]
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0

    def absorb(self, other: "_Subtree") -> None:
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens

    def close_node(self, depth: int) -> dict:
        """Add a trie node as the subtree's root and return its statistics; its parent sees it as one child."""
        n_words = self.sizes[depth - 1] if depth else 0
        self.n_leaves = self.n_leaves or 1
        self.saved_tokens += (self.n_convs - 1) * n_words
        n_children, self.n_children = self.n_children, 1
        return {
            "depth": depth,
            "conv_id": self.conv_id,
            "n_words": n_words,
            "n_convs": self.n_convs,
            "n_children": n_children,
            "n_leaves": self.n_leaves,
            "saved_tokens": self.saved_tokens,
        }


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        yield batch.drop_columns("text").append_column(
            "n_words", pa.array(WordArray(batch["text"]).counts)
        )


def _build_slices(
    slice_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "key"):
        for rows in batched(batch.to_pylist(), slice_size):
            tree = RadixTree()
            for row in rows:
                tree.insert(row["key"], row)
            yield pa.RecordBatch.from_pylist(
                list(_iter_trie_nodes(tree, rows[0], rows[-1])), _SLICED_NODE_SCHEMA
            )


def _compute_node_stats(tree: RadixTree) -> list[tuple[Node, list[dict]]]:
    """Return each radix node in pre-order, with statistics for the trie nodes on its incoming compressed edge."""
    subtrees: dict[Node, _Subtree] = {}
    node_stats = []
    for parent, node in reversed(list(tree.top_down())):
        subtree, *others = [
            *(_Subtree(row["conv_id"], row["sizes"], n_convs=1) for row in node.values),
            *map(subtrees.pop, node.children.nodes()),
        ]
        for other in others:
            subtree.absorb(other)
        turn_depths = range(
            node.depth // ID_BYTES, parent.depth // ID_BYTES if parent else -1, -1
        )
        node_stats.append(
            (node, [subtree.close_node(depth) for depth in turn_depths][::-1])
        )
        subtrees[node] = subtree
    return node_stats[::-1]


def _iter_trie_nodes(
    tree: RadixTree, first_conv: dict, last_conv: dict
) -> Iterator[dict]:
    """Yield the trie nodes of the slice from `first_conv` to `last_conv`, with node ids and ending conversations."""
    path: list[dict] = []
    for node, trie_nodes in _compute_node_stats(tree):
        boundary_bytes = max(
            find_first_mismatch(conv["key"], node.key, 0, node.depth)
            for conv in (first_conv, last_conv)
        )
        for row in trie_nodes:
            del path[row["depth"] :]
            parent = path[-1] if path else {"node_id": b"", "slice": None}
            n_bytes = row["depth"] * ID_BYTES
            row["node_id"] = _sha256(
                parent["node_id"] + node.key[n_bytes - ID_BYTES : n_bytes]
            )[:ID_BYTES]
            row["parent_id"] = parent["node_id"] or None
            row["parent_conv_id"] = None if "slice" in parent else parent["conv_id"]

            ending_ids = (
                [b"%d" % member["conv_id"] for member in node.values]
                if n_bytes == node.depth
                else []
            )
            row["n_ends"] = len(ending_ids)
            if n_bytes <= boundary_bytes:
                row["slice"], row["ends"] = first_conv["position"], b",".join(
                    ending_ids
                )
            else:
                row["ends_digest"] = _sha256(b",".join(ending_ids))
            path.append(row)
            yield row


def _merge_partial_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_parts(parts: Iterator[dict]) -> dict:
        node = next(parts)
        digest = hashlib.sha256(node.pop("ends"))
        for part in parts:
            digest.update(
                b"," + part["ends"] if part["ends"] and node["n_ends"] else part["ends"]
            )
            node |= {name: node[name] + part[name] for name in _SUM_COLUMNS}
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
        return node | {"ends_digest": digest.digest()}

    rows = (
        row for batch in split_batches(batches, "ends") for row in batch.to_pylist()
    )
    for nodes in batched(
        (merge_parts(parts) for _, parts in groupby(rows, itemgetter("node_id"))),
        _ROWS_AT_ONCE,
    ):
        yield pa.RecordBatch.from_pylist(list(nodes), _NODE_SCHEMA)


def _sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()
