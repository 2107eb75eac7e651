"""Remove lines shared by many documents, using an index that supports incremental inserts and deletes.

A line's key is the first 128 bits of its SHA-256, computed after trimming ASCII whitespace and
lowercasing A-Z. The index has three kinds of rows:

* `document`: the line keys of each document, so that it can be deleted by id alone.
* `line`: the exact number of documents that reference each key.
* `filter`: one cuckoo filter per shard, holding the *common* keys (those referenced by at least `min_docs`).

A key is added to its filter when its count reaches the threshold and removed when the count drops below
it. Cleaning probes the filters first, so only the few candidate lines are checked against the exact counts.
Texts are never modified in place, so after a delete, cleaning again restores lines that are no longer common.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from graphweft.filesystem import TextFileStore
from graphweft.functions.sql_text import ascii_lower
from graphweft.llm.cuckoo_filter import SHARD_SHIFT, CuckooFilter, ShardedCuckooFilter
from graphweft.llm.rows import ROW_KEY, row_key_exprs
from graphweft.plans.frames import aggregate, skew_join, union_all
from graphweft.plans.scratch import (
    materialize,
    materialize_result,
    new_scratch_path,
    temporary_tables,
)
from graphweft.sources.stored import KeyedTable

MAX_BROADCAST_BYTES = 32 << 20

_FILTER_SCHEMA = "shard INT, buckets BINARY, stash BINARY, room BIGINT"
_SCHEMA = f"key BINARY, doc_id BIGINT, line_keys ARRAY<BINARY>, n_docs BIGINT, {_FILTER_SCHEMA}, kind STRING"
_SPLIT_LINES_EXPR = r"split(coalesce(text, ''), '\n')"
_WHITESPACE_LITERAL = r"' \t\n\u000B\u000C\r'"


class LineIndex:
    """Line reference counts and cuckoo filters stored under `path`. Settings are fixed at creation.

    A line is common if it has at least `min_chars` code points and occurs in at least `min_docs` documents.
    Documents are identified by id and text, so duplicate rows count once and inserts are idempotent. Each
    insert or delete is one atomic commit. A task holds one shard's filter in memory, at under five bytes
    per common key; increase `n_shards` (up to 65,536) beyond a few billion common keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_docs: int = 10,
        min_chars: int = 1,
        n_shards: int = 1024,
    ):
        if min_docs < 1 or not 1 <= n_shards <= 1 << (64 - SHARD_SHIFT):
            raise ValueError(
                "min_docs must be positive, and n_shards between 1 and 65,536."
            )
        settings = f"min_docs={min_docs}, min_chars={min_chars}, n_shards={n_shards}"
        store = TextFileStore(spark, path)
        if not store.has("_settings"):
            store.create("_settings", settings)
        elif store.read("_settings") != settings:
            raise ValueError(
                f"The index at {path} was made with {store.read('_settings')}."
            )
        self.spark = spark
        self.min_docs = min_docs
        self.min_chars = min_chars
        self.n_shards = n_shards
        self._table = KeyedTable(spark, path, _SCHEMA, ["key", "kind"], ["kind"])

    def insert(self, docs: DataFrame) -> None:
        """Index the lines of (doc_id, text) rows, skipping documents that are already indexed."""
        with temporary_tables(self.spark):
            self._insert(materialize(self._keyed(docs)))

    def delete(self, doc_ids: DataFrame) -> None:
        """Delete all documents that match these `doc_id` values (null-safe). Unknown ids are ignored."""
        docs_to_delete = self._rows("document").join(
            doc_ids.selectExpr("doc_id AS gone"), expr("doc_id <=> gone"), "left_semi"
        )
        with temporary_tables(self.spark):
            self._commit(
                materialize(docs_to_delete.select("key", "doc_id", "line_keys")), -1
            )

    def counts(self) -> DataFrame:
        """Return the exact (key, n_docs) count for every key referenced by at least one document."""
        return self._rows("line").select("key", "n_docs")

    def filters(self) -> DataFrame:
        """Return (shard, buckets, stash, room) for every shard that has ever held a common key."""
        return self._rows("filter").select("shard", "buckets", "stash", "room")

    def clean(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return (doc_id, n_lines, n_dropped, text) per row, with the currently common lines removed.

        The rows don't have to be indexed. The filters are broadcast if they total at most `max_broadcast_bytes`;
        otherwise the distinct keys are shuffled to their shards. Both strategies give the same result.
        """
        return self._clean(docs, self._keyed(docs), max_broadcast_bytes)

    def insert_and_clean(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Like `insert` followed by `clean`, but every line is hashed only once."""
        keyed_docs = materialize(self._keyed(docs))
        with temporary_tables(self.spark):
            self._insert(keyed_docs)
        return self._clean(docs, keyed_docs, max_broadcast_bytes)

    def _rows(self, kind: str, keys: DataFrame | None = None) -> DataFrame:
        lookup_keys = (
            None if keys is None else keys.select("key", lit(kind).alias("kind"))
        )
        return self._table.read(lookup_keys, col("kind") == kind)

    def _keyed(self, docs: DataFrame) -> DataFrame:
        """Compute each row's `line_keys` in line order, with null for lines shorter than `min_chars`."""
        digest_expr = f"substring(unhex(sha2({ascii_lower('line')}, 256)), 1, 16)"
        trimmed_lines_expr = f"transform({_SPLIT_LINES_EXPR}, line -> btrim(line, {_WHITESPACE_LITERAL}))"
        keys_expr = f"transform({trimmed_lines_expr}, line -> if(length(line) >= {self.min_chars}, {digest_expr}, NULL))"
        return docs.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id",
            *row_key_exprs(),
            f"{keys_expr} AS line_keys",
        )

    def _with_shard(self, keys: DataFrame) -> DataFrame:
        shard_expr = (
            f"INT(shiftrightunsigned(hash, {SHARD_SHIFT}) % {self.n_shards}) AS shard"
        )
        return keys.selectExpr("*", "xxhash64(key) AS hash").selectExpr("*", shard_expr)

    def _insert(self, keyed_docs: DataFrame) -> None:
        # Deduplicate as strings: array_distinct hashes strings but compares binary values pairwise.
        documents = keyed_docs.selectExpr(
            "BINARY(concat_ws(' ', row_id, row_hash)) AS key",
            "doc_id",
            "array_distinct(transform(array_compact(line_keys), key -> STRING(key))) AS line_keys",
        ).withColumn("line_keys", col("line_keys").cast("array<binary>"))
        self._commit(
            materialize(
                documents.distinct().join(self._rows("document"), "key", "left_anti")
            ),
            +1,
        )

    def _commit(self, documents: DataFrame, sign: int) -> None:
        """Add (+1) or remove (-1) documents and update the affected counts and filters in a single upsert."""
        deltas = aggregate(
            documents.selectExpr("explode(line_keys) AS key"),
            ["key"],
            f"{sign} * count(*) AS step",
        )
        previous_counts = self._rows("line", deltas).selectExpr(
            "key", "n_docs AS n_before"
        )
        counts = materialize(
            deltas.join(previous_counts, "key", "left")
            .fillna(0)
            .selectExpr("key", "n_before", "n_before + step AS n_docs")
        )
        changes = union_all(
            documents.selectExpr(
                "*", f"{max(sign, 0)}L AS n_docs", "'document' AS kind"
            ),
            counts.selectExpr("key", "n_docs", "'line' AS kind"),
            self._changed_filters(counts, sign).selectExpr(
                "*", "BINARY(STRING(shard)) AS key", "'filter' AS kind"
            ),
            pad=True,
        )
        self._table.upsert(changes, delete_when="n_docs <=> 0")

    def _changed_filters(self, counts: DataFrame, sign: int) -> DataFrame:
        """Return updated filters for the shards in which a count crosses the `min_docs` threshold.

        Fingerprints can't be rehashed into a larger filter, so a full filter is rebuilt from the exact counts.
        """
        threshold_crossings = counts.where(
            f"(n_before >= {self.min_docs}) != (n_docs >= {self.min_docs})"
        )
        updates = materialize(
            self._with_shard(threshold_crossings).select("shard", "hash")
        )
        affected_filters = materialize(
            self.filters().join(
                aggregate(updates, ["shard"], f"{sign} * count(*) AS growth"), "shard"
            )
        )
        full_filters = affected_filters.where("growth > room")
        if not full_filters.isEmpty():
            common_keys = self._with_shard(
                self.counts().where(f"n_docs >= {self.min_docs}")
            )
            updates = union_all(
                updates,
                common_keys.join(full_filters, "shard", "left_semi").select(
                    "shard", "hash"
                ),
            )
        reusable_filters = affected_filters.where("growth <= room").groupBy("shard")
        return (
            updates.groupBy("shard")
            .cogroup(reusable_filters)
            .applyInArrow(partial(_update_filter, sign), _FILTER_SCHEMA)
        )

    def _clean(
        self, docs: DataFrame, keyed_docs: DataFrame, max_broadcast_bytes: int
    ) -> DataFrame:
        def find_common_lines() -> DataFrame:
            lines = keyed_docs.selectExpr(
                *ROW_KEY, "posexplode_outer(line_keys) AS (line_no, key)"
            ).where("key IS NOT NULL")
            candidates = materialize(self._passing_filters(lines, max_broadcast_bytes))
            common_keys = self._rows("line", candidates.select("key").distinct()).where(
                f"n_docs >= {self.min_docs}"
            )
            common_lines = skew_join(
                candidates, materialize(common_keys.select("key")), ["key"], "left_semi"
            )
            return aggregate(common_lines, ROW_KEY, "collect_set(line_no) AS dropped")

        dropped_lines = materialize_result(self.spark, find_common_lines)
        texts = docs.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "text", *row_key_exprs()
        )
        cleaned_text_expr = r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n]), '\n')"
        return (
            texts.join(dropped_lines, ROW_KEY, "left")
            .selectExpr("*", f"explode(array({_SPLIT_LINES_EXPR})) AS lines")
            .selectExpr(
                "doc_id",
                "BIGINT(size(lines)) AS n_lines",
                "BIGINT(coalesce(array_size(dropped), 0)) AS n_dropped",
                f"if(dropped IS NULL, coalesce(text, ''), {cleaned_text_expr}) AS text",
            )
        )

    def _passing_filters(self, lines: DataFrame, max_broadcast_bytes: int) -> DataFrame:
        filters = materialize(self.filters())
        (n_bytes,) = filters.selectExpr(
            "coalesce(sum(length(buckets) + length(stash)), 0)"
        ).first()
        if n_bytes <= max_broadcast_bytes:
            probe = partial(
                _probe_batches,
                self.spark.sparkContext.broadcast(filters.toArrow()),
                self.n_shards,
            )
            hashed_lines = lines.selectExpr("*", "xxhash64(key) AS hash")
            return hashed_lines.mapInArrow(probe, hashed_lines.schema).drop("hash")
        keys = self._with_shard(lines.select("key").distinct())
        # Sort each shard's filter row before its keys so that the keys can be probed in one streaming pass.
        filters_and_keys = union_all(filters.drop("room"), keys, pad=True).repartition(
            "shard"
        )
        candidate_keys = filters_and_keys.sortWithinPartitions(
            "shard", isnull("buckets")
        ).mapInArrow(partial(_probe_shards, self.n_shards), "key BINARY")
        return skew_join(lines, materialize(candidate_keys), ["key"], "left_semi")


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, path: str | None = None
) -> DataFrame:
    """Insert documents into the index at `path` (or a new index) and clean them as `LineIndex.clean` does.

    Text is split on line feeds, so a null or empty text is one empty line. Every occurrence of a common line
    is dropped, including the first, so no tie-breaking is needed. A key repeated within a document counts
    once. Duplicate rows also count once, but each produces an output row. Null ids are preserved, other
    columns are ignored, and empty input gives empty output. Texts are never truncated, so each must fit in
    a task's memory.
    """
    spark = docs.sparkSession
    return LineIndex(
        spark, path or new_scratch_path(spark, "lines"), min_docs, min_chars
    ).insert_and_clean(docs)


def _deserialize_filters(rows: pa.Table | pa.RecordBatch) -> dict[int, CuckooFilter]:
    return {
        row["shard"]: CuckooFilter.from_bytes(row["buckets"], row["stash"])
        for row in rows.to_pylist()
    }


def _update_filter(sign: int, moves: pa.Table, stored: pa.Table) -> pa.Table:
    hashes = moves.sort_by("hash")["hash"].to_numpy()
    (cuckoo_filter,) = _deserialize_filters(stored).values() or [
        CuckooFilter.with_room_for(len(hashes))
    ]
    (cuckoo_filter.insert if sign > 0 else cuckoo_filter.delete)(hashes)
    buckets, stash = cuckoo_filter.to_bytes()
    return pa.table(
        {
            "shard": moves["shard"][:1],
            "buckets": [buckets],
            "stash": [stash],
            "room": [cuckoo_filter.room],
        }
    )


def _probe_batches(
    filters: Broadcast, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sharded_filter = ShardedCuckooFilter(_deserialize_filters(filters.value), n_shards)
    for batch in batches:
        yield batch.filter(sharded_filter.contains(batch["hash"].to_numpy()))


def _probe_shards(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filters: dict[int, CuckooFilter] = {}
    for batch in batches:
        filters = dict(list(filters.items())[-1:]) | _deserialize_filters(
            batch.filter(batch["buckets"].is_valid())
        )
        keys = batch.filter(batch["buckets"].is_null())
        yield keys.select(["key"]).filter(
            ShardedCuckooFilter(filters, n_shards).contains(keys["hash"].to_numpy())
        )
