"""Exact deduplication as a stateful streaming query with no state expiry.

Submitted documents are appended to a content log, which a streaming query reads. Its state is stored
in RocksDB and keyed by digest. For each digest it retains the document count, the highest-priority
document so far, and the anchor: the id of the first document and its location in the log. A later
document with the same digest is a duplicate candidate, and its full bytes are compared with the
anchor's. Every micro-batch emits its documents' deduplication results from that state.

Texts are equal if they are identical after removing ASCII whitespace; null is treated as empty. A text
of any length is compared in full and must fit in a task's memory.
"""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, current_timestamp

from graphweft.filesystem import resolve_hadoop_path
from graphweft.llm.words import WHITESPACE_CHARS
from graphweft.plans.frames import (
    aggregate,
    get_shuffle_partitions,
    skew_join,
    union_all,
)
from graphweft.plans.scratch import (
    materialize_in_session,
    materialize,
    materialize_measured,
    new_scratch_path,
)
from graphweft.sources.stored import StoredTable
from graphweft.sources.tables import file_stream_reader
from graphweft.streaming.runner import (
    DEFAULT_TRIGGER_SECONDS,
    StreamJob,
    batch_token,
    start_query,
)
from graphweft.streaming.state import with_rocksdb_state_store

_HEADER_SCHEMA = "doc_id BIGINT, digest BINARY, n_code_points BIGINT, segment STRING"
_LOCATOR_COLUMNS = ["segment", "file", "row"]
_LOCATOR_EXPRS = ["_metadata.file_name AS file", "_metadata.row_index AS row"]
_CONTENT_KEY = ["digest", "salt", "bytes"]
# The row with the maximum value is kept: most code points, then smallest id, nulls last.
_PRIORITY_EXPR = "struct(n_code_points, ~doc_id AS inverted_id, file, row)"
_SEEN_SCHEMA = (
    f"{_HEADER_SCHEMA}, file STRING, row BIGINT, batch_id BIGINT, variant STRING, group_size BIGINT, "
    "best STRUCT<n_code_points: BIGINT, inverted_id: BIGINT, file: STRING, row: BIGINT>"
)
_DEDUP_RESULT_EXPRS = [
    "doc_id",
    "~best.inverted_id AS keep_id",
    "group_size",
    "file = best.file AND row = best.row AS kept",
    "digest",
    *_LOCATOR_COLUMNS,
]
_TASKS_PER_SEGMENT = 8


class ExactDeduplicator:
    """A streaming deduplicator that stores its content log, checkpoint and results under `path`.

    `digest_bytes` truncates the SHA-256 digest. That reduces the state size and never changes the
    groups, because documents with colliding digests are regrouped by their bytes.
    """

    def __init__(self, spark: SparkSession, path: str, digest_bytes: int = 32):
        self.spark = spark
        self.digest_bytes = digest_bytes
        self._log, self._layout, self._checkpoint = (
            f"{path}/{name}" for name in ("content", "layout", "checkpoint")
        )
        self._seen = StoredTable(spark, f"{path}/seen", _SEEN_SCHEMA)

    def submit(self, docs: DataFrame, rows_per_file: int = 0) -> int:
        """Append documents to the log and return the number of new files; `rows_per_file=0` means no limit.

        All columns are preserved, and the schema must be the same for every submission.
        """
        submission_id = uuid.uuid4().hex[-16:]
        entries = docs.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id",
            f"substring(unhex(sha2({_strip_whitespace('text')}, 256)), 1, {self.digest_bytes}) AS digest",
            "CAST(length(coalesce(text, '')) AS BIGINT) AS n_code_points",
            "struct(*) AS document",
            f"concat('{submission_id}-', spark_partition_id() DIV {_TASKS_PER_SEGMENT}) AS segment",
        )
        entries.limit(0).write.parquet(self._layout, mode="ignore")
        writer = entries.write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(
            self._log, mode="append", partitionBy="segment", compression="zstd"
        )
        filesystem, output_glob = resolve_hadoop_path(
            self.spark, f"{self._log}/segment={submission_id}-*/part-*"
        )
        return len(filesystem.globStatus(output_glob))

    def start(
        self,
        interval: float | None = DEFAULT_TRIGGER_SECONDS,
        max_files: int | None = None,
    ) -> StreamJob:
        """Start streaming the log; requires a prior `submit`. `interval=None` processes available data and stops."""
        reader = file_stream_reader(self.spark).schema(_HEADER_SCHEMA)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        input_stream = reader.parquet(self._log).selectExpr("*", *_LOCATOR_EXPRS)
        # Partial aggregation runs within each task first, so a hot digest reaches its state once per task.
        state = aggregate(
            input_stream.withColumn("seen_at", current_timestamp()),
            ["digest"],
            f"min(struct(seen_at, doc_id, {', '.join(_LOCATOR_COLUMNS)})) AS anchor",
            f"max({_PRIORITY_EXPR}) AS best",
            "count(*) AS group_size",
        )
        combined_stream = with_rocksdb_state_store(
            union_all(state, input_stream, pad=True)
        )
        return StreamJob(
            [
                start_query(
                    combined_stream, self._record, self._checkpoint, interval, "update"
                )
            ],
            self.verdicts,
        )

    def emitted(self) -> DataFrame:
        """Return each document's result as emitted in micro-batch `batch_id`, with the columns of `verdicts`.

        `is_collision` marks a document whose bytes differ from its anchor's, which invalidates its result.
        """
        return self._seen.read().selectExpr(
            *_DEDUP_RESULT_EXPRS, "batch_id", "variant != '' AS is_collision"
        )

    def verdicts(self) -> DataFrame:
        """Return (doc_id, keep_id, group_size, kept, digest) and a locator per document, from its digest's latest state.

        Among duplicates, the one with the most code points is kept, then the smallest doc_id, nulls last.
        Exactly one row per group is `kept`, even if that row was submitted several times.
        """
        seen = self._seen.read()
        group_key = ["digest", "variant"]
        states = aggregate(
            seen.where("group_size > 1"),
            group_key,
            "max(struct(group_size, best)) AS state",
        )
        colliding_digests = seen.where("variant != ''").select("digest").distinct()
        if not colliding_digests.isEmpty():
            recomputed_state_expr = f"struct(count(*) AS group_size, max({_PRIORITY_EXPR}) AS best) AS state"
            states = union_all(
                states.join(colliding_digests, "digest", "left_anti"),
                aggregate(
                    skew_join(seen, colliding_digests, ["digest"], "left_semi"),
                    group_key,
                    recomputed_state_expr,
                ),
            )
        latest_columns = {
            name: coalesce(f"state.{name}", name) for name in ("group_size", "best")
        }
        return (
            skew_join(seen, states, group_key, "left")
            .withColumns(latest_columns)
            .selectExpr(*_DEDUP_RESULT_EXPRS)
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated documents as they were submitted."""
        return self._fetch(self.verdicts().where("kept")).select("document.*")

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's results. `variant` is empty unless a document's bytes differ from its anchor's."""
        batch_df = materialize_in_session(batch, self.spark)
        state_columns = ["anchor", "best", "group_size"]
        states = batch_df.where("anchor IS NOT NULL").select("digest", *state_columns)
        docs_with_state = materialize(
            skew_join(
                batch_df.where("anchor IS NULL").drop(*state_columns),
                states,
                ["digest"],
            )
        )
        collisions = self._collisions(
            docs_with_state.where("file != anchor.file OR row != anchor.row")
        )
        results = docs_with_state.join(collisions, _LOCATOR_COLUMNS, "left").fillna(
            {"variant": ""}
        )
        self._seen.append(
            results.selectExpr("*", f"{batch_id}L AS batch_id"),
            batch_token(batch, batch_id),
        )

    def _collisions(self, candidates: DataFrame) -> DataFrame:
        """Return the locator and `variant` of each duplicate candidate whose bytes differ from its anchor's.

        Candidates and anchors are grouped by their full bytes, with map-side partial aggregation. Candidates
        are salted by file and the anchor is replicated to each salt, so a hot digest spreads over all tasks.
        The candidates are read again only if there is a collision.
        """
        salt_expr = (
            f"pmod(xxhash64(file), {get_shuffle_partitions(self.spark)}) AS salt"
        )
        content_expr = f"{_strip_whitespace('document.text')} AS bytes"
        candidate_contents = self._fetch(candidates).selectExpr(
            *_LOCATOR_COLUMNS, "digest", salt_expr, content_expr
        )
        anchors = self._fetch(candidates.select("anchor.*")).selectExpr(
            "digest", content_expr, "true AS is_anchor"
        )
        salted_anchors = anchors.join(
            candidates.selectExpr("digest", salt_expr).distinct(), "digest"
        )
        content_groups = aggregate(
            union_all(candidate_contents, salted_anchors, pad=True),
            _CONTENT_KEY,
            "count(is_anchor) AS n_anchors",
        )
        mismatches, n_mismatches = materialize_measured(
            content_groups.where("n_anchors = 0")
        )
        collisions = (
            skew_join(candidate_contents, mismatches, _CONTENT_KEY)
            if n_mismatches
            else candidate_contents.limit(0)
        )
        return collisions.selectExpr(*_LOCATOR_COLUMNS, "concat('=', bytes) AS variant")

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Read the log entry at each locator.

        Locators are packed into bitmasks, one bit per row. While these are small enough for Spark to broadcast,
        no document is shuffled, and dynamic partition pruning reads only the referenced segments.
        """
        blocks = locators.selectExpr(
            "*", "row DIV 64 AS block", "shiftleft(1L, int(row % 64)) AS bit"
        )
        masks = materialize(
            aggregate(blocks, ["segment", "file", "block"], "bit_or(bit) AS mask")
        )
        log = self.spark.read.schema(
            self.spark.read.parquet(self._layout).schema
        ).parquet(self._log)
        entries = log.selectExpr(
            "segment", *_LOCATOR_EXPRS, "digest", "document"
        ).selectExpr("*", "row DIV 64 AS block")
        # Spark applies dynamic partition pruning only if the other side of the join has a filter.
        entries_with_masks = entries.join(
            masks.where("mask != 0"), ["segment", "file", "block"]
        )
        return entries_with_masks.where("getbit(mask, int(row % 64)) = 1").drop(
            "block", "mask"
        )


def deduplicate(
    docs: DataFrame, path: str | None = None, n_batches: int = 1
) -> ExactDeduplicator:
    """Stream `docs` in about `n_batches` micro-batches through the deduplicator at `path`, or a new one."""
    spark = docs.sparkSession
    deduplicator = ExactDeduplicator(
        spark, path or new_scratch_path(spark, "exact-dedup")
    )
    n_files = deduplicator.submit(
        docs, math.ceil(docs.count() / n_batches) if n_batches > 1 else 0
    )
    deduplicator.start(interval=None, max_files=round(n_files / n_batches) or 1).wait()
    return deduplicator


def _strip_whitespace(text_expr: str) -> str:
    return f"regexp_replace(coalesce({text_expr}, ''), r'[{WHITESPACE_CHARS}]+', '')"
