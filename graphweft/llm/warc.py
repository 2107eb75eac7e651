"""Deduplicated WARC archives: each payload is stored once, and duplicate captures become revisit records.

Only headers are shuffled by payload digest. Payloads flow from the scan to the archive, with at most
one shuffle by page when the revisit table is too large for Spark to broadcast.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.pandas.types import from_arrow_schema

from graphweft.llm.warc_records import parse_records, render_record
from graphweft.llm.warc_sink import check_write_complete, write_members
from graphweft.llm.words import split_batches
from graphweft.plans.frames import aggregate, skew_join, union_all
from graphweft.plans.scratch import materialize, materialize_measured, temporary_tables

# WARC expects SHA-1, but it has known collisions, so duplicates must also match on SHA-256.
_DIGEST_COLUMNS = ["sha1", "sha256"]
_CAPTURE_COLUMNS = ["page", *_DIGEST_COLUMNS]
_RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {"payload": pa.binary(), "http_head": pa.binary(), "block_type": pa.string()}
)
_BATCH_ROWS, _BATCH_BYTES = 5000, 4 << 20
_IS_GZIP_EXPR = "endswith(_metadata.file_name, '.gz')"
# Spark splits the stream on this delimiter. It is restored before parsing, so payloads may safely contain it.
_RECORD_DELIMITER = "WARC/1."
_RECORDS_PER_FILE = 20_000


def write_archives(
    pages: DataFrame,
    path: str,
    min_bytes: int = 0,
    records_per_file: int = _RECORDS_PER_FILE,
    date: datetime | None = None,
) -> None:
    """Write one record per (page_id, url, html) row to `.warc.gz` files in the new directory `path`.

    Among pages with identical payloads of at least `min_bytes`, the one with the largest page_id is
    written as the response and the others as revisits. Null IDs rank lowest, and ties go to the larger
    url. If that row is itself duplicated, one copy is the response and the rest are revisits. A null
    html is written as an empty payload, a null url as `about:blank`, and whitespace in a url is
    percent-encoded. Pages are never split or truncated, so each must fit in a task's memory.
    """
    captures = pages.selectExpr(
        "struct(CAST(page_id AS BIGINT) AS page_id, url) AS page",
        "coalesce(CAST(html AS BINARY), X'') AS payload",
    )
    _write_captures(captures, path, min_bytes, records_per_file, date)


def _write_captures(
    captures: DataFrame,
    path: str,
    min_bytes: int,
    records_per_file: int,
    date: datetime | None,
) -> None:
    """Deduplicate and write (page, payload) rows; `page` is a struct of capture metadata with the page ID first."""
    if records_per_file < 1:
        raise ValueError("An archive holds at least one record.")
    spark = captures.sparkSession
    captures = captures.selectExpr(
        "*",
        "CAST(length(payload) AS BIGINT) AS payload_bytes",
        "unhex(sha1(payload)) AS sha1",
        "unhex(sha2(payload, 256)) AS sha256",
    )
    # Derive the response ID from the digest so revisits can compute it too. The salt makes it unique per write.
    response_id = _as_uuid(f"md5(concat(X'{uuid.uuid4().hex}', sha256))")
    with temporary_tables(spark):
        duplicates, has_repeated_rows = materialize_measured(
            _find_duplicate_captures(
                captures.drop("payload").where(f"payload_bytes >= {min_bytes}")
            ),
            "bool_or(page = original)",
        )
        responses = captures.join(duplicates, _CAPTURE_COLUMNS, "left_anti")
        if has_repeated_rows:
            repeated_originals = captures.join(
                duplicates.where("page = original"), _CAPTURE_COLUMNS, "left_semi"
            )
            responses = union_all(
                responses, repeated_originals.dropDuplicates(_CAPTURE_COLUMNS)
            )
        revisits = duplicates.selectExpr(
            "*", "explode(sequence(1, n_revisits)) AS copy"
        )
        records = union_all(
            responses.selectExpr(
                "*",
                f"if(payload_bytes >= {min_bytes}, {response_id}, uuid()) AS record_id",
            ),
            revisits.selectExpr(
                "*", "uuid() AS record_id", f"{response_id} AS original_id"
            ),
            pad=True,
        )
        timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        write_members(
            records, partial(_render_batches, timestamp), path, records_per_file
        )


def read_records(
    spark: SparkSession, path: str, with_payloads: bool = False
) -> DataFrame:
    """Read the response and revisit records under `path`.

    A `.gz` file of any size is streamed record by record in a single task. Other files are read whole,
    because an input split could start inside a payload that looks like a record. Fails if `path` itself
    is a directory that `write_archives` has not finished writing.
    """
    check_write_complete(spark, path)
    schema = (
        pa.unify_schemas([_RECORD_SCHEMA, _BLOCK_SCHEMA])
        if with_payloads
        else _RECORD_SCHEMA
    )
    gzip_chunks = spark.read.text(
        path, lineSep=_RECORD_DELIMITER, recursiveFileLookup=True
    ).where(_IS_GZIP_EXPR)
    whole_files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).where(
        f"NOT {_IS_GZIP_EXPR}"
    )
    chunks = union_all(
        gzip_chunks.selectExpr(
            "_metadata.file_path AS file", "CAST(value AS BINARY) AS piece"
        ),
        whole_files.selectExpr("path AS file", "content AS piece"),
    )
    return chunks.mapInArrow(partial(_parse_files, schema), from_arrow_schema(schema))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit with its response's payload size, payload (if loaded) and page ID as `refers_to`.

    A revisit with no `original_id` is matched by payload digest to the response with the largest page_id.
    Unmatched revisits keep nulls. A revisit without its own HTTP headers inherits the response's.
    """
    records = materialize(records)
    inherited_columns = [
        name
        for name in ("payload_bytes", *_BLOCK_SCHEMA.names)
        if name in records.columns
    ]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    original_ids_by_digest = aggregate(
        responses,
        ["payload_digest"],
        "max(struct(page_id, record_id)).record_id AS original_id",
    )
    unlinked_revisits = revisits.where("original_id IS NULL").drop("original_id")
    linked_revisits = union_all(
        revisits.where("original_id IS NOT NULL"),
        skew_join(
            unlinked_revisits, original_ids_by_digest, ["payload_digest"], "left"
        ),
    )
    originals = responses.selectExpr(
        "record_id AS original_id",
        "page_id AS refers_to",
        f"struct({', '.join(inherited_columns)}) AS original",
    )
    resolved = skew_join(
        linked_revisits,
        originals.dropDuplicates(["original_id"]),
        ["original_id"],
        "left",
    )
    filled = resolved.withColumns(
        {name: coalesce(name, f"original.{name}") for name in inherited_columns}
    )
    return union_all(responses, filled.drop("original"), pad=True)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 0
) -> None:
    """Merge the archives under `source` into new archives under `target`, deduplicated by payload.

    Records get new WARC headers but keep their capture date, HTTP status and HTTP headers.
    Fails if a revisit's response is missing from `source`.
    """
    with temporary_tables(spark):
        records = resolve_revisits(read_records(spark, source, with_payloads=True))
        payload_expr = "coalesce(payload, raise_error(concat('No response for the revisit ', record_id)))"
        page_expr = "struct(page_id, url, date, http_head, block_type) AS page"
        _write_captures(
            records.selectExpr(page_expr, f"{payload_expr} AS payload"),
            target,
            min_bytes,
            _RECORDS_PER_FILE,
            None,
        )


def _find_duplicate_captures(headers: DataFrame) -> DataFrame:
    """Return the captures to write as revisits, with their `original` page and revisit count."""
    capture_counts = materialize(
        aggregate(headers, [*_CAPTURE_COLUMNS, "payload_bytes"], "count(*) AS n_rows")
    )
    digest_groups = aggregate(
        capture_counts,
        _DIGEST_COLUMNS,
        "max(page) AS original",
        "sum(n_rows) AS n_captures",
    )
    return (
        skew_join(
            capture_counts, digest_groups.where("n_captures > 1"), _DIGEST_COLUMNS
        )
        .withColumn("n_revisits", expr("n_rows - int(page = original)"))
        .where("n_revisits > 0")
        .drop("n_rows", "n_captures")
    )


def _as_uuid(md5_expr: str) -> str:
    return f"regexp_replace({md5_expr}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '$1-$2-3$3-8$4-$5')"


def _render_batches(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[bytes]]:
    for batch in split_batches(batches, "payload"):
        yield [render_record(record, date) for record in batch.to_pylist()]


def _parse_files(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    rows = (
        row for batch in split_batches(batches, "piece") for row in batch.to_pylist()
    )
    for _, file_rows in groupby(rows, itemgetter("file")):
        chunks = (
            _RECORD_DELIMITER.encode() + row["piece"] if i else row["piece"]
            for i, row in enumerate(file_rows)
        )
        for record in parse_records(chunks):
            records.append(record)
            n_bytes += record.get("payload_bytes", 0)
            if len(records) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, n_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, schema)
