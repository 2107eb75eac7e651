"""A sink for `.warc.gz` files, since none of Spark's built-in sinks can produce that extension.

Archives are committed in two phases, both on the executors. Each task attempt writes uniquely named staging files
and returns their names, and Spark keeps the output of exactly one successful attempt. A second job then moves those
files into place, so failed, killed and speculative attempts leave nothing in the output. The driver makes a small,
constant number of filesystem calls regardless of the number of archives.
"""

import uuid
import warnings
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain, islice
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from graphweft.filesystem import TextFileStore, resolve_hadoop_path
from graphweft.llm.warc_records import compress_gzip_member
from graphweft.plans.scratch import materialize, temporary_tables

# Serializes a task's rows into gzip members, yielded in lists of bounded size.
Renderer = Callable[[Iterator[pa.RecordBatch]], Iterator[list[bytes]]]

_STAGING_DIR = "_drafts"
_STARTED_MARKER = f"{_STAGING_DIR}/started"
_FILE_NAME_SCHEMA = "name STRING"
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 1 << 20


def write_members(
    records: DataFrame, render: Renderer, path: str, records_per_file: int
) -> None:
    """Serialize `records` with `render` and write them to archives in the new directory `path`.

    If the executors can't access the directory through Arrow, this warns and falls back to Spark's text sink,
    which writes the same archives but requires the driver to rename them.
    """
    spark = records.sparkSession
    filesystem, output_dir = resolve_hadoop_path(spark, path)
    if filesystem.exists(output_dir):
        raise FileExistsError(f"{path} exists already.")
    staging_dir = output_dir.suffix(f"/{_STAGING_DIR}")
    filesystem.mkdirs(staging_dir)
    TextFileStore(spark, path).create(_STARTED_MARKER, "")

    scheme, _, location = (
        filesystem.makeQualified(output_dir).toUri().toASCIIString().partition(":")
    )
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}"
    (access_error,) = (
        spark.range(1, numPartitions=1)
        .mapInArrow(partial(_probe_arrow_access, uri), "obstacle STRING")
        .first()
    )
    if access_error:
        warnings.warn(
            f"Tasks can't open {path} ({access_error}), so the driver renames every archive.",
            stacklevel=2,
        )
        _write_as_text(records, render, path, records_per_file)
    else:
        with temporary_tables(spark):
            staged_files = materialize(
                records.mapInArrow(
                    partial(_write_staged_files, render, uri, records_per_file),
                    _FILE_NAME_SCHEMA,
                )
            )
            staged_files.mapInArrow(
                partial(_commit_staged_files, uri), _FILE_NAME_SCHEMA
            ).write.save(format="noop", mode="append")
    filesystem.delete(staging_dir, True)
    TextFileStore(spark, path).create("_SUCCESS", "")


def check_write_complete(spark: SparkSession, path: str) -> None:
    """Raise ValueError if the job writing to `path` is still running or was interrupted."""
    if TextFileStore(spark, path).has(_STARTED_MARKER):
        raise ValueError(
            f"The archives in {path} are incomplete: the job that writes them hasn't finished."
        )


def _probe_arrow_access(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check that Arrow can see the marker file the driver created via Hadoop; yield the error or an empty string."""
    for _ in batches:
        try:
            filesystem, output_dir = FileSystem.from_uri(uri)
            access_error = (
                ""
                if filesystem.get_file_info(f"{output_dir}/{_STARTED_MARKER}").is_file
                else "no such folder"
            )
        except (OSError, pa.ArrowException) as error:
            access_error = repr(error)
        yield pa.record_batch({"obstacle": [access_error]})


def _write_staged_files(
    render: Renderer, uri: str, records_per_file: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, output_dir = FileSystem.from_uri(uri)
    stem = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
    members = chain.from_iterable(render(batches))
    for file_index, first_member in enumerate(members):
        name = f"{stem}-{file_index:05d}.warc.gz"
        staged_path = f"{output_dir}/{_STAGING_DIR}/{name}"
        with filesystem.open_output_stream(
            staged_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            stream.writelines(
                chain([first_member], islice(members, records_per_file - 1))
            )
        yield pa.record_batch({"name": [name]})


def _commit_staged_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move staged files into the output directory, skipping any already moved by another task attempt."""
    filesystem, output_dir = FileSystem.from_uri(uri)
    for batch in batches:
        for name in batch["name"].to_pylist():
            try:
                filesystem.move(
                    f"{output_dir}/{_STAGING_DIR}/{name}", f"{output_dir}/{name}"
                )
            except OSError:
                if not filesystem.get_file_info(f"{output_dir}/{name}").is_file:
                    raise
        yield batch


def _write_as_text(
    records: DataFrame, render: Renderer, path: str, records_per_file: int
) -> None:
    lines = records.mapInArrow(
        partial(_render_text_sink_lines, render), "member BINARY"
    ).selectExpr("CAST(member AS STRING)")
    options = {
        "maxRecordsPerFile": records_per_file,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    lines.write.mode("append").options(**options).text(
        path, compression="none", lineSep="\0"
    )
    filesystem, output_dir = resolve_hadoop_path(records.sparkSession, path)

    def rename_to_warc(status: Any) -> None:
        stem, _, extension = status.getPath().getName().rpartition(".")
        if extension == "txt" and not filesystem.rename(
            status.getPath(), output_dir.suffix(f"/{stem}.warc.gz")
        ):
            raise OSError(f"Could not rename {stem}.txt in {path}.")

    with ThreadPoolExecutor() as pool:
        list(pool.map(rename_to_warc, filesystem.listStatus(output_dir)))


def _render_text_sink_lines(
    render: Renderer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Strip each gzip member's trailing zero byte, which the text sink restores as the line separator.

    This is the most significant byte of the record's uncompressed length. If it is nonzero, an empty
    member is appended first so that the output still ends in a zero byte.
    """
    for members in render(batches):
        lines = [
            (member + compress_gzip_member(b"") if member[-1] else member)[:-1]
            for member in members
        ]
        yield pa.record_batch({"member": pa.array(lines, pa.binary())})
