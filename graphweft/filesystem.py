"""Path utilities for the session's configured Hadoop-compatible file system."""

from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` JVM objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def get_directory_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of `path` below the file system root, or that of its parent directory if it is a file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).depth() - int(
        filesystem.isFile(hadoop_path)
    )


def list_hidden_paths(spark: SparkSession, path: str) -> list[str]:
    """List the files and directories under `path` that Spark's readers skip (names starting with `_` or `.`)."""
    filesystem, level_glob = resolve_hadoop_path(spark, path)
    hidden_paths: list[str] = []
    while len(filesystem.globStatus(level_glob.suffix("/*")) or []):
        matches = (
            status.getPath().toString()
            for status in filesystem.globStatus(level_glob.suffix("/[_.]*"))
        )
        hidden_prefixes = tuple(f"{name}/" for name in hidden_paths)
        hidden_paths += [
            name for name in matches if not name.startswith(hidden_prefixes)
        ]
        level_glob = level_glob.suffix("/*")
    return hidden_paths


class TextFileStore:
    """Reads and writes small text files relative to a base directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._filesystem, self._location = resolve_hadoop_path(spark, path)

    def has(self, name: str) -> bool:
        """Return whether the file exists."""
        return self._filesystem.exists(self._location.suffix(f"/{name}"))

    def read(self, name: str) -> str:
        """Return the file's contents as a string."""
        with closing(
            self._filesystem.open(self._location.suffix(f"/{name}"))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, text: str, overwrite: bool = False) -> None:
        """Write a file, failing if it already exists unless `overwrite` is set."""
        with closing(
            self._filesystem.create(self._location.suffix(f"/{name}"), overwrite)
        ) as stream:
            stream.write(bytearray(text.encode()))
