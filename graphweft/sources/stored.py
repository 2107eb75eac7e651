"""Persistent result tables that jobs update incrementally across runs.

Each write goes to a new subdirectory and is committed once Spark writes its `_SUCCESS` marker. As a
result, an interrupted job leaves the table unchanged, write cost is proportional to the change, and
existing files are never deleted. Concurrent writers to the same table are not supported.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from graphweft.plans.frames import create_empty_table, find_missing_rows
from graphweft.sources.commits import CommitLog, TableManifest, commit_dir_name

COMPACTION_THRESHOLD = 16
_MAX_RETAINED_TOKENS = 16


class StoredTable:
    """A file-based table that supports appends and full overwrites.

    Compaction is tiered: every `merge_every` commits in a tier are merged into one commit in the next.
    Read and write amplification are therefore logarithmic in the number of writes. With
    `merge_every=None`, automatic compaction is disabled and each appended row is written only once.
    """

    file_options: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        merge_every: int | None = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.merge_every = merge_every
        self.columns = StructType.fromDDL(schema).names

    @staticmethod
    def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table at `path` with `df` and return the stored rows."""
        schema = ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
        return StoredTable(df.sparkSession, path, schema, partition_by).replace(df)

    @staticmethod
    def load(spark: SparkSession, path: str) -> DataFrame:
        """Read the latest snapshot that `save` wrote to `path`."""
        snapshot = CommitLog(spark, path).contents.snapshot
        if not snapshot:
            raise FileNotFoundError(f"No table has been saved at {path}.")
        return spark.read.parquet(f"{path}/{commit_dir_name(*snapshot)}")

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether the table at `path` has at least one committed write."""
        return bool(CommitLog(spark, path).contents.live)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self._combine(self._log().contents.live)

    def append(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Append `df` and return its rows as stored. Reusing a recent idempotency `token` skips the write."""
        return self._combine([self._add(df.select(*self.columns), token)])

    def missing(
        self, df: DataFrame, keys: Sequence[str], among: Column | None = None
    ) -> DataFrame:
        """Return the rows of `df` whose keys are not in the table; `among` filters the stored rows first."""
        return find_missing_rows(
            self.read() if among is None else self.read().where(among), df, keys
        )

    def insert_missing(
        self, df: DataFrame, keys: Sequence[str], among: Column | None = None
    ) -> None:
        """Append the rows of `df` whose keys are not in the table (see `missing`)."""
        self.append(self.missing(df, keys, among))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the new contents."""
        commit_log = self._log()
        commit_log.contents = TableManifest(
            snapshot=[commit_log.next], tokens=commit_log.contents.tokens
        )
        self._write(df.select(*self.columns), commit_log)
        return self.read()

    def compact(self) -> None:
        """Compact all commits into one, after which older commit directories are no longer read."""
        self.replace(self.read())

    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def _combine(self, commit_ids: Sequence[int]) -> DataFrame:
        """Merge consecutive commits into the rows of a single equivalent commit."""
        return self._scan(commit_ids).select(*self.columns)

    def _scan(self, commit_ids: Sequence[int], schema_suffix: str = "") -> DataFrame:
        schema = f"{self.schema}{schema_suffix}, commit BIGINT"
        if not commit_ids:
            return create_empty_table(self.spark, schema)
        reader = self.spark.read.format(self.file_format).schema(schema)
        return reader.load(
            [f"{self.path}/{commit_dir_name(commit)}" for commit in commit_ids],
            basePath=self.path,
        )

    def _add(self, df: DataFrame, token: str | None) -> int:
        commit_log = self._log()
        tiers = commit_log.contents.tiers
        tokens = commit_log.contents.tokens
        commit_id = commit_log.next
        if token in tokens:
            return tokens[token]
        if token:
            commit_log.contents.tokens = dict(
                [*tokens.items(), (token, commit_id)][-_MAX_RETAINED_TOKENS:]
            )
        tiers[0].append(commit_id)
        self._write(df, commit_log)

        level = 0
        while self.merge_every and len(tiers[level]) >= max(self.merge_every, 2):
            compacted_df, tiers[level] = self._combine(tiers[level]), []
            level += 1
            if level == len(tiers):
                tiers.append([])
            tiers[level].append(commit_log.next)
            self._write(compacted_df, commit_log)
        return commit_id

    def _write(self, df: DataFrame, commit_log: CommitLog) -> None:
        writer = (
            df.write.format(self.file_format)
            .options(**self.file_options)
            .partitionBy(*self.partition_by)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            f"{self.path}/{commit_dir_name(commit_log.announce())}"
        )


class DistinctTable(StoredTable):
    """A table that deduplicates across commits on read, so appending distinct rows needs no table scan."""

    def _combine(self, commit_ids: Sequence[int]) -> DataFrame:
        df = super()._combine(commit_ids)
        return df.distinct() if len(commit_ids) > 1 else df


class KeyedTable(StoredTable):
    """An upsert table in which the latest write of a key replaces all earlier rows with that key.

    Partition columns must be functionally dependent on the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        merge_every: int | None = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, path, schema, partition_by, merge_every=merge_every)
        self.keys = list(keys)

    def read(
        self, only: DataFrame | None = None, among: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally restricted to the keys in `only` and the predicate `among`."""
        df = self._combine(self._log().contents.live, only, among)
        return df.where("_deleted IS NOT TRUE").drop("_deleted")

    def upsert(
        self, df: DataFrame, delete_when: str = "false", token: str | None = None
    ) -> None:
        """Upsert `df` by key; rows matching the SQL predicate `delete_when` are written as tombstones."""
        self._add(df.selectExpr(*self.columns, f"{delete_when} AS _deleted"), token)

    def _combine(
        self,
        commit_ids: Sequence[int],
        only: DataFrame | None = None,
        among: Column | None = None,
    ) -> DataFrame:
        df = self._scan(commit_ids, ", _deleted BOOLEAN")
        if among is not None:
            df = df.where(among)
        if only is not None:
            df = _null_safe_semi_join(df, only, self.keys)
        if len(commit_ids) > 1:
            latest_commits_df = df.groupBy(*self.keys).agg(
                expr("max(commit) AS commit")
            )
            df = _null_safe_semi_join(df, latest_commits_df, [*self.keys, "commit"])
        return df.select(*self.columns, "_deleted")


def _null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left semi join on `keys`, treating null keys as equal."""
    right_keys_df = right_df.selectExpr(*(f"{key} AS _other_{key}" for key in keys))
    return left_df.join(
        right_keys_df,
        expr(" AND ".join(f"{k} <=> _other_{k}" for k in keys)),
        "left_semi",
    )
