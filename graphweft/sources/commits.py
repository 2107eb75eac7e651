"""Commit log that tracks a stored table's subdirectories without directory listings.

Before each write, a small numbered log entry records the table's resulting manifest. The entry takes
effect once Spark has written the `_SUCCESS` marker to the commit's subdirectory.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import SparkSession

from graphweft.filesystem import TextFileStore

_COMMIT_LOG_DIR = "_commits"


@dataclass
class TableManifest:
    """The commit numbers of a table's latest `snapshot` and of the deltas written since.

    Tier 0 holds the latest writes, and each commit in a higher tier compacts several commits from the
    tier below. `tokens` maps the idempotency tokens of recent writes to their commit numbers.
    """

    snapshot: list[int] = field(default_factory=list)
    tiers: list[list[int]] = field(default_factory=lambda: [[]])
    tokens: dict[str, int] = field(default_factory=dict)

    @property
    def live(self) -> list[int]:
        return self.snapshot + [
            commit_number for tier in reversed(self.tiers) for commit_number in tier
        ]


class CommitLog:
    """Tracks a table's current manifest (`contents`) and its `next` commit number."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = TextFileStore(spark, path)
        upper_bound = 1
        while self._is_recorded(upper_bound):
            upper_bound *= 2
        self.next = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not self._is_recorded(n),
        )
        completed = (
            n
            for n in range(self.next - 1, 0, -1)
            if self._folder.has(f"{commit_dir_name(n)}/_SUCCESS")
        )
        self.contents = TableManifest()
        if latest_commit := next(completed, None):
            entry = json.loads(self._folder.read(f"{_COMMIT_LOG_DIR}/{latest_commit}"))
            tiers = [
                [commit_number for bounds in tier for commit_number in range(*bounds)]
                for tier in entry["tiers"]
            ]
            self.contents = TableManifest(entry["snapshot"], tiers, entry["tokens"])

    def announce(self) -> int:
        """Log `contents` as the manifest of the next commit, and return that commit's number."""
        entry = vars(self.contents) | {
            "tiers": [_consecutive_ranges(tier) for tier in self.contents.tiers]
        }
        self._folder.create(f"{_COMMIT_LOG_DIR}/{self.next}", json.dumps(entry))
        self.next += 1
        return self.next - 1

    def _is_recorded(self, commit_number: int) -> bool:
        return self._folder.has(f"{_COMMIT_LOG_DIR}/{commit_number}")


def commit_dir_name(commit_number: int) -> str:
    """Return the name of the subdirectory that holds a commit's data files."""
    return f"commit={commit_number:010d}"


def _consecutive_ranges(numbers: list[int]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for _, run in groupby(enumerate(numbers), lambda item: item[1] - item[0])
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]
