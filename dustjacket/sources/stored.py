"""Parquet tables with atomic commits, which stay readable if a job fails mid-write."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dustjacket.sources.folders import Folder, NewFolder

_COMMIT_FOLDER = re.compile(r"commit=(\d+)-(replace|append|from\d+)-([\w.-]*)")
_FOLDERS_PER_MERGE = 8

Transform = Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str
    folder: str

    @property
    def first(self) -> int:
        """The first version this commit covers. It supersedes earlier commits from there on."""
        if self.kind.startswith("from"):
            return int(self.kind.removeprefix("from"))
        return 1 if self.kind == "replace" else self.number


class StoredTable:
    """A versioned table stored as numbered commit directories, one per Spark write.

    A commit becomes visible only once Spark writes its ``_SUCCESS`` marker. The table consists of
    the last ``replace`` and every later ``append``, so files are never overwritten. A write may
    have a label; writing the same label again is a no-op, which makes retries idempotent.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = None
        self._finished: set[str] = set()

    def exists(self) -> bool:
        return bool(self._commits())

    def has(self, label: str) -> bool:
        """Return whether a completed commit with this label still exists in storage."""
        return any(commit.label == label for commit in self._commits())

    def versions(self) -> list[int]:
        """Return the version numbers of the active commits, oldest first."""
        return [commit.number for commit in _get_active_commits(self._commits())]

    def size(self, versions: Sequence[int]) -> int:
        """Return the total size in bytes of the given ``versions``."""
        commit_dirs = (
            commit.folder for commit in self._commits() if commit.number in versions
        )
        return sum(
            Folder(self.spark, f"{self.path}/{name}").size() for name in commit_dirs
        )

    def last_label(self) -> str:
        """Return the label of the latest commit, or an empty string if there is none."""
        return next((commit.label for commit in reversed(self._commits())), "")

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given ``versions``. Later writes are not visible."""
        active = _get_active_commits(self._commits())
        if not active:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        reader = self.spark.read.option("basePath", self.path)
        if versions is not None:
            # An empty write may have produced no files to infer the schema from.
            reader = reader.schema(self._schema or self.read().schema)
            active = [commit for commit in active if commit.number in versions]
        elif self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(
            *(f"{self.path}/{commit.folder}" for commit in active)
        ).drop("commit")

    def replace(
        self, df: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        self._write(df, "replace", label, partition_by)

    def append(
        self, df: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows, creating the table if it does not exist."""
        self._write(df, "append", label, partition_by)

    def append_compacting(
        self,
        df: DataFrame,
        label: str = "",
        partition_by: Sequence[str] = (),
        apply_layout: Transform = lambda df: df,
    ) -> None:
        """Append with tiered compaction, for tables that receive many writes.

        Every eighth write merges the previous seven, every eighth merge also merges the previous
        seven of its tier, and so on. After n writes, at most 7 * log8(n) commits are active, and
        no row has been written more than log8(n) times.

        ``apply_layout`` sets the data layout of each write.
        """
        self.discard_superseded()
        active, to_compact, span = (
            _get_active_commits(self._commits()),
            [],
            _FOLDERS_PER_MERGE,
        )
        while len(tier := active[1 - _FOLDERS_PER_MERGE :]) == _FOLDERS_PER_MERGE - 1:
            if any(commit.number - commit.first + 1 >= span for commit in tier):
                break
            active, to_compact, span = (
                active[: -len(tier)],
                tier + to_compact,
                span * _FOLDERS_PER_MERGE,
            )
        if to_compact:
            df = self.read([commit.number for commit in to_compact]).unionByName(df)
        kind = f"from{to_compact[0].first}" if to_compact else "append"
        self._write(apply_layout(df), kind, label, partition_by)

    def together_with(self, df: DataFrame) -> DataFrame:
        """Union the stored rows with ``df``, or return ``df`` if the table does not exist."""
        return self.read().unionByName(df) if self.exists() else df

    def discard_superseded(self) -> list[str]:
        """Delete superseded commits written by this run and return the remaining superseded paths.

        Superseded commits from earlier runs are never read again. Deleting them is left to the
        table's owner.
        """
        commits = self._commits()
        return self._discard(
            sorted(set(commits).difference(_get_active_commits(commits)))
        )

    def discard_all(self) -> list[str]:
        """Delete all of this run's commits from an obsolete table; return the remaining paths."""
        return self._discard(self._attempts())

    def _discard(self, commits: list[_Commit]) -> list[str]:
        paths = (f"{self.path}/{commit.folder}" for commit in commits)
        return [path for path in paths if not Folder(self.spark, path).remove_if_own()]

    def _write(
        self, df: DataFrame, kind: str, label: str, partition_by: Sequence[str]
    ) -> None:
        if label and self.has(label):
            return
        version = max((attempt.number for attempt in self._attempts()), default=0) + 1
        name = f"commit={version:08d}-{kind}-{label}"
        if not _COMMIT_FOLDER.fullmatch(name):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-': {label!r}"
            )
        commit_dir = NewFolder(self.spark, f"{self.path}/{name}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{name}", partitionBy=list(partition_by) or None)
        commit_dir.mark_as_made()
        self._schema = df.schema

    def _attempts(self) -> list[_Commit]:
        matches = map(
            _COMMIT_FOLDER.fullmatch, Folder(self.spark, self.path).children()
        )
        return sorted(_Commit(int(m[1]), m[2], m[3], m[0]) for m in matches if m)

    def _commits(self) -> list[_Commit]:
        attempts = self._attempts()
        root = Folder(self.spark, self.path)
        for attempt in attempts:
            if attempt.folder not in self._finished and root.contains(
                f"{attempt.folder}/_SUCCESS"
            ):
                self._finished.add(attempt.folder)
        return [attempt for attempt in attempts if attempt.folder in self._finished]


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    active = []
    for commit in commits:
        while active and active[-1].number >= commit.first:
            active.pop()
        active.append(commit)
    return active


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as plain Parquet and read it back. Fails if the path exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
