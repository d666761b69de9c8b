"""Versioned tables with atomic overwrite, append and upsert.

Every write goes to a new numbered subdirectory, which is committed only once Spark writes its ``_SUCCESS``
marker. An interrupted write therefore leaves the table unchanged. Writing a version that already exists
is a no-op, which makes micro-batch replay idempotent. A table supports only one writer at a time.

When there are many subdirectories, a write compacts the most recent commits into its own, stopping at the first
one that is much larger than those already selected. Each row is therefore rewritten a logarithmic number of
times, and a large table is rewritten only once its deltas reach a comparable size.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from outskirts.sources import filesystem

# Maximum number of commit directories that make up a table version.
MAX_LIVE_FOLDERS = 16

_WHOLE = -1
_DELETED = "_deleted"


class _Commit(NamedTuple):
    """A directory with the delta for versions ``since`` to ``version``, or a snapshot if ``since`` is ``_WHOLE``."""

    version: int
    since: int
    mark: int
    token: str

    @property
    def name(self) -> str:
        return f"v{self.version:010d}_{'full' if self.since == _WHOLE else self.since}_{self.mark}_{self.token}"

    @classmethod
    def parse(cls, name: str) -> "_Commit":
        version, since, mark, token = name.removeprefix("v").split("_")
        return cls(
            int(version),
            int({"full": _WHOLE, "change": version}.get(since, since)),
            int(mark),
            token,
        )


class StoredTable:
    """A versioned directory of data files. Supports upserts if it has a ``key``, and appends otherwise.

    Each write takes a ``version``, which defaults to the next one. Appends and overwrites also take a
    ``mark``: an integer committed atomically with the rows, such as a stream offset. Files are
    sorted by the ``cluster_by`` columns, so that filters on those columns can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        key: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self._cluster_by = list(cluster_by)
        self._written: list[_Commit] = []

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if nothing has been written."""
        return max((commit.version for commit in self._commits()), default=-1)

    def mark(self, as_of: int | None = None, default: int = 0) -> int:
        """Return the mark of the latest commit, optionally as of version ``as_of``."""
        live_commits = self._live(as_of)
        return live_commits[-1].mark if live_commits else default

    def folders(self) -> list[str]:
        """Return the directories that make up the current version, for external readers."""
        return [self._folder(commit) for commit in self._live(None)]

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at the latest version, or at version ``as_of``."""
        return self._settled(self._net_effect(self._live(as_of)))

    def replace(
        self, df: DataFrame, version: int | None = None, *, mark: int = 0
    ) -> None:
        """Overwrite the table with ``df``."""
        self._write(df.select(*self.schema.names), version, mark, is_whole=True)

    def append(
        self, df: DataFrame, version: int | None = None, *, mark: int = 0
    ) -> None:
        """Append ``df`` to a table without a key."""
        if self.key:
            raise ValueError(f"{self.path} has a key; use upsert")
        self._write(df.select(*self.schema.names), version, mark)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        *,
        delete_if: Column | None = None,
    ) -> None:
        """Upsert ``df``, deleting the keys of rows that match ``delete_if``. Expects one row per key."""
        if not self.key:
            raise ValueError(f"{self.path} has no key; use append")
        is_deleted = F.lit(False) if delete_if is None else delete_if
        self._write(
            df.select(*self.schema.names, is_deleted.alias(_DELETED)), version, mark=0
        )

    def _net_effect(self, commits: Sequence[_Commit]) -> DataFrame:
        """Merge consecutive commits. For a keyed table, return the latest row per key with its ``_DELETED`` flag."""
        if not self.key:
            return self._scan(commits, self.schema)
        deltas = [commit for commit in commits if commit.since != _WHOLE]
        base = self._scan(
            commits[: len(commits) - len(deltas)], self.schema
        ).withColumn(_DELETED, F.lit(False))
        delta_schema = StructType([*self.schema, StructField(_DELETED, BooleanType())])
        updates = self._scan(deltas, delta_schema)
        if len(deltas) > 1:
            value_cols = [name for name in delta_schema.names if name not in self.key]
            latest_row = F.max_by(F.struct(*value_cols), F.col("_metadata.file_path"))
            updates = (
                updates.groupBy(*self.key)
                .agg(latest_row.alias("_row"))
                .select(*self.key, "_row.*")
            )
        return self._overlay(base, updates) if deltas else base

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            base.join(updates, self.key, "left_anti") if self.key else base
        ).unionByName(updates)

    def _settled(self, df: DataFrame) -> DataFrame:
        return (df.filter(~F.col(_DELETED)) if self.key else df).select(
            *self.schema.names
        )

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.name}"

    def _scan(self, commits: Sequence[_Commit], schema: StructType) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [filesystem.escape_glob(self._folder(commit)) for commit in commits]
        return self.spark.read.schema(schema).parquet(*paths)

    def _commits(self, version: int | None = None) -> list[_Commit]:
        version_glob = "[0-9]*" if version is None else f"{version:010d}"
        pattern = f"{filesystem.escape_glob(self.path)}/v{version_glob}_*_*_*/_SUCCESS"
        return [
            _Commit.parse(marker.split("/")[-2])
            for marker in filesystem.glob(self.spark, pattern)
        ]

    def _live(self, as_of: int | None) -> list[_Commit]:
        """Return the commits not superseded by a later overwrite or compaction, oldest first."""
        live_commits = []
        for commit in reversed(self._commits()):
            if as_of is None or commit.version <= as_of:
                live_commits.append(commit)
                as_of = commit.since - 1
        return live_commits[::-1]

    def _worth_merging(self, live_commits: list[_Commit]) -> list[_Commit]:
        sizes = [
            filesystem.get_folder_size(self.spark, self._folder(commit))
            for commit in live_commits
        ]
        start = len(live_commits) - 1
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return live_commits[start:]

    def _write(
        self, df: DataFrame, version: int | None, mark: int, *, is_whole: bool = False
    ) -> None:
        live_commits = self._live(None)
        latest_version = live_commits[-1].version if live_commits else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        since = _WHOLE if is_whole else version
        if not is_whole and len(live_commits) >= MAX_LIVE_FOLDERS:
            to_compact = self._worth_merging(live_commits)
            df = self._overlay(self._net_effect(to_compact), df)
            since = to_compact[0].since
            if to_compact == live_commits:
                df, since = self._settled(df), _WHOLE
        new_commit = _Commit(version, since, mark, uuid.uuid4().hex[:12])
        if self._cluster_by:
            df = df.hint("rebalance", *self._cluster_by).sortWithinPartitions(
                *self._cluster_by
            )
        df.write.parquet(self._folder(new_commit))
        if self._commits(version) != [new_commit]:
            raise RuntimeError(
                f"{self.path} needs a single writer and _SUCCESS markers switched on"
            )
        # Retain the previous version for replay. Directories from earlier runs are never removed.
        for commit in self._written:
            if commit not in live_commits:
                filesystem.remove(self.spark, self._folder(commit))
        self._written = [
            *(commit for commit in self._written if commit in live_commits),
            new_commit,
        ]
