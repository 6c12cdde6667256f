"""Parquet tables with exactly-once writes of numbered batches.

Each batch is one folder, which becomes visible only once its commit marker exists. Writes are
idempotent: rewriting a committed batch is a no-op, and a batch reads only the state before it. A
job that failed between two table writes can therefore simply replay the batch.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import StructType

from spendtrace.functions.frames import union_all
from spendtrace.functions.membership import null_safe_semi_join, null_safe_anti_join
from spendtrace.session import create_literal_df
from spendtrace.storage.buckets import CLUSTER, Buckets, write_buckets
from spendtrace.storage.files import (
    list_committed_folders,
    committing_writer,
    glob_paths,
    new_attempt_path,
)

SIGN = "_sign"
INITIAL_BATCH = 0

_BATCH = "_batch"
_CHANGES = "changes"
_SNAPSHOT = "snapshot"


class _Commit(NamedTuple):
    batch: int
    kind: str
    folder: str


class BatchTable:
    """A versioned table with one row per key, readable as of any batch. Keys are null-safe.

    A *snapshot* folder holds the full table. A *changes* folder holds only the rows that a batch
    added (sign 1) and retracted (sign -1), so write volume is proportional to batch size.

    With `buckets` > 1, snapshots are bucketed by the `clustered_by` columns (default: the key).
    Lookups on those columns read only the matching buckets and shuffle only matching stored rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 20,
        buckets: int = 1,
        clustered_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.compact_every = compact_every
        self.buckets = buckets
        self.clustered_by = list(clustered_by or key)
        self._opened: dict[_Commit, Buckets | None] = {}
        self._fields = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, {SIGN} int, {_BATCH} int"
        self.columns = self._fields.names

    def has(self, batch_id: int) -> bool:
        """Check whether this batch or a later one has been committed."""
        return batch_id < self.next_batch()

    def next_batch(self) -> int:
        """Return the batch ID that follows the last committed one."""
        return max(
            (commit.batch + 1 for commit in self._commits()), default=INITIAL_BATCH
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of batch `as_of` (default: the latest)."""
        return self._current(self._live_commits(as_of)).drop(_BATCH)

    def clustered(self) -> DataFrame:
        """Read the table with `CLUSTER`. Grouping by it needs no shuffle right after `replace`."""
        commits = self._live_commits()
        if len(commits) == 1 and (
            buckets := self._bucketed(commits[0], self.clustered_by)
        ):
            return buckets.rows.select(*self.columns, CLUSTER)
        return self.read().withColumn(CLUSTER, struct(*self.clustered_by))

    def untouched(self, batch_id: int) -> DataFrame:
        """Return the existing rows that the batch's `changes` neither updated nor deleted."""
        commits = self._live_commits(batch_id - 1) + self._changes_of(batch_id)
        return self._current(commits).filter(f"{_BATCH} < {batch_id}").drop(_BATCH)

    def lookup(self, keys_df: DataFrame, as_of: int) -> DataFrame:
        """Return the rows as of batch `as_of` that match a row of `keys_df` on all its columns.

        Looking up by columns that can change for a given key requires that every `upsert` passed
        the rows it replaced as `withdrawn`.
        """
        commits = self._live_commits(as_of)
        snapshot_dfs = [
            self._matching(c, keys_df) for c in commits if c.kind == _SNAPSHOT
        ]
        changes_df = null_safe_semi_join(
            self._scan(commits[len(snapshot_dfs) :]), keys_df
        )
        return self._surviving(union_all([*snapshot_dfs, changes_df])).drop(_BATCH)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows that the batch added and retracted, distinguished by `SIGN`."""
        return self._scan(self._changes_of(batch_id)).drop(_BATCH)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        if not self.has(batch_id):
            self._write(batch_id, _SNAPSHOT, self._signed(df, 1))

    def upsert(
        self, batch_id: int, df: DataFrame, withdrawn: DataFrame | None = None
    ) -> None:
        """Insert or update rows by key. Keys that appear only in `withdrawn` are deleted."""
        changes_df = self._signed(df, 1)
        if withdrawn is not None:
            changes_df = changes_df.unionByName(self._signed(withdrawn, -1))
        self._write_changes(batch_id, changes_df)

    def merge(
        self, batch_id: int, source_df: DataFrame, combine: Callable[..., DataFrame]
    ) -> None:
        """Merge `source_df` in a single table scan, writing only the keys whose row changes.

        `combine(df, **aggregates)` reduces rows with the table's schema to one per key and adds the
        SQL aggregates. It receives the source rows unioned with the existing rows for the same
        keys. `source_df` is evaluated multiple times.
        """
        row_struct = f"struct({', '.join(self.columns)})"
        target_df = self.lookup(source_df.select(self.key), batch_id - 1)
        candidates_df = union_all(
            [
                target_df.selectExpr("*", f"{row_struct} AS _old"),
                source_df.to(self._fields),
            ]
        )
        changes_df = (
            combine(candidates_df, _old="first(_old) IGNORE NULLS")
            .filter(f"NOT {row_struct} <=> _old")
            .selectExpr(f"explode(map(1, {row_struct}, -1, _old)) AS ({SIGN}, _row)")
            .filter("_row IS NOT NULL")
        )
        self._write_changes(batch_id, changes_df.select("_row.*", SIGN))

    def expired_folders(self) -> list[str]:
        """List the folders no longer needed for reads or for replaying the last batch."""
        retained = self._live_commits(self.next_batch() - 2)
        return [
            commit.folder
            for commit in self._commits()
            if retained and commit < retained[0]
        ]

    def _commits(self) -> list[_Commit]:
        """List all commits in order; a compaction snapshot sorts after its batch's changes."""
        commits = []
        for folder in list_committed_folders(self.spark, f"{self.folder}/*.*/*"):
            batch_id, kind = folder.split("/")[-2].split(".")
            commits.append(_Commit(int(batch_id), kind, folder))
        return sorted(commits)

    def _live_commits(self, as_of: int | None = None) -> list[_Commit]:
        """Return the latest snapshot, if any, and the changes after it, up to batch `as_of`."""
        commits = [
            commit
            for commit in self._commits()
            if as_of is None or commit.batch <= as_of
        ]
        snapshot_indexes = [
            i for i, commit in enumerate(commits) if commit.kind == _SNAPSHOT
        ]
        return commits[max(snapshot_indexes, default=0) :]

    def _changes_of(self, batch_id: int) -> list[_Commit]:
        return [
            commit for commit in self._commits() if commit[:2] == (batch_id, _CHANGES)
        ]

    def _current(self, commits: list[_Commit]) -> DataFrame:
        snapshots = [commit for commit in commits if commit.kind == _SNAPSHOT]
        if snapshots == commits:
            return self._scan(snapshots).drop(SIGN)
        changes_df = self._scan(commits[len(snapshots) :])
        if not snapshots:
            return self._surviving(changes_df)
        unchanged_df = self._not_matching(snapshots[0], changes_df.select(self.key))
        return unchanged_df.drop(SIGN).unionByName(self._surviving(changes_df))

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        return _read_folders(
            self.spark, self._stored_schema, [commit.folder for commit in commits]
        )

    def _bucketed(self, snapshot: _Commit, columns: Sequence[str]) -> Buckets | None:
        """Return the snapshot's buckets, or None if it is not bucketed by `columns`."""
        if set(columns) != set(self.clustered_by):
            return None
        if snapshot not in self._opened:
            cluster_type = StructType(
                [self._fields[name] for name in self.clustered_by]
            )
            self._opened[snapshot] = Buckets.open(
                self.spark,
                snapshot.folder,
                self._stored_schema,
                cluster_type.simpleString(),
            )
        return self._opened[snapshot]

    def _matching(self, snapshot: _Commit, keys_df: DataFrame) -> DataFrame:
        if buckets := self._bucketed(snapshot, keys_df.columns):
            return buckets.matching(keys_df)
        return null_safe_semi_join(self._scan([snapshot]), keys_df)

    def _not_matching(self, snapshot: _Commit, keys_df: DataFrame) -> DataFrame:
        if buckets := self._bucketed(snapshot, keys_df.columns):
            return buckets.not_matching(keys_df)
        return null_safe_anti_join(self._scan([snapshot]), keys_df)

    def _surviving(self, df: DataFrame) -> DataFrame:
        fields = [
            _BATCH,
            SIGN,
            *(name for name in self.columns if name not in self.key),
        ]
        latest_df = df.groupBy(self.key).agg(
            expr(f"max(struct({', '.join(fields)})) AS _last")
        )
        columns = [
            name if name in self.key else f"_last.{name}" for name in self.columns
        ]
        return latest_df.filter(f"_last.{SIGN} > 0").selectExpr(
            *columns, f"_last.{_BATCH}"
        )

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        return df.to(self._fields).selectExpr("*", f"{sign} AS {SIGN}")

    def _write_changes(self, batch_id: int, changes: DataFrame) -> None:
        prior_commits = self._live_commits()
        if prior_commits and prior_commits[-1].batch >= batch_id:
            return
        self._write(batch_id, _CHANGES, changes)
        if len(prior_commits) >= self.compact_every:
            self._write(batch_id, _SNAPSHOT, self._signed(self.read(), 1))

    def _write(self, batch_id: int, kind: str, signed_df: DataFrame) -> None:
        df = signed_df.selectExpr("*", f"{batch_id} AS {_BATCH}")
        folder = new_attempt_path(f"{self.folder}/{batch_id:010d}.{kind}")
        if kind == _SNAPSHOT and self.buckets > 1:
            write_buckets(df, folder, self.clustered_by, self.buckets)
        else:
            committing_writer(df).save(folder)


class AppendTable:
    """An append-only table with one folder per batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append `df` unless this batch is already committed."""
        folder = f"{self.folder}/{batch_id:010d}"
        if not list_committed_folders(self.spark, f"{folder}/*"):
            committing_writer(df.to(StructType.fromDDL(self.schema))).save(
                new_attempt_path(folder)
            )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        folders = list_committed_folders(self.spark, f"{self.folder}/*/*")
        return _read_folders(self.spark, self.schema, folders)


def _read_folders(
    spark: SparkSession, schema: str, folders: Sequence[str]
) -> DataFrame:
    if not folders:
        return create_literal_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .parquet(*folders)
        .select(StructType.fromDDL(schema).names)
    )
