"""Incrementally updated Parquet tables with atomic commits that are safe across failures and restarts.

Each change is written to a new directory and committed by creating an empty marker file. Readers see only
committed directories, so partial writes are never visible and nothing is overwritten. Each change has a label,
such as a batch ID, and is skipped if that label is already committed, which makes retries idempotent.
Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from backshelf.scratch import literal_table
from backshelf.sources.filesystem import FileSystem, child

# Pending changes are merged on read. Once this many have accumulated, the next merge compacts the table.
MAX_PENDING_CHANGES = 8
# Once this many batches have been appended to a log since its last compaction, the next append compacts it.
MAX_PENDING_BATCHES = 4


class _Commit(NamedTuple):
    number: str
    kind: str
    label: str
    attempt: str

    @property
    def name(self) -> str:
        return ".".join(self)


class _CommittedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._files = FileSystem(spark, path)

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first."""
        return [commit.label for commit in self._commits()]

    def _commits(self) -> list[_Commit]:
        return [
            _Commit(*name.split("."))
            for name in self._files.names(child(self.path, "_commits"))
        ]

    def _commit(
        self, df: DataFrame, kind: str, label: str, partition_by: Sequence[str] = ()
    ) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        committed_labels = self.labels()
        if label in committed_labels:
            return
        commit = _Commit(f"{len(committed_labels):09d}", kind, label, uuid.uuid4().hex)
        df.write.partitionBy(*partition_by).parquet(child(self.path, commit.name))
        self._files.write_text(child(self.path, "_commits", commit.name), "")

    def _current(self) -> tuple[list[_Commit], list[_Commit]]:
        """Return the latest snapshot, if any, and the commits after it."""
        commits = self._commits()
        pending_start = max(
            (i + 1 for i, commit in enumerate(commits) if commit.kind == "snapshot"),
            default=0,
        )
        return commits[:pending_start][-1:], commits[pending_start:]

    def _read(
        self, commits: Sequence[_Commit], *extra_fields: StructField
    ) -> DataFrame:
        if not commits:
            return literal_table(self.spark, [], self.schema.toDDL())
        reader = self.spark.read.schema(StructType([*self.schema, *extra_fields]))
        return reader.parquet(
            *(child(self.path, commit.name) for commit in commits),
            recursiveFileLookup=True,
        )


class AppendTable(_CommittedTable):
    """An append-only table of labelled batches."""

    def append(self, df: DataFrame, label: str, folders_by: str | None = None) -> None:
        """Append a batch idempotently. ``folders_by`` names an extra column used only to partition the files."""
        partition_by = [folders_by] if folders_by else []
        self._commit(
            df.select(*self.schema.names, *partition_by), "batch", label, partition_by
        )

    def read(self, label: str | None = None) -> DataFrame:
        """Read all committed rows, or only the batch with the given label."""
        return self._read(
            [commit for commit in self._commits() if label in (None, commit.label)]
        )


class BucketedLog(_CommittedTable):
    """An append-only table that supports key lookups without a full scan.

    Stored as Parquet partitioned by ``bucket``, the hash of ``key`` modulo ``n_buckets``. The bucket count must
    never change.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, n_buckets: int
    ):
        super().__init__(spark, path, schema)
        self._bucket = F.pmod(F.xxhash64(key), F.lit(n_buckets))
        if any(commit.kind == "run" for commit in self._commits()):
            raise ValueError(
                f"{path} holds overlapping runs, whose rows would be read twice; start a new log"
            )

    def append(self, df: DataFrame, label: str) -> None:
        """Append a batch idempotently."""
        snapshot, pending = self._current()
        df, kind = df.select(*self.schema.names), "batch"
        if not snapshot or len(pending) >= MAX_PENDING_BATCHES:
            df = df.union(self._read(snapshot + pending))
            kind = "snapshot"
        self._commit(
            df.withColumn("bucket", self._bucket).hint("rebalance", "bucket"),
            kind,
            label,
            ["bucket"],
        )

    def read_buckets_of(self, keys_df: DataFrame) -> DataFrame:
        """Read the buckets for the given keys, including rows of other keys in the same buckets."""
        snapshot, pending = self._current()
        if not snapshot:
            return self._read([])
        bucket_ids = [
            bucket for (bucket,) in keys_df.select(self._bucket).distinct().collect()
        ]
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField("bucket", LongType())])
        )
        commit_dfs = [
            reader.parquet(child(self.path, commit.name))
            for commit in snapshot + pending
        ]
        return (
            reduce(DataFrame.unionByName, commit_dfs)
            .filter(F.col("bucket").isin(bucket_ids))
            .drop("bucket")
        )


class KeyedTable(_CommittedTable):
    """A merge-on-read table with one row per non-null key. A merge writes only the changed rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def replace(self, df: DataFrame, label: str) -> None:
        """Replace the table's contents with ``df``."""
        self._commit(df.select(*self.schema.names), "snapshot", label)

    def merge(
        self, changes_df: DataFrame, label: str, delete_where: str = "false"
    ) -> None:
        """Apply one change per key: delete if it matches the SQL condition ``delete_where``, otherwise upsert."""
        flagged_df = changes_df.selectExpr(
            *self.schema.names, f"({delete_where}) IS TRUE AS is_deleted"
        )
        if len(self._current()[1]) < MAX_PENDING_CHANGES:
            self._commit(flagged_df, "changes", label)
        else:
            self.replace(
                self._kept(flagged_df).unionByName(
                    self._untouched(self.read(), flagged_df)
                ),
                label,
            )

    def read(self) -> DataFrame:
        """Read the current state of the table. Later commits do not affect the returned DataFrame."""
        snapshot, pending = self._current()
        if not pending:
            return self._read(snapshot)
        commit_dfs = [
            self._read([commit], StructField("is_deleted", BooleanType())).withColumn(
                "age", F.lit(age)
            )
            for age, commit in enumerate(reversed(pending))
        ]
        changes_df = latest_df = reduce(DataFrame.unionByName, commit_dfs)
        if len(commit_dfs) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*self.key).orderBy("age")
            )
            latest_df = changes_df.withColumn("age", row_number).filter("age = 1")
        return self._kept(latest_df).unionByName(
            self._untouched(self._read(snapshot), changes_df)
        )

    def _kept(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter("NOT is_deleted").select(*self.schema.names)

    def _untouched(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return df.join(changes_df.select(*self.key), self.key, "left_anti")
