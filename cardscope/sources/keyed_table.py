"""A Parquet table with one current row per key, updated through versioned commits."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cardscope.operators.bounded import create_local_table
from cardscope.operators.relational import keep_first_per_key, union_all
from cardscope.runtime import files

_PARTITION_COLUMN = "part"


class Commit(NamedTuple):
    """A completed upsert. Versions start at 0; the label is an idempotency key supplied by the writer."""

    version: int
    label: str
    has_snapshot: bool


class KeyedTable:
    """Merge-on-read upserts on plain Parquet, for clusters without a table format that supports ``MERGE``.

    Each commit writes its rows to a separate directory and then publishes a commit log entry. Readers
    see only logged commits, so an interrupted write leaves the previous version intact, and replaying
    a commit is a no-op. Every ``snapshot_every``-th commit also writes a full snapshot, after which
    older directories are no longer read. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        keys: Sequence[str],
        schema: StructType,
        snapshot_every: int = 8,
        partition: Column | None = None,
    ):
        """``partition`` is a low-cardinality integer expression over the keys, used to partition the data files."""
        self._spark = spark
        self._folder = table_dir
        self._keys = list(keys)
        self._schema = schema
        self._snapshot_every = snapshot_every
        self._partition = partition
        self._known: dict[str, Commit] = {}

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        for name in files.list_names(self._spark, files.join(self._folder, "commits")):
            if name.endswith(".json") and name not in self._known:
                commit_json = files.read_text(
                    self._spark, files.join(self._folder, "commits", name)
                )
                self._known[name] = Commit(**json.loads(commit_json))
        return sorted(self._known.values())

    def has(self, label: str) -> bool:
        """Return whether a commit with this label has completed."""
        return any(commit.label == label for commit in self.commits())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, pruning to the partitions of the keys in ``near`` if it is given."""
        if near is None or self._partition is None or not self.commits():
            return self._as_of(self.commits())
        return self._as_of(
            self.commits(),
            [value for (value,) in near.select(self._partition).distinct().collect()],
        )

    def upsert(self, label: str, df: DataFrame) -> bool:
        """Upsert ``df``, which must have one row per key. Skip and return False if ``label`` is already committed."""
        if self.has(label):
            return False
        previous_commits = self.commits()
        version = len(previous_commits)
        commit = Commit(version, label, has_snapshot=False)
        self._write(df, "changes", commit)
        if version > 0 and version % self._snapshot_every == 0:
            self._write(self._as_of([*previous_commits, commit]), "snapshots", commit)
            commit = commit._replace(has_snapshot=True)
        files.publish_text(
            self._spark,
            f"{self._path('commits', commit)}.json",
            json.dumps(commit._asdict()),
        )
        return True

    def _as_of(
        self, commits: Sequence[Commit], partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the first commit if there is none, and merge in all later changes."""
        if not commits:
            return create_local_table(self._spark, [], self._schema.toDDL())
        base_version = max(
            (commit.version for commit in commits if commit.has_snapshot), default=0
        )
        base, *changes = (
            self._stored_rows(commit, partitions) for commit in commits[base_version:]
        )
        if not changes:
            return base
        updates = union_all(
            df.withColumn("_age", lit(age)) for age, df in enumerate(reversed(changes))
        )
        join_condition = [
            col(f"base.{key}").eqNullSafe(col(f"changed.{key}")) for key in self._keys
        ]
        unchanged = base.alias("base").join(
            updates.alias("changed"), join_condition, "left_anti"
        )
        return unchanged.unionByName(
            keep_first_per_key(updates, self._keys, "_age").drop("_age")
        )

    def _write(self, df: DataFrame, subdir: str, commit: Commit) -> None:
        if self._partition is None:
            writer = df.write
        else:
            writer = (
                df.withColumn(_PARTITION_COLUMN, self._partition)
                .hint("rebalance", _PARTITION_COLUMN)
                .write.partitionBy(_PARTITION_COLUMN)
            )
        writer.parquet(self._path(subdir, commit), mode="overwrite")

    def _stored_rows(
        self, commit: Commit, partitions: Sequence[int] | None
    ) -> DataFrame:
        path = self._path("snapshots" if commit.has_snapshot else "changes", commit)
        df = self._spark.read.schema(
            f"{self._schema.toDDL()}, {_PARTITION_COLUMN} int"
        ).parquet(path)
        return (
            df
            if partitions is None
            else df.where(col(_PARTITION_COLUMN).isin(partitions))
        ).drop(_PARTITION_COLUMN)

    def _path(self, subdir: str, commit: Commit) -> str:
        return files.join(self._folder, subdir, f"{commit.version:010}")
