"""Versioned output tables with atomic multi-table commits.

Spark's overwrite mode deletes the old files before the new ones exist, and cannot span two tables.
Instead, every write goes to a new directory, and a small numbered commit file lists the current
directories::

    ROOT/daily_rates/<write id>/day=2025-01-31/part-*.parquet
    ROOT/commits/0000000007.json

Readers use the latest commit, so a run that fails before committing has no visible effect.
:meth:`Store.expire` deletes data that the current run wrote and then superseded. Data from earlier
runs is never deleted; :meth:`Store.superseded_folders` lists what can be cleaned up.
"""

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trunc
from pyspark.sql.types import StructType

from fetchlens.session import get_target_parallelism
from fetchlens.sources.buckets import read_bucketed, write_bucketed
from fetchlens.sources.files import PARQUET_CODEC, FileSystem

logger = logging.getLogger(__name__)

UNDATED = "undated"
_UNPARTITIONED = "all"
MAX_APPENDED_FOLDERS = 32
_BUCKETS = "buckets"

# Directories and commit files created by the current run, keyed by store root.
_made_in_this_run: defaultdict[str, set[str]] = defaultdict(set)


@dataclass(frozen=True)
class TimePartitioning:
    """Partitions a table by day, week or month, so updates rewrite only the affected partitions."""

    column: str
    unit: Literal["day", "week", "month"]

    def label(self) -> Column:
        day = col(self.column).try_cast("date")
        period_start = day if self.unit == "day" else trunc(day, self.unit)
        return coalesce(period_start.cast("string"), lit(UNDATED))

    def labels_in(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values; their number is bounded by the date range."""
        return [label for (label,) in rows.select(self.label()).distinct().collect()]


@dataclass(frozen=True)
class Table:
    """A table definition. It can be partitioned by ``period`` or bucketed for joins, not both."""

    name: str
    schema: StructType
    period: TimePartitioning | None = None
    file_format: Literal["parquet", "json"] = "parquet"
    bucket_column: str | None = None


class Store:
    """The tables under one root directory, as of the latest commit.

    Changes are visible through this instance immediately, and to others after :meth:`commit`.
    A root supports one writer at a time; a commit fails if another writer has committed first.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._own = _made_in_this_run[self._files.qualified(root)]
        state = {"version": 0, "tables": {}, "notes": {}}
        if commits := self._commits():
            state = self._state_in(commits[-1])
        self.version: int = state["version"]
        self.notes: dict = state["notes"]
        self._folders: dict[str, dict[str, list[str]]] = state["tables"]

    def has(self, table: Table) -> bool:
        return table.name in self._folders

    def folders(self, table: Table, periods: Iterable[str] | None = None) -> list[str]:
        """Return the table's current data directories, optionally only for the given partitions."""
        partitions = self._folders.get(table.name, {})
        labels = sorted(partitions if periods is None else periods)
        return [
            f"{self.root}/{path}"
            for label in labels
            for path in partitions.get(label, [])
        ]

    def has_buckets(self) -> bool:
        return _BUCKETS in self.notes

    def buckets(self, at_least: int = 1) -> int:
        """Return the bucket count shared by all bucketed tables. The first call sets it."""
        return self.notes.setdefault(
            _BUCKETS, max(at_least, get_target_parallelism(self.spark))
        )

    def read(self, table: Table, periods: Iterable[str] | None = None) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        return self._load(table, self.folders(table, periods))

    def clear(self, table: Table) -> None:
        self._folders[table.name] = {}

    def replace(self, table: Table, rows: DataFrame) -> None:
        self._folders[table.name] = self._write(table, rows)

    def replace_periods(
        self,
        table: Table,
        rows: DataFrame,
        periods: list[str],
        ranged_by: Sequence[str] = (),
    ) -> None:
        """Overwrite only the given partitions with their matching ``rows``; they may become empty.

        Input that is already range-partitioned by period and ``ranged_by`` is written in that
        order, without a shuffle.
        """
        written = self._write(
            table, rows.filter(table.period.label().isin(periods)), ranged_by
        )
        current = self._folders.get(table.name, {})
        unchanged = {label: current[label] for label in current.keys() - set(periods)}
        self._folders[table.name] = unchanged | written

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to an unpartitioned table, and return them read back from storage.

        Above :data:`MAX_APPENDED_FOLDERS` directories, the smaller half is compacted into one.
        """
        (new_path,) = self._write(table, rows)[_UNPARTITIONED]
        paths = [*self._folders.get(table.name, {}).get(_UNPARTITIONED, []), new_path]
        if len(paths) > MAX_APPENDED_FOLDERS:
            paths.sort(key=lambda path: self._files.size(f"{self.root}/{path}"))
            half = len(paths) // 2
            to_compact_df = self._load(
                table, [f"{self.root}/{path}" for path in paths[:half]]
            )
            paths[:half] = self._write(table, to_compact_df)[_UNPARTITIONED]
        self._folders[table.name] = {_UNPARTITIONED: paths}
        return self._load(table, [f"{self.root}/{new_path}"])

    def commit(self) -> None:
        """Atomically publish all pending changes and ``notes`` with a single rename."""
        state = {
            "version": self.version + 1,
            "tables": self._folders,
            "notes": self.notes,
        }
        commit_path = f"commits/{state['version']:010d}.json"
        if max(self._commits(), default="") >= commit_path:
            raise FileExistsError(
                f"another writer has committed to {self.root} meanwhile"
            )
        temp_path = f"{self.root}/commits/_{uuid.uuid4().hex}"
        self._files.create_text(temp_path, json.dumps(state, sort_keys=True))
        self._files.move(temp_path, f"{self.root}/{commit_path}")
        self._own.add(commit_path)
        self.version = state["version"]
        logger.info("committed version %d of %s", self.version, self.root)

    def expire(self, keep_commits: int = 1) -> None:
        """Delete this run's directories and commit files that the retained commits do not need.

        This invalidates DataFrames that were read from an earlier commit.
        """
        commits = self._commits()[-keep_commits:]
        snapshots = [
            self._folders,
            *(self._state_in(path)["tables"] for path in commits),
        ]
        referenced = set(commits).union(*map(_referenced_dirs, snapshots))
        for path in self._own - referenced:
            self._files.remove(f"{self.root}/{path}")
            self._own.discard(path)

    def superseded_folders(self, *tables: Table) -> list[str]:
        """Return the write directories with no current data, for the given tables (default: all).

        They are safe to delete once no job is writing and no reader is using an earlier commit.
        """
        written = {
            f"{table_name}/{write_id}"
            for table_name in [table.name for table in tables] or self._folders
            for write_id in self._files.names_in(f"{self.root}/{table_name}")
        }
        return [
            f"{self.root}/{path}"
            for path in sorted(written - _referenced_dirs(self._folders))
        ]

    def _commits(self) -> list[str]:
        return [
            f"commits/{name}" for name in self._files.names_in(f"{self.root}/commits")
        ]

    def _state_in(self, commit_path: str) -> dict:
        return json.loads(self._files.read_text(f"{self.root}/{commit_path}"))

    def _load(self, table: Table, folders: list[str]) -> DataFrame:
        if folders and table.bucket_column:
            bucket_spec = (table.schema, table.bucket_column, self.notes[_BUCKETS])
            return read_bucketed(self.spark, folders, *bucket_spec)
        if folders:
            reader = self.spark.read.schema(table.schema).option("mode", "FAILFAST")
            return reader.load(folders, format=table.file_format)
        columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in table.schema
        ]
        return self.spark.range(1).select(*columns).limit(0)

    def _write(
        self, table: Table, rows: DataFrame, ranged_by: Sequence[str] = ()
    ) -> dict[str, list[str]]:
        rel_path = f"{table.name}/{uuid.uuid4().hex}"
        output_dir = f"{self.root}/{rel_path}"
        rows = rows.select(*table.schema.names)
        options = {"format": table.file_format, "ignoreNullFields": "false"}
        if table.file_format == "parquet":
            options["compression"] = PARQUET_CODEC
        self._own.add(rel_path)
        if table.bucket_column:
            write_bucketed(rows, output_dir, table.bucket_column, self.buckets())
            return {_UNPARTITIONED: [rel_path]}
        if table.period is None:
            rows.write.save(output_dir, **options)
            return {_UNPARTITIONED: [rel_path]}
        unit = table.period.unit
        partitioned_df = rows.withColumn(unit, table.period.label())
        if ranged_by:
            partitioned_df = partitioned_df.sortWithinPartitions(unit, *ranged_by)
        else:
            # Rebalance so small partitions get one file and large ones are split across tasks.
            partitioned_df = partitioned_df.hint("rebalance", unit)
        partitioned_df.write.save(output_dir, partitionBy=unit, **options)
        partition_dirs = self._files.names_in(output_dir)
        self._own.update(f"{rel_path}/{name}" for name in partition_dirs)
        return {
            name.removeprefix(f"{unit}="): [f"{rel_path}/{name}"]
            for name in partition_dirs
        }


def _referenced_dirs(tables: dict[str, dict[str, list[str]]]) -> set[str]:
    """Return the directories listed in a commit, plus their parent write directories."""
    listed = {
        path
        for periods in tables.values()
        for paths in periods.values()
        for path in paths
    }
    return listed | {"/".join(path.split("/")[:2]) for path in listed}


def publish_table(table: Table, rows: DataFrame, root: str) -> DataFrame:
    """Overwrite and commit one table under ``root``, and return it read back from storage."""
    store = Store(rows.sparkSession, root)
    store.replace(table, rows)
    store.commit()
    store.expire()
    return store.read(table)
