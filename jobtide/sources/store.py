"""An output folder that supports atomic commits across multiple datasets.

Plain Parquet has no transactions, and overwriting a folder exposes partial writes to readers.
Every write therefore goes to a new subfolder, and a commit is a small JSON manifest that lists
the active subfolders::

    root/commits/0000000002.json
    root/data/postings-5f1c.../part-*.parquet
    root/data/ledger-09be.../part-*.parquet

Nothing is overwritten or deleted, so readers get snapshot isolation. Only one writer at a time is supported.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank

from jobtide.operators.key_sets import KeySet
from jobtide.sources import files

# Above this count, change sets are compacted into one, or into the base if they reach this fraction of its rows.
MAX_CHANGE_SETS = 8
MAX_CHANGED_FRACTION = 0.2


@dataclass
class _DataSet:
    """Manifest entry: a base folder followed by its change sets. Paths inside the store are relative to its root."""

    folders: list[str]
    schema: str | None = None
    key: list[str] = field(default_factory=list)
    notes: dict[str, int] = field(default_factory=dict)


class Store:
    """The latest committed snapshot under ``root``, plus the writes made through this instance.

    Discarding the instance discards its uncommitted writes, so open a new one after a failure.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        commits = self._commits()
        self.version = int(commits[-1].removesuffix(".json")) if commits else 0
        self._data_sets = self._read_commit(commits[-1]) if commits else {}

    def __contains__(self, name: str) -> bool:
        return name in self._data_sets

    def names(self) -> list[str]:
        """Return the sorted names of all datasets."""
        return sorted(self._data_sets)

    def folder(self, name: str) -> str:
        """Return the folder of a dataset that has no change sets."""
        (folder,) = self._paths(self._find(name))
        return folder

    def schema(self, name: str) -> str | None:
        """Return a dataset's registered schema."""
        return self._find(name).schema

    def notes(self, name: str) -> dict[str, int]:
        """Return a dataset's statistics for the writer to update. They are committed with it and reset on replace."""
        return self._find(name).notes

    def has_change_sets(self, name: str) -> bool:
        """Return whether a dataset has change sets to merge on read."""
        return len(self._find(name).folders) > 1

    def read(self, name: str, only: KeySet | None = None) -> DataFrame:
        """Read a Parquet dataset with its change sets applied, optionally filtered to the keys in ``only``."""
        dataset = self._find(name)
        base_df, *change_sets = (
            only.keep(df) if only else df for df in self._layers(dataset)
        )
        if not change_sets:
            return base_df
        changes_df = _merge_change_sets(change_sets, dataset.key)
        if dataset.key:
            keys_df = reduce(DataFrame.unionByName, change_sets).select(*dataset.key)
            base_df = (
                base_df.join(keys_df, dataset.key, "left_anti")
                if only
                else KeySet(keys_df).remove(base_df)
            )
        return changes_df.unionByName(base_df)

    def new_folder(self, label: str) -> str:
        """Return a unique output path. Use ``register`` to add it as a dataset."""
        return f"{self.root}/data/{label}-{uuid.uuid4().hex}"

    def register(self, name: str, folder: str, schema: str | None = None) -> None:
        """Register an existing folder as the full contents of a dataset, without copying it."""
        self._data_sets[name] = _DataSet([self._relative(folder)], schema)

    def register_empty(self, name: str, schema: str) -> None:
        """Create an empty Parquet dataset."""
        folder = self.new_folder(name)
        files.make_folder(self.spark, folder)
        self.register(name, folder, schema)

    def set_schema(self, name: str, schema: str) -> None:
        """Set the read schema of a Parquet dataset. Columns missing from its files are read as null."""
        self._find(name).schema = schema

    def unregister(self, name: str) -> None:
        """Remove a dataset from the next commit. Its files are retained for readers of earlier snapshots."""
        self._data_sets.pop(name, None)

    def replace(
        self, name: str, rows: DataFrame, range_col: str | None = None
    ) -> DataFrame:
        """Replace the full contents of a dataset and return the written rows.

        With ``range_col``, rows are range-partitioned and sorted by that column, so lookups can skip files.
        """
        folder, written_df = self._write(
            name, _range_partition_and_sort(rows, range_col)
        )
        self.register(name, folder, written_df.schema.toDDL())
        return written_df

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``rows``, replacing all stored rows with matching keys, and return the written rows.

        They are stored as a change set, so the cost scales with the batch size, not the dataset size.
        """
        return self._add(name, rows, list(key), key[0])

    def append(self, name: str, rows: DataFrame, range_col: str) -> DataFrame:
        """Append to an unkeyed dataset that is looked up by ``range_col``, and return the written rows."""
        return self._add(name, rows, [], range_col)

    def commit(self) -> None:
        """Commit all writes atomically. Raises ``FileExistsError`` if another writer committed first."""
        temp_path = f"{self.root}/commits/_{uuid.uuid4().hex}"
        manifest = {
            name: asdict(dataset) for name, dataset in sorted(self._data_sets.items())
        }
        files.write_text(self.spark, temp_path, json.dumps(manifest, indent=2))
        files.move(
            self.spark, temp_path, f"{self.root}/commits/{self.version + 1:010d}.json"
        )
        self.version += 1

    def expired_paths(self, keep_commits: int) -> list[str]:
        """Return the paths that a retention job may delete while no job is writing.

        These are expired commits, folders referenced only by them, and folders orphaned by failed jobs.
        """
        if keep_commits < 1:
            raise ValueError("at least the newest commit must be kept")
        commits = self._commits()
        data_dir = f"{self.root}/data/"
        expired_commits = commits[:-keep_commits]
        active_folders = self._folders_of(commits[-keep_commits:])
        candidates = {
            data_dir + name for name in files.list_names(self.spark, data_dir)
        }
        candidates |= {
            folder
            for folder in self._folders_of(expired_commits)
            if folder.startswith(data_dir)
        }
        unreferenced = (
            candidates
            - active_folders
            - {folder.rpartition("/")[0] for folder in active_folders}
        )
        return [f"{self.root}/commits/{commit}" for commit in expired_commits] + sorted(
            unreferenced
        )

    def _add(
        self, name: str, rows: DataFrame, key: list[str], range_col: str
    ) -> DataFrame:
        """Write a change set, sorted for Parquet page skipping. Range partitioning is deferred to compaction."""
        rows = rows.sortWithinPartitions(range_col)
        if name not in self:
            return self.replace(name, rows)
        folder, written_df = self._write(name, rows)
        if not written_df.isEmpty():
            dataset = self._data_sets[name]
            dataset.folders.append(self._relative(folder))
            dataset.key = key
            if len(dataset.folders) - 1 > MAX_CHANGE_SETS:
                self._compact(name, dataset, range_col)
        return written_df

    def _compact(self, name: str, dataset: _DataSet, range_col: str) -> None:
        base_df, *change_sets = self._layers(dataset)
        rewrite_base = (
            reduce(DataFrame.unionByName, change_sets).count()
            >= MAX_CHANGED_FRACTION * base_df.count()
        )
        merged_df = (
            self.read(name)
            if rewrite_base
            else _merge_change_sets(change_sets, dataset.key)
        )
        folder, _ = self._write(name, _range_partition_and_sort(merged_df, range_col))
        dataset.folders[0 if rewrite_base else 1 :] = [self._relative(folder)]

    def _write(self, name: str, rows: DataFrame) -> tuple[str, DataFrame]:
        folder = self.new_folder(name)
        rows.write.parquet(folder)
        return folder, self.spark.read.schema(rows.schema).parquet(folder)

    def _find(self, name: str) -> _DataSet:
        if name not in self:
            raise FileNotFoundError(f"{self.root} holds no data set named {name!r}")
        return self._data_sets[name]

    def _layers(self, dataset: _DataSet) -> list[DataFrame]:
        return [
            self.spark.read.schema(dataset.schema).parquet(folder)
            for folder in self._paths(dataset)
        ]

    def _relative(self, folder: str) -> str:
        return files.qualify_path(self.spark, folder).removeprefix(f"{self.root}/")

    def _paths(self, dataset: _DataSet) -> list[str]:
        return [
            folder if ":/" in folder else f"{self.root}/{folder}"
            for folder in dataset.folders
        ]

    def _commits(self) -> list[str]:
        return files.list_names(self.spark, f"{self.root}/commits")

    def _read_commit(self, commit: str) -> dict[str, _DataSet]:
        manifest = json.loads(
            files.read_text(self.spark, f"{self.root}/commits/{commit}")
        )
        return {name: _DataSet(**fields) for name, fields in manifest.items()}

    def _folders_of(self, commits: list[str]) -> set[str]:
        datasets = (
            dataset
            for commit in commits
            for dataset in self._read_commit(commit).values()
        )
        return {folder for dataset in datasets for folder in self._paths(dataset)}


def _range_partition_and_sort(rows: DataFrame, column: str | None) -> DataFrame:
    return (
        rows.repartitionByRange(column).sortWithinPartitions(column) if column else rows
    )


def _merge_change_sets(change_sets: list[DataFrame], key: list[str]) -> DataFrame:
    """Return each key's rows from the latest change set containing it. Without a key, union all change sets."""
    if not key or len(change_sets) == 1:
        return reduce(DataFrame.unionByName, change_sets)
    versioned_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("_set", lit(i)) for i, df in enumerate(change_sets)),
    )
    latest_first = Window.partitionBy(*key).orderBy(desc("_set"))
    return (
        versioned_df.withColumn("_set", rank().over(latest_first))
        .filter(col("_set") == 1)
        .drop("_set")
    )
