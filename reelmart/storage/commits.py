"""Parquet tables with atomic batch commits that stay consistent if a job is interrupted."""

import json
import logging
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import date
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import StructType

from reelmart.session import run_concurrently
from reelmart.storage.folders import StoragePath
from reelmart.storage.parquet import (
    NULL_PARTITION,
    date_partition,
    build_overwrite_writer,
    parse_partition_date,
    quote_identifier,
    table_sql,
    write_empty_partition,
)

logger = logging.getLogger(__name__)

Days = Iterable[date | None]

# Number of folders with the same date and tier that triggers compaction into one folder of the next tier.
COMPACTION_THRESHOLD = 8


def collect_distinct_dates(*dfs: DataFrame) -> list[date | None]:
    """Collect the distinct `date` values of the DataFrames. The result is small: at most one per calendar day."""
    dates_df = dfs[0].select("date")
    for df in dfs[1:]:
        dates_df = dates_df.union(df.select("date"))
    return [row.date for row in dates_df.distinct().collect()]


def is_one_of_dates(dates: list[date | None]) -> Column:
    """Return a null-safe predicate that checks whether `date` is in `dates`."""
    is_listed = col("date").isin([day for day in dates if day])
    return when(isnull("date"), None in dates).otherwise(is_listed)


class CommitLog:
    """A folder of small, numbered JSON commit entries, each immutable and created atomically.

    Before an entry is written, a pointer file records its number and the last committed number. One
    of the two is the latest commit even if the writer fails, so readers don't need to list the folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def has(self, version: int) -> bool:
        return self._note(version).exists()

    def last(self) -> int | None:
        folder = StoragePath(self.spark, self.folder)
        if not folder.exists():
            return None
        try:
            candidates = json.loads(self._pointer().read_text())
        except (Py4JJavaError, ValueError):
            candidates = [
                int(name.removesuffix(".json"))
                for name in folder.names()
                if name.endswith(".json")
            ]
        return next(filter(self.has, sorted(candidates, reverse=True)), None)

    def next_number(self) -> int:
        last_version = self.last()
        return 0 if last_version is None else last_version + 1

    def read(self, version: int) -> Any:
        return json.loads(self._note(version).read_text())

    def read_last(self, default: Any = None) -> Any:
        last_version = self.last()
        return default if last_version is None else self.read(last_version)

    def write(self, version: int, entry: Any) -> None:
        self._pointer().overwrite_text(json.dumps([self.next_number() - 1, version]))
        self._note(version).create_text(json.dumps(entry))

    def _note(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/{version}.json")

    def _pointer(self) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/_last")


class CommittedTable:
    """A single-writer table that applies numbered batches exactly once.

    Each batch is written to its own folder and becomes visible once a commit entry lists the table's
    live folders. A job can therefore read the table to compute its next state, an interrupted write
    leaves the previous state intact, and an already committed batch is skipped. Tables that share
    a `log` can be updated in one atomic commit.

    Earlier batches undergo tiered compaction, so both the number of folders per date and write
    amplification grow only logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        by_date: bool = False,
        log: CommitLog | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2] if log else "table"
        self.schema = StructType.fromDDL(schema)
        self.by_date = by_date
        self.log = log or CommitLog(spark, f"{path}/_commits")
        self.compact_after = compact_after

    def live_folders(self) -> list[str]:
        """Return the data folders referenced by the latest commit. All others are safe to delete."""
        return self.log.read_last({}).get(self.name, [])

    def dates(self, batch: int | None = None) -> list[date | None]:
        """Return the non-empty dates of a date-partitioned table, or of `batch`, which must be the latest batch."""
        return list(
            {
                parse_partition_date(folder)
                for folder in _filter_by_batch(self.live_folders(), batch)
            }
        )

    def read(self, dates: Days | None = None, batch: int | None = None) -> DataFrame:
        """Read the table, optionally pruned to `dates` or the latest `batch` without listing other folders."""
        return self._scan(
            _filter_by_dates(_filter_by_batch(self.live_folders(), batch), dates)
        )

    def sql(self) -> str:
        """Return a query for the stored rows that resolves the latest commit on each run and reads only live folders."""
        version_expr = "bigint(substring_index(_metadata.file_name, '.', 1))"
        entry_expr = (
            f"from_json(max_by(value, {version_expr}), 'map<string, array<string>>')"
        )
        date_suffix = (
            f", '/date=', coalesce(string(date), '{NULL_PARTITION}')"
            if self.by_date
            else ""
        )
        live_folders_sql = f"SELECT {entry_expr}['{self.name}'] FROM text.{quote_identifier(self.log.folder)}"
        return f"{table_sql(self.path, self.schema)} WHERE array_contains(({live_folders_sql}), concat('batch=', batch{date_suffix}))"

    def append(self, batch: int, df: DataFrame) -> None:
        commit(batch, TableChange(self, df))

    def replace(self, batch: int, df: DataFrame, dates: Days | None = None) -> None:
        """Atomically drop `dates` (all rows if None) and append `df`, which may contain any dates."""
        commit(batch, TableChange(self, df, dates))

    def stage(
        self,
        batch: int,
        df: DataFrame,
        retained_folders: list[str],
        *unchanged_dfs: DataFrame,
    ) -> list[str]:
        """Write a batch, compact full tiers of `retained_folders`, and return the folders for the next commit."""
        folder_counts = Counter(
            (_parse_tier(folder), folder.partition("/")[2])
            for folder in retained_folders
        )
        to_compact = [
            folder
            for folder in retained_folders
            if folder_counts[_parse_tier(folder), folder.partition("/")[2]]
            >= self.compact_after
        ]
        folders = sorted(set(retained_folders) - set(to_compact))
        for tier in sorted(set(map(_parse_tier, to_compact))):
            compacted_df = self._scan(
                [folder for folder in to_compact if _parse_tier(folder) == tier]
            )
            folders += self._write(f"batch={batch}_{tier + 1}", compacted_df)
        return folders + self._write(f"batch={batch}", df, *unchanged_dfs)

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).select(
            *self.schema.names
        )

    def _write(
        self, folder: str, df: DataFrame, *unchanged_dfs: DataFrame
    ) -> list[str]:
        target = StoragePath(self.spark, f"{self.path}/{folder}")
        df = df.select(*self.schema.names)
        build_overwrite_writer(df, self.by_date, carried=unchanged_dfs).parquet(
            target.path
        )
        if not self.by_date:
            return [folder]
        written_partitions = [
            f"{folder}/{name}" for name in target.names() if name.startswith("date=")
        ]
        if not written_partitions and self.log.last() is None:
            write_empty_partition(df, target.path, None)
        return written_partitions


class UpsertTable(CommittedTable):
    """A merge-on-read table for frequent small upserts, whose cost scales with batch size, not table size.

    `fold` reduces rows with the table's schema to one row per key. Batches are stored separately
    and merged with `fold` on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self.fold = fold

    def unfolded(self, batch: int | None = None) -> DataFrame:
        """Return the unmerged rows of the table or of its latest `batch`. A key may appear more than once."""
        return super()._scan(_filter_by_batch(self.live_folders(), batch))

    def upsert(self, batch: int, df: DataFrame) -> None:
        self.append(batch, self.fold(df))

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.fold(super()._scan(folders))


class TableChange(NamedTuple):
    """Rows to append to a table after dropping the dates in `replaced` (no dates by default, all if None).

    `carried` holds the existing rows of those dates to carry over unchanged.
    """

    table: CommittedTable
    rows: DataFrame
    replaced: Days | None = ()
    carried: Iterable[DataFrame] = ()


def commit(batch: int, *changes: TableChange) -> None:
    """Atomically apply one batch to tables that share a commit log."""
    log = changes[0].table.log
    last_batch = log.last()
    if last_batch is not None and batch <= last_batch:
        if log.has(batch):
            return
        raise ValueError(
            f"batch {batch} comes after batch {last_batch} in {log.folder}"
        )
    manifest = {} if last_batch is None else log.read(last_batch)

    def stage_change(change: TableChange) -> tuple[str, list[str]]:
        folders = manifest.get(change.table.name, [])
        retained_folders = set(folders) - set(
            _filter_by_dates(folders, change.replaced)
        )
        return change.table.name, change.table.stage(
            batch, change.rows, sorted(retained_folders), *change.carried
        )

    log.write(
        batch, manifest | dict(run_concurrently(log.spark, stage_change, changes))
    )
    logger.info("committed batch %d in %s", batch, log.folder)


def _parse_tier(folder: str) -> int:
    return int(folder.partition("/")[0].partition("_")[2] or 0)


def _filter_by_batch(folders: list[str], batch: int | None) -> list[str]:
    return [
        folder
        for folder in folders
        if batch is None or folder.partition("/")[0] == f"batch={batch}"
    ]


def _filter_by_dates(folders: list[str], dates: Days | None) -> list[str]:
    if dates is None:
        return folders
    partitions = {date_partition(day) for day in dates}
    return [folder for folder in folders if folder.rpartition("/")[2] in partitions]
