"""Atomic publishing that isolates readers from failed builds, either per table or per version of all four tables."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelmart.gold.store import GoldStore
from reelmart.plans.star import STAR_TABLES, Feed, StarTable
from reelmart.session import run_concurrently
from reelmart.storage.commits import CommitLog
from reelmart.storage.folders import StoragePath

logger = logging.getLogger(__name__)


class IsolatedBuild:
    """Populates a new gold directory, building each table as an independent task.

    A task writes to a staging directory and renames the finished table into place. A failed task
    doesn't block the others, and a rerun builds only the missing tables.
    """

    def __init__(self, gold: GoldStore):
        self.gold = gold

    def history(self, table: StarTable) -> CommitLog:
        """Return the log of a table's task runs, each with its status and any error."""
        return CommitLog(self.gold.spark, f"{self.gold.root}/task_status/{table.name}")

    def run_all(
        self, feed: Feed, tables: Sequence[StarTable] = STAR_TABLES
    ) -> dict[StarTable, str]:
        statuses = run_concurrently(
            self.gold.spark, lambda table: self.run(table, feed), tables
        )
        return dict(zip(tables, statuses))

    def run(self, table: StarTable, feed: Feed) -> str:
        """Run one table's task and return its status: built, skipped or failed."""
        try:
            log_entry = {
                "status": (
                    "skipped" if self.gold.has(table) else self._build(table, feed)
                )
            }
        except Exception as error:
            log_entry = {"status": "failed", "error": str(error).partition("\n")[0]}
            logger.error("building %s failed: %s", table.name, log_entry["error"])
        history = self.history(table)
        history.write(history.next_number(), log_entry)
        return log_entry["status"]

    def _build(self, table: StarTable, feed: Feed) -> str:
        spark = self.gold.spark
        staging = GoldStore(spark, f"{self.gold.root}/drafts/{uuid.uuid4().hex}")
        staging.build(table, feed)
        StoragePath(spark, staging.path(table)).move_to(
            StoragePath(spark, self.gold.path(table))
        )
        return "built"


class GoldVersions:
    """Versioned builds of the star schema. Readers see the highest fully published version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = CommitLog(spark, f"{root}/published")

    def current(self) -> int | None:
        return self.log.last()

    def open(self, version: int | None = None) -> GoldStore:
        """Open a published version, by default the current one. Publishing later versions doesn't affect it."""
        version = self.current() if version is None else version
        if not self.log.has(version):
            raise LookupError(f"{self.root} has no published version {version}")
        return self._store(version)

    def publish(
        self, version: int, feed: Feed, tables: Sequence[StarTable] = STAR_TABLES
    ) -> None:
        """Build a version and atomically switch readers to it.

        To resume an interrupted build, call this again with the same feed. Completed tables are reused.
        """
        if self.log.has(version):
            return
        gold = self._store(version)
        run_concurrently(
            self.spark, lambda table: gold.build(table, feed), gold.missing(tables)
        )
        self.log.write(version, [table.name for table in tables])

    def _store(self, version: int) -> GoldStore:
        return GoldStore(self.spark, f"{self.root}/v{version}")
