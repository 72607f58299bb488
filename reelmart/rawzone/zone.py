"""Read and write the raw zone as DataFrames.

A large zone exceeds the file system cache, so opening files in random order costs several disk
reads per file. For locality, small files are partitioned by video and month, and each task
processes its files in sorted order. Large files are distributed across tasks individually.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    current_timestamp,
    explode,
    expr,
    get,
    left,
    length,
    lit,
    octet_length,
    size,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, LongType, StructType, TimestampType

from reelmart.operators.keyed import latest_per_key
from reelmart.operators.lookup import lookup
from reelmart.rawzone import layout
from reelmart.schemas import TEXT, struct_of
from reelmart.settings import RECORDS_PER_FILE, RECORDS_PER_TASK, task_count_for_rows
from reelmart.sources.files import open_tree
from reelmart.sources.tables import Tables
from reelmart.sources.task_io import for_each_row, repartition_work
from reelmart.storage.commits import UpsertTable
from reelmart.storage.folders import (
    StoragePath,
    force_evaluation,
    new_folder,
    materialize,
)

logger = logging.getLogger(__name__)

WRITE_ORDER = ("landing", "written_at")
PATH = struct_of(file_path=TEXT)
LISTED_FILE = struct_of(PATH, modified_at=TimestampType(), file_bytes=LongType())

# Files up to this size are partitioned by video and month rather than individually.
SMALL_FILE_BYTES = 256 * 1024
SMALL_FILE_RECORDS = 500


def dataset_of(path_col: str) -> Column:
    """Extract the dataset (the top-level folder) from a path column."""
    return substring_index(path_col, "/", 1)


def folder_of(path_col: str) -> Column:
    """Extract the day folder from a document path column."""
    return substring_index(path_col, "/", 3)


class RawZone:
    """The raw zone at `root`, or a new one on shared storage. Supports one writer at a time.

    `journal` records each written document with its timestamp, its `landing` (batch number), and the
    number of `parts` its records were split into. File modification times don't survive a copy or a
    restore, and using them for change detection would require a full listing.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_folder(spark, "raw")
        self.tree = open_tree(spark, self.root)
        self.journal = UpsertTable(
            spark,
            f"{self.root}/journal",
            "file_path string, written_at timestamp, landing int, parts bigint",
            lambda writes: latest_per_key(writes, ["file_path"], WRITE_ORDER),
        )

    def has(self, dataset: str) -> bool:
        return StoragePath(self.spark, f"{self.root}/{dataset}").exists()

    def documents(self, *datasets: str, timed: bool = False) -> DataFrame:
        """Read all documents in the given datasets, from any writer. See `documents_in` for the columns."""
        dataset_indices = self.spark.range(len(datasets), numPartitions=len(datasets))
        dataset_folders = dataset_indices.select(
            get(lit(list(datasets)), col("id").cast("int"))
        )
        video_folders = self._each(
            dataset_folders, layout.subfolders, struct_of(folder=TEXT)
        )
        return self.documents_in(self.day_folders(video_folders), timed)

    def day_folders(self, video_folders: DataFrame) -> DataFrame:
        """Expand each row into one row per day folder under `folder`, which must be the first column."""
        return self._each(
            repartition_work(video_folders, "folder"),
            layout.subfolders,
            video_folders.schema,
        )

    def documents_in(self, folders: DataFrame, timed: bool = False) -> DataFrame:
        """Read `file_path`, `content` and `dataset` from distinct day folders, opening no other folder.

        `folder` must be the first column; other columns are passed through. `timed` adds the `WRITE_ORDER`
        columns. Files from external writers sort first in that order and use their modification times.
        """
        listing_schema = struct_of(LISTED_FILE, folders.drop("folder").schema)
        files = self._each(
            _sort_by_video(
                repartition_work(folders, _month_prefix(col("folder"))), "folder"
            ),
            layout.documents,
            listing_schema,
        )
        if timed:
            files = files.join(self.journal.read().drop("parts"), "file_path", "left")
            files = files.withColumn(
                "written_at", coalesce("written_at", "modified_at")
            )
        partitioned_files = _repartition_files(
            files, col("file_bytes") > SMALL_FILE_BYTES
        ).drop("modified_at", "file_bytes")
        return self._with_content(partitioned_files).withColumn(
            "dataset", dataset_of("file_path")
        )

    def folders_landed(self, dataset: str, min_landing: int) -> DataFrame:
        """Return each day `folder` of a dataset that was written to in landing `min_landing` or later."""
        writes = self.journal.unfolded().where(
            (col("landing") >= min_landing) & (dataset_of("file_path") == dataset)
        )
        return writes.select(folder_of("file_path").alias("folder")).distinct()

    def read_files(self, files: DataFrame) -> DataFrame:
        """Add `content` to rows whose first column is `file_path`; null if the file does not exist."""
        return self._with_content(
            _sort_by_video(repartition_work(files, "file_path"), "file_path")
        )

    def put(self, files: DataFrame) -> None:
        """Write each row's `content` to its `file_path`, which must be unique. Do not use for documents."""
        force_evaluation(
            self._each(
                files.select("file_path", _content_bytes()), layout.write_file, PATH
            )
        )

    def restore(self, file_writes: DataFrame) -> "RawZone":
        """Restore the latest version of each document from an archive of file writes."""
        documents = file_writes.where(
            col("file_path").rlike(layout.document_pattern(*layout.FILE_STEMS))
        )
        latest = latest_per_key(documents, ["file_path"], ["written_at"])
        files = _repartition_files(latest, octet_length("content") > SMALL_FILE_BYTES)
        output_schema = struct_of(PATH, written_at=TimestampType())
        written = self._each(
            files.select("file_path", _content_bytes(), "written_at"),
            layout.write_file,
            output_schema,
        )
        self._note(written.withColumn("parts", lit(1).cast("bigint")))
        return self

    def land(self, records: DataFrame) -> None:
        """Overwrite each `folder` with its rows' JSON `record` values, leaving other folders unchanged.

        The records are read several times, so cache them if they are expensive to compute.
        """
        self._write_records(records, suffix="")
        logger.info("landed records in %s", self.root)

    def add(self, records: DataFrame, tag: str) -> None:
        """Append records to their folders in files suffixed with `tag`. Reusing a tag overwrites those files."""
        self._write_records(records, suffix=f"-{tag}")

    def erase(self, records: DataFrame, fields: Sequence[str]) -> None:
        """Set `fields` to null in the records at `file_path` and `position`. Each file is updated atomically."""
        files = materialize(
            records.groupBy("file_path").agg(
                collect_list("position").alias("positions")
            )
        )
        partitioned_files = _repartition_files(
            files, array_max("positions") > SMALL_FILE_RECORDS
        )
        force_evaluation(
            self._each(
                partitioned_files,
                partial(layout.erase_fields, fields),
                PATH,
                self.tree.prefetch,
            )
        )

    def _write_records(self, records: DataFrame, suffix: str) -> None:
        """Write records to files of bounded size. Files are journaled first, so a crash can't hide a change."""
        records = records.select("folder", "record")
        num_parts = ceil(count("*") / RECORDS_PER_FILE.get(self.spark)).alias("parts")
        part_paths = transform(
            expr("sequence(0L, parts - 1)"), lambda part: _file_path(part, suffix)
        )
        planned_files = (
            records.groupBy("folder")
            .agg(num_parts)
            .withColumn("file_path", explode(part_paths))
        )
        journal_entries = self._note(
            planned_files.withColumn("written_at", current_timestamp())
        )

        multipart_folders = journal_entries.where("parts > 1").select(
            folder_of("file_path").alias("folder"), "parts"
        )
        partition_key = xxhash64(
            when(col("parts") > 1, col("folder")).otherwise(
                _month_prefix(col("folder"))
            ),
            "part",
        )
        num_partitions = task_count_for_rows(
            self.spark, records.count(), RECORDS_PER_TASK
        )
        partitioned_records = (
            _assign_file_parts(records, multipart_folders)
            .withColumn("lot", partition_key)
            .repartition(num_partitions, "lot")
        )
        records_by_file = partitioned_records.groupBy("lot", "folder", "parts", "part")
        is_single_object = dataset_of("folder").isin(layout.METADATA, layout.STATS) & (
            size("records") == 1
        )
        json_array = expr(
            r"concat('[\n', array_join(sort_array(records), ',\n'), '\n]')"
        )
        files = records_by_file.agg(collect_list("record").alias("records")).select(
            _file_path(col("part"), suffix).alias("file_path"),
            when(is_single_object, get("records", 0))
            .otherwise(json_array)
            .cast("binary")
            .alias("content"),
            when((col("part") == 0) & lit(not suffix), part_paths).alias(
                "whole_folder"
            ),
        )
        force_evaluation(
            self._each(_sort_by_video(files, "file_path"), layout.land_file, PATH)
        )

    def _with_content(self, files: DataFrame) -> DataFrame:
        schema = struct_of(files.schema, content=BinaryType())
        loaded_files = self._each(files, layout.read_file, schema, self.tree.prefetch)
        return loaded_files.withColumn("content", col("content").cast("string"))

    def _note(self, files: DataFrame) -> DataFrame:
        landing = self.journal.log.next_number()
        self.journal.append(landing, files.withColumn("landing", lit(landing)))
        return self.journal.unfolded(landing)

    def _each(
        self,
        df: DataFrame,
        action: Callable,
        output_schema: StructType,
        prefetch: Callable | None = None,
    ) -> DataFrame:
        return for_each_row(
            df, partial(action, self.tree), output_schema, self.tree.threads, prefetch
        )


def open_zone(tables: Tables, raw_dir: str | None) -> RawZone:
    """Open the zone at `raw_dir`, or restore a new one from the data folder's archive if none is given."""
    zone = RawZone(tables.spark, raw_dir)
    return zone if raw_dir else zone.restore(tables.file_writes)


def _month_prefix(folder: Column) -> Column:
    """Strip the day from a day folder path, leaving its video and month prefix."""
    return left(folder, length(folder) - 2)


def _repartition_files(files: DataFrame, is_large: Column) -> DataFrame:
    """Repartition files by video, month and name, so each key holds at most a month of small files."""
    file_key = when(is_large, col("file_path")).otherwise(
        substring_index("file_path", "/", -1)
    )
    return _sort_by_video(
        repartition_work(files, _month_prefix(folder_of("file_path")), file_key),
        "file_path",
    )


def _sort_by_video(df: DataFrame, path_col: str) -> DataFrame:
    """Sort each partition by video. A hash is the first sort key because paths share their leading bytes."""
    return df.sortWithinPartitions(
        xxhash64(substring_index(path_col, "/", 2)), path_col
    )


def _content_bytes() -> Column:
    return col("content").cast("binary")


def _file_path(part: Column, suffix: str) -> Column:
    stem = coalesce(
        *[
            when(dataset_of("folder") == dataset, name)
            for dataset, name in layout.FILE_STEMS.items()
        ]
    )
    part_suffix = when(part > 0, concat(lit("-"), part)).otherwise("")
    return concat("folder", lit("/"), stem, lit(suffix), part_suffix, lit(".json"))


def _assign_file_parts(records: DataFrame, multipart_folders: DataFrame) -> DataFrame:
    """Add `part` and `parts`, spreading a multipart folder's records evenly over its files, duplicates included."""
    single_part_exprs = ["folder", "record", "1L AS parts", "0L AS part"]
    if multipart_folders.isEmpty():
        return records.selectExpr(*single_part_exprs)
    multipart_folders = multipart_folders.distinct()
    # Materialize first so rows get the same ids when a task is retried.
    assigned_records = materialize(
        lookup(records, multipart_folders, ["folder"], "inner")
    ).selectExpr(
        "folder",
        "record",
        "parts",
        "pmod(xxhash64(monotonically_increasing_id()), parts) AS part",
    )
    # A part that receives no records must still overwrite its file.
    part_placeholders = multipart_folders.selectExpr(
        "folder", "NULL", "parts", "explode(sequence(0L, parts - 1))"
    )
    return assigned_records.union(part_placeholders).union(
        lookup(records, multipart_folders, ["folder"], "anti").selectExpr(
            *single_part_exprs
        )
    )
