"""Read ZIP-packaged web archives, such as WACZ files, without extracting them.

`read_index` loads the packages' embedded indexes into a DataFrame of byte ranges. Filter or join it
as needed; `read_records` then fetches only the remaining ranges.
"""

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from reelmart.llm import warc, zip_directory
from reelmart.llm.archive_writer import MANIFEST
from reelmart.operators.keyed import top_per_group
from reelmart.operators.lookup import lookup
from reelmart.sources.files import FileTree, open_tree
from reelmart.sources.task_io import (
    for_each_row,
    pickle_module_by_value,
    repartition_work,
)
from reelmart.storage.folders import StoragePath, materialize

INDEX_NAME_PATTERN = re.compile(r".*\.cdxj?(\.gz)?")

# Input split size. Each work item reads the requested records that start within one split.
SPLIT_BYTES = 4 * 1024 * 1024

# Records separated by at most this many bytes are coalesced into one read request.
MAX_GAP_BYTES = 64 * 1024

INDEX_SCHEMA = (
    "package string, offset long, length long, url string, mime string, digest string"
)
RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, page_id string, refers_to string, "
    "payload_digest string, payload binary"
)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per indexed record: `package`, `offset` and `length` within it, `url`, `mime` and `digest`.

    Reads the packages listed in the directory's manifest, or all `.wacz` and `.zip` files if there is
    no manifest. A package that is corrupt, has no index or has a ZIP-compressed WARC member fails the
    job with an error naming the package.
    """
    tree = open_tree(spark, archive_dir)
    if StoragePath(spark, f"{archive_dir}/{MANIFEST}").exists():
        packages_df = spark.read.parquet(f"{archive_dir}/{MANIFEST}").select("package")
    else:
        files_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.{wacz,zip}")
            .load(archive_dir)
        )
        packages_df = files_df.select(substring_index("path", "/", -1))
    return for_each_row(
        repartition_work(packages_df),
        partial(_read_index_entries, tree),
        StructType.fromDDL(INDEX_SCHEMA),
    )


def read_records(index_df: DataFrame, archive_dir: str) -> DataFrame:
    """Read one record per row of `index_df`.

    Returns `record_id`, `record_type`, `url`, `date`, `page_id`, `refers_to`, `payload` and a
    `payload_digest` computed from the bytes read. A revisit has a null payload and takes its digest
    from its header. Missing fields are null, and extra input columns are ignored. Large packages are
    split across tasks, and a corrupt record fails the job with an error naming the package.
    """
    entries_df = index_df.select("package", "offset", "length")
    by_split = entries_df.groupBy(
        "package", expr(f"offset DIV {SPLIT_BYTES}").alias("stretch")
    )
    splits_df = by_split.agg(
        sort_array(collect_list(struct("offset", "length"))).alias("ranges")
    )
    read_split = partial(
        _read_package_records, open_tree(index_df.sparkSession, archive_dir)
    )
    repartitioned_df = repartition_work(
        splits_df.select("package", "ranges.offset", "ranges.length")
    )
    return for_each_row(repartitioned_df, read_split, StructType.fromDDL(RECORD_SCHEMA))


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the record that a revisit refers to, or null if there is none.

    `records_df` is scanned several times, so materialize it first. A response may have any number of
    revisits, in any package.
    """
    referenced_ids_df = materialize(
        records_df.select(col("refers_to").alias("record_id")).dropna().distinct()
    )
    originals_df = top_per_group(
        lookup(records_df, referenced_ids_df, ["record_id"], "semi"),
        ["record_id"],
        columns,
        1,
    )
    originals_df = originals_df.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    return lookup(records_df.drop("original"), materialize(originals_df), ["refers_to"])


@contextmanager
def _open_package(tree: FileTree, package: str) -> Iterator[pa.NativeFile]:
    """Open a package, prefixing any `ValueError` raised while reading it with the package name."""
    with tree.open(package) as file:
        try:
            yield file
        except ValueError as error:
            raise ValueError(f"{package}: {error}") from error


def _read_index_entries(tree: FileTree, package: str) -> Iterator[tuple]:
    with _open_package(tree, package) as file:
        yield from ((package, *entry) for entry in _locate_records(file))


def _locate_records(file: pa.NativeFile) -> Iterator[tuple]:
    members = list(zip_directory.members(file))
    indexes = [
        member for member in members if INDEX_NAME_PATTERN.fullmatch(member.name)
    ]
    if not indexes:
        raise ValueError("there is no index")
    resolve_member = cache(partial(_resolve_zip_member, members))
    for index in indexes:
        for entry in warc.parse_index_entries(
            zip_directory.read_member_lines(file, index)
        ):
            if missing := {"filename", "offset", "length"} - set(entry):
                raise ValueError(f"an entry of {index.name} has no {min(missing)}")
            member, offset, length = (
                resolve_member(entry["filename"]),
                int(entry["offset"]),
                int(entry["length"]),
            )
            if not 0 <= offset < offset + length <= member.length:
                raise ValueError(
                    f"{member.name} doesn't have {length} bytes from {offset}"
                )
            yield member.offset + offset, length, entry.get("url"), entry.get(
                "mime"
            ), entry.get("digest")


def _resolve_zip_member(
    members: list[zip_directory.ZipMember], filename: str
) -> zip_directory.ZipMember:
    """Resolve an index filename to an uncompressed ZIP member, by path or, more commonly, by unique basename."""
    basename_matches = [
        member
        for member in members
        if posixpath.basename(member.name) == posixpath.basename(filename)
    ]
    candidates = [
        member
        for member in basename_matches
        if member.name in (filename, f"archive/{filename}")
    ] or basename_matches
    stored = [member for member in candidates if member.method == zip_directory.STORED]
    if len(stored) != 1:
        raise ValueError(f"{filename} names {len(stored)} stored members")
    return stored[0]


def _read_package_records(
    tree: FileTree, package: str, offsets: list[int], lengths: list[int]
) -> Iterator[tuple]:
    with _open_package(tree, package) as file:
        for request in _coalesce_ranges(offsets, lengths):
            start = request[0][0]
            data = file.read_at(max(end for _, end in request) - start, start)
            yield from (
                _record_to_row(warc.Record.parse(data[offset - start : end - start]))
                for offset, end in request
            )


def _coalesce_ranges(
    offsets: list[int], lengths: list[int]
) -> list[list[tuple[int, int]]]:
    """Group nearby byte ranges into read requests of (start, end) pairs. Offsets must be sorted."""
    requests = []
    for offset, length in zip(offsets, lengths):
        if not requests or offset - requests[-1][-1][1] > MAX_GAP_BYTES:
            requests.append([])
        requests[-1].append((offset, offset + length))
    return requests


def _record_to_row(record: warc.Record) -> tuple:
    header_names = ("record-id", "type", "target-uri", "date", "page-id", "refers-to")
    payload = record.payload
    header_digest = (
        record.fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    )
    digest = header_digest if payload is None else warc.payload_digest(payload)
    return (
        *[record.fields.get(f"warc-{name}") for name in header_names],
        digest,
        payload,
    )


pickle_module_by_value(__name__)
