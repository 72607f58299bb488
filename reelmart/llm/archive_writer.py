"""Write web pages to ZIP-packaged archives: a stored WARC file and its index, in the WACZ layout."""

import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    nullif,
    sha2,
    struct,
    unhex,
    when,
)

from reelmart.llm import warc
from reelmart.llm.zip_directory import GZIP
from reelmart.operators.lookup import lookup
from reelmart.sources.files import FileTree, open_tree
from reelmart.sources.task_io import pickle_module_by_value
from reelmart.storage.folders import materialize

# Table listing a directory's packages. Orphan files from failed tasks aren't listed, so they are never read.
MANIFEST = "manifest"

WARC_NAME = "data.warc.gz"
GZIP_LEVEL = 3

# A task rolls over to a new package at either limit, which bounds the size of the index it has to sort.
MAX_PACKAGE_BYTES = 1 << 30
MAX_PACKAGE_RECORDS = 200_000

# Number of pages converted to Python objects at a time.
PAGE_BATCH_SIZE = 256


def write_archives(
    pages_df: DataFrame,
    archive_dir: str,
    least_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_records: int = MAX_PACKAGE_RECORDS,
) -> None:
    """Write one record per row of `pages_df` (`page_id`, `url`, `html`) to packages in a new `archive_dir`.

    Identical payloads of at least `least_revisit_bytes` are deduplicated: the page with the smallest
    ID is written as the response, and the others as revisits of it. Null IDs sort last, ties are
    broken by URL, and duplicate rows produce duplicate records. Null HTML becomes an empty payload,
    and a missing URL becomes `about:blank`. Extra columns are ignored, and empty input produces no
    packages. Only digests are aggregated: payloads are not shuffled unless there are too many
    duplicate digests to broadcast.
    """
    hashed_df = pages_df.select(
        col("page_id").cast("long"),
        coalesce(nullif(col("url").cast("string"), lit("")), lit("about:blank")).alias(
            "url"
        ),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    page_key = struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    by_digest = hashed_df.where(F.length("payload") >= least_revisit_bytes).groupBy(
        "digest"
    )
    duplicates_df = by_digest.agg(
        F.min(page_key).alias("first"), count("*").alias("pages")
    ).where("pages > 1")
    records_df = lookup(
        hashed_df, materialize(duplicates_df.drop("pages")), ["digest"]
    ).select(
        "page_id",
        "url",
        "payload",
        when(col("first") != page_key, col("first")).alias("original"),
    )

    writer = PackageWriter(
        open_tree(pages_df.sparkSession, archive_dir),
        captured_at or datetime.now(UTC),
        package_records,
    )
    records_df.mapInArrow(writer, "package string, records long").write.parquet(
        f"{archive_dir}/{MANIFEST}"
    )


class PackageWriter:
    """Streams a task's pages into uniquely named packages, so a task retry never overwrites a file."""

    def __init__(self, tree: FileTree, captured_at: datetime, package_records: int):
        self.tree = tree
        self.package_records = package_records
        self.date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        self.timestamp = f"{captured_at.astimezone(UTC):%Y%m%d%H%M%S}"

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, PAGE_BATCH_SIZE)
            for batch in batches
            for start in range(0, len(batch), PAGE_BATCH_SIZE)
        )
        pages = chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
        for first_page in pages:
            package_name = f"pages-{uuid.uuid4().hex}.wacz"
            with self.tree.create(package_name) as stream, ZipFile(
                stream, "w"
            ) as package:
                num_records = self._fill(package, chain([first_page], pages))
            yield pa.record_batch({"package": [package_name], "records": [num_records]})

    def _fill(self, package: ZipFile, pages: Iterator[dict]) -> int:
        """Write pages up to the package limits and return the record count.

        Records are gzipped individually inside an uncompressed ZIP member to allow random access.
        """
        index, offset = [], 0
        with package.open(f"archive/{WARC_NAME}", "w", force_zip64=True) as member:
            for page in pages:
                record = self._record(**page)
                length = member.write(
                    zlib.compress(record.to_bytes(), GZIP_LEVEL, GZIP)
                )
                uri, digest = (
                    record.fields["WARC-Target-URI"],
                    record.fields["WARC-Payload-Digest"],
                )
                mime = "warc/revisit" if page["original"] else "text/html"
                location = {"filename": WARC_NAME, "offset": offset, "length": length}
                index.append(
                    warc.format_cdxj_line(
                        uri,
                        self.timestamp,
                        mime=mime,
                        status=200,
                        digest=digest,
                        **location,
                    )
                )
                offset += length
                if offset >= MAX_PACKAGE_BYTES or len(index) >= self.package_records:
                    break
        package.writestr("indexes/index.cdxj", "".join(sorted(index)), ZIP_DEFLATED)
        resources = [
            {"path": entry.filename, "bytes": entry.file_size}
            for entry in package.infolist()
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
        return len(index)

    def _record(
        self, page_id: int | None, url: str, payload: bytes, original: dict | None
    ) -> warc.Record:
        digest = warc.payload_digest(payload)
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": self._record_id(page_id, url, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": warc.encode_target_uri(url),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if not original:
            return warc.Record(fields, warc.build_http_header(len(payload)) + payload)
        fields["WARC-Profile"] = warc.IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = self._record_id(
            original["page_id"], original["url"], digest
        )
        fields["WARC-Refers-To-Target-URI"] = warc.encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = self.date
        return warc.Record(fields, warc.build_http_header(len(payload)))

    def _record_id(self, page_id: int | None, url: str, digest: str) -> str:
        """Return a deterministic record ID, so a revisit can reference a record written by another task."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.date} {page_id} {digest} {url}').urn}>"


pickle_module_by_value(__name__)
