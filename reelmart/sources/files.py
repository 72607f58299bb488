"""List, read and write whole files under a root folder from within Spark tasks.

Spark's file sources are a poor fit for a zone with one small file per video and day. They hold the
full listing on the driver, silently skip empty files, offer no control over output file names,
and commit folders sequentially on a single thread. Here the paths are rows of a
DataFrame, so listing, pruning and writing all scale with the cluster.
"""

import hashlib
import os
import posixpath
import re
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from reelmart.sources.task_io import RETRY_DELAYS, pickle_module_by_value
from reelmart.storage.folders import StoragePath

# Number of concurrent requests per task to remote storage.
REMOTE_THREADS = 16

# Bytes to prefetch per file. OS read-ahead handles the rest of a larger file.
PREFETCH_BYTES = 128 * 1024

# Names that are invalid in storage are replaced by a hash, preserving any `key=` prefix and `.json` extension.
MAX_NAME_BYTES = 255
NAME_PARTS_PATTERN = re.compile(r"([a-z_]{1,32}=)?.*?(\.json)?", re.DOTALL)
HASHED_NAME_PATTERN = re.compile(r"([a-z_]{1,32}=)?~[0-9a-f]{64}(\.json)?")

# Maps pyarrow S3FileSystem arguments to the equivalent Hadoop configuration keys.
S3_SETTINGS = {
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
}


class FileTree:
    """File access under a mounted folder, HDFS URI or object store URI. Paths are relative to the root.

    A name can be any string without a slash. Names that are empty, `.`, `..`, too long or contain NUL
    are hashed. A hidden sidecar file stores the original name so that listings can restore it.
    """

    def __init__(
        self,
        filesystem: fs.FileSystem,
        root: str,
        retry_delays: Sequence[float] = RETRY_DELAYS,
    ):
        self.store = filesystem
        self.root = root
        self.waits = retry_delays
        self.can_rename = filesystem.type_name in ("local", "hdfs")
        self.threads = 1 if filesystem.type_name == "local" else REMOTE_THREADS

    def files(self, folder: str) -> list[tuple[str, datetime]]:
        """List the path and modification time of each file in a folder. A missing folder is treated as empty."""
        return [
            (path, modified_at) for path, modified_at, _ in self.sized_files(folder)
        ]

    def sized_files(self, folder: str) -> list[tuple[str, datetime, int]]:
        """List the path, modification time and size in bytes of each file in a folder."""
        file_entries = [entry for entry in self._entries(folder) if entry.is_file]
        return [
            (self._path(folder, entry.base_name), entry.mtime, entry.size)
            for entry in file_entries
        ]

    def folders(self, folder: str) -> Iterator[str]:
        """Iterate over subfolder paths. Mounted folders are listed lazily."""
        if self.store.type_name == "local":
            names = _list_mounted_folders(self._locate(folder))
        else:
            names = [
                entry.base_name for entry in self._entries(folder) if not entry.is_file
            ]
        return (self._path(folder, name) for name in names)

    def prefetch(self, path: str) -> None:
        """Ask the OS to prefetch a file on a mounted disk, so that I/O waits overlap across files."""
        if self.store.type_name == "local" and hasattr(os, "posix_fadvise"):
            with suppress(OSError), open(
                self._locate(path).encode(), "rb", buffering=0
            ) as file:
                os.posix_fadvise(
                    file.fileno(), 0, PREFETCH_BYTES, os.POSIX_FADV_WILLNEED
                )

    def read_bytes(self, path: str) -> bytes | None:
        """Return a file's content, or None if it does not exist."""
        try:
            with self.store.open_input_stream(
                self._locate(path), compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def read(self, path: str) -> str | None:
        content = self.read_bytes(path)
        return None if content is None else content.decode()

    def write(self, path: str, content: str | bytes) -> None:
        """Create or overwrite a file, retrying on storage errors."""
        content = content.encode() if isinstance(content, str) else content
        for delay in self.waits[:-1]:
            try:
                return self._put(path, content)
            except OSError:
                time.sleep(delay)
        return self._put(path, content)

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self.store.open_input_file(self._locate(path))

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Open a stream for an atomic write. Uploads are already atomic; file systems need a temp file and rename."""
        write_path = target_path = self._locate(path)
        if self.can_rename:
            self.store.create_dir(posixpath.dirname(target_path))
            write_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.tmp"
        with self.store.open_output_stream(write_path, compression=None) as stream:
            yield stream
        if self.can_rename:
            self.store.move(write_path, target_path)

    def _put(self, path: str, content: bytes) -> None:
        segments = path.split("/")
        for depth, name in enumerate(segments):
            if _to_storage_name(name) != name:
                with self.create(
                    "/".join([*segments[:depth], f".{_to_storage_name(name)}.name"])
                ) as stream:
                    stream.write(name.encode())
        with self.create(path) as stream:
            stream.write(content)

    def _entries(self, folder: str) -> list[fs.FileInfo]:
        try:
            return self.store.get_file_info(
                fs.FileSelector(self._locate(folder), allow_not_found=True)
            )
        except NotADirectoryError:
            return []

    def _path(self, folder: str, stored_name: str) -> str:
        name = (
            self.read(f"{folder}/.{stored_name}.name")
            if HASHED_NAME_PATTERN.fullmatch(stored_name)
            else None
        )
        return f"{folder}/{stored_name if name is None else name}"

    def _locate(self, path: str) -> str:
        return "/".join([self.root, *map(_to_storage_name, path.split("/"))])


def _to_storage_name(name: str) -> str:
    if (
        name not in ("", ".", "..")
        and "\0" not in name
        and len(name.encode()) <= MAX_NAME_BYTES
    ):
        return name
    key_prefix, extension = NAME_PARTS_PATTERN.fullmatch(name).groups("")
    return f"{key_prefix}~{hashlib.sha256(name.encode()).hexdigest()}{extension}"


def _list_mounted_folders(location: str) -> Iterator[str]:
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
        location
    ) as entries:
        yield from (entry.name for entry in entries if entry.is_dir())


def open_tree(spark: SparkSession, root: str) -> FileTree:
    """Return a FileTree for `root`, resolving the path the same way as Spark's readers."""
    if root.startswith(("s3://", "s3a://")):
        path = root.partition(":")[2].strip("/")
        return FileTree(_s3_store(spark, bucket=path.partition("/")[0]), path)
    scheme, _, location = StoragePath(spark, root).qualified().partition(":")
    if scheme == "file":
        return FileTree(fs.LocalFileSystem(), location)
    filesystem, path = fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")
    return FileTree(filesystem, path.rstrip("/"))


def _s3_store(spark: SparkSession, bucket: str) -> fs.FileSystem:
    """Build an S3 client from Spark's Hadoop configuration. Unset options fall back to each executor's environment."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    options = {
        name: value
        for name, key in S3_SETTINGS.items()
        if (value := hadoop_conf.get(key))
    }
    if not {"endpoint_override", "region"} & set(options):
        options["region"] = fs.resolve_s3_region(bucket)
    return fs.S3FileSystem(**options)


pickle_module_by_value(__name__)
