"""Raw zone directory layout and task-level operations on individual folders and files.

    metadata/media_id=<id>/date=<created day>/metadata.json      one object
    stats_by_date/media_id=<id>/date=<day>/stats.json            one object
    events/media_id=<id>/date=<received day>/events.json         an array; events-1.json, ... if large
    quarantine/<source>/<fetch>/records.json                     records with no valid partition

Re-ingesting a day overwrites its files. Files are never deleted: stale documents are replaced
with an empty array, so any JSON reader sees only the new records.
"""

import json
import posixpath
import re
from collections.abc import Iterator, Sequence

from reelmart.sources.files import FileTree
from reelmart.sources.task_io import pickle_module_by_value

METADATA = "metadata"
STATS = "stats_by_date"
EVENTS = "events"
QUARANTINE = "quarantine"
DATASETS = (METADATA, STATS, EVENTS)

# File name stem for each top-level folder.
FILE_STEMS = {
    METADATA: "metadata",
    STATS: "stats",
    EVENTS: "events",
    QUARANTINE: "records",
}

# Matches a brace or a JSON string, including the trailing colon if the string is a key.
JSON_TOKEN = r'(?P<brace>[{}])|(?P<string>"(?:[^"\\]++|\\.)*+")(?P<colon>\s*:\s*)?'


def document_pattern(*datasets: str) -> str:
    """Return a regex matching document paths in the given datasets."""
    return rf"^({'|'.join(datasets)})/[^/]*/[^/]*/[^/]*\.json\z"


def subfolders(tree: FileTree, folder: str, *details) -> Iterator[tuple]:
    """Yield the path of each immediate subfolder, passing `details` through."""
    return ((path, *details) for path in tree.folders(folder))


def documents(tree: FileTree, folder: str, *details) -> list[tuple]:
    """List the path, modification time and size of each JSON file in a partition, passing `details` through."""
    return [
        (path, *status, *details)
        for path, *status in tree.sized_files(folder)
        if path.endswith(".json")
    ]


def read_file(tree: FileTree, path: str, *details) -> list[tuple]:
    """Return the input row with the file's bytes appended."""
    return [(path, *details, tree.read_bytes(path))]


def write_file(tree: FileTree, path: str, content: bytes, *details) -> list[tuple]:
    """Write a file and return the input row without `content`."""
    tree.write(path, content)
    return [(path, *details)]


def land_file(
    tree: FileTree, path: str, content: bytes, whole_folder: list[str] | None
) -> list[tuple]:
    """Write a file. If `whole_folder` lists the folder's current files, overwrite unlisted documents with `[]`."""
    if whole_folder:
        for stale_path in {
            existing_path
            for existing_path, *_ in documents(tree, posixpath.dirname(path))
        } - set(whole_folder):
            tree.write(stale_path, "[]")
    return write_file(tree, path, content)


def erase_fields(
    fields: Sequence[str], tree: FileTree, path: str, positions: list[int]
) -> list[tuple]:
    """Set `fields` to null in the records at `positions` of a valid JSON document, preserving all other text."""
    text = tree.read(path)
    positions = set(positions)
    decoder = json.JSONDecoder()
    parts = []
    offset = 0
    depth = 0
    position = -1
    last_position = max(positions, default=-1)
    for token in _compile_token_pattern(fields).finditer(text):
        brace, string, colon = token.groups()
        if brace:
            position += depth == 0
            depth += 1 if brace == "{" else -1
            if position > last_position:
                break
        elif (
            colon
            and depth == 1
            and position in positions
            and decoder.raw_decode(string)[0] in fields
        ):
            parts += [text[offset : token.end()], "null"]
            _, offset = decoder.raw_decode(text, token.end())
    return write_file(tree, path, "".join([*parts, text[offset:]]).encode())


def _compile_token_pattern(fields: Sequence[str]) -> re.Pattern:
    """Compile a regex for the next `JSON_TOKEN` that skips, in one match, strings that can't be in `fields`."""
    ignored_string = rf'"(?!(?:{"|".join(map(re.escape, fields))})")[^"\\]*+"'
    return re.compile(rf'(?:[^"{{}}]++|{ignored_string})*+(?:{JSON_TOKEN}|\Z)')


pickle_module_by_value(__name__)
