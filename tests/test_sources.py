"""Test the API client and file tree using test doubles. The host and token are dummy values."""

import io
from datetime import date
from urllib.error import HTTPError

import pytest
from pyarrow import fs

from reelmart.sources.files import FileTree, open_tree

BASE_URL = "https://stats.example/v1"
DATE_RANGE = date(2026, 5, 7), date(2026, 5, 8)


class FakeUrlopen:
    """Test double for `urlopen` that replays the given HTTP status codes or exceptions in order."""

    def __init__(self, *outcomes):
        self.script = list(outcomes)
        self.asked = []

    def __call__(self, request, timeout):
        self.asked.append((request, timeout))
        outcome = self.script.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        if outcome != 200:
            raise HTTPError(request.full_url, outcome, "refused", None, None)
        response = io.BytesIO(b"[]")
        response.status = 200
        return response


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    sleep_durations = []
    monkeypatch.setattr("time.sleep", sleep_durations.append)
    return sleep_durations


class FlakyFileSystem:
    """Local file system wrapper that raises `OSError` on the first `failures` writes."""

    def __init__(self, failures: int):
        self.failures = failures
        self.local = fs.LocalFileSystem()

    def __getattr__(self, name):
        return getattr(self.local, name)

    def open_output_stream(self, path, **options):
        self.failures -= 1
        if self.failures >= 0:
            raise OSError("made-up outage")
        return self.local.open_output_stream(path, **options)


def test_write_makes_three_attempts_and_preserves_existing_file_on_failure(
    tmp_path, waits
):
    FileTree(FlakyFileSystem(2), str(tmp_path)).write("a/b.json", "old")
    assert waits == [2, 4]
    with pytest.raises(OSError, match="outage"):
        FileTree(FlakyFileSystem(3), str(tmp_path)).write("a/b.json", "new")
    assert (tmp_path / "a/b.json").read_text() == "old"


@pytest.mark.parametrize(
    "path", ["../outside.json", "/absolute.json", "a/../../outside.json"]
)
def test_file_tree_prevents_path_traversal(tmp_path, path):
    tree = FileTree(fs.LocalFileSystem(), str(tmp_path / "tree"))
    tree.write(path, "content")
    assert tree.read(path) == "content"
    assert [
        file_path.relative_to(tmp_path).parts[0]
        for file_path in tmp_path.rglob("*.json")
    ] == ["tree"]


@pytest.mark.parametrize("name", ["", "..", "media_id=" + "é" * 300, "a\0b"])
def test_invalid_file_names_round_trip_through_listing(tmp_path, name):
    tree = FileTree(fs.LocalFileSystem(), str(tmp_path))
    tree.write(f"top/{name}/{name}", "content")
    assert list(tree.folders("top")) == [f"top/{name}"]
    assert f"top/{name}/{name}" in dict(tree.files(f"top/{name}"))


def test_open_tree_resolves_uris_like_spark(spark, tmp_path):
    assert open_tree(spark, f"file://{tmp_path}/a b/").root == f"{tmp_path}/a b"

    # The S3 endpoint and credentials are dummy values; no requests are sent.
    session = spark.newSession()
    s3a_config = {
        "endpoint": "https://store.example",
        "endpoint.region": "north",
        "access.key": "a",
        "secret.key": "b",
    }
    for key, value in s3a_config.items():
        session.conf.set(f"fs.s3a.{key}", value)
    tree = open_tree(session, "s3a://lake/raw/")
    assert (tree.root, tree.store.region, tree.can_rename) == (
        "lake/raw",
        "north",
        False,
    )
