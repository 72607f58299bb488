"""Tests for erasing expired visitor data. All visitor keys and IP addresses are synthetic."""

import json
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from reelmart.gold.jobs import visitor_data_expiry
from reelmart.rawzone.layout import erase_fields
from reelmart.sources.files import FileTree
from tests.made_up import make_play_row


def read_all_files(folder: Path) -> str:
    files = [path for path in folder.rglob("*") if path.is_file()]
    return str(
        [
            (
                pq.ParquetFile(path).read().to_pylist()
                if path.suffix == ".parquet"
                else path.read_bytes()
            )
            for path in files
        ]
    )


def test_erases_only_specified_fields_of_specified_records(tmp_path):
    tree = FileTree(fs.LocalFileSystem(), str(tmp_path))
    json_template = r'[{"ip": "stays"}, {"note": "{\"ip\": 1", "in": {"ip": 1.50}, "\u0069p" : %s, "n": 1e2}]'
    tree.write("a.json", json_template % '["x"]')
    erase_fields(["ip"], tree, "a.json", [1])
    assert tree.read("a.json") == json_template % "null"


def test_erasure_step_count_is_independent_of_other_fields_and_trailing_records(
    tmp_path,
):
    tree = FileTree(fs.LocalFileSystem(), str(tmp_path))

    def count_steps(other_fields: int, later_records: int) -> int:
        record = {f"field{n}": "{value}" for n in range(other_fields)} | {
            "note": "ip",
            "ip": "192.0.2.1",
        }
        tree.write("a.json", json.dumps([record] * (1 + later_records)))
        trace_hits, previous_tracer = [], sys.gettrace()

        def trace(frame, *_):
            trace_hits.append(frame.f_code is erase_fields.__code__)
            return trace

        sys.settrace(trace)
        try:
            erase_fields(["ip"], tree, "a.json", [0])
        finally:
            sys.settrace(previous_tracer)
        assert (
            json.loads(tree.read("a.json"))
            == [record | {"ip": None}] + [record] * later_records
        )
        return sum(trace_hits)

    assert count_steps(other_fields=50, later_records=50) == count_steps(
        other_fields=0, later_records=1
    )
