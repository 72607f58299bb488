"""Tests for license scanning: the winnowing guarantee, banded alignment and detection of injected notices."""

from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelmart.llm import jobs
from reelmart.llm.alignment import (
    GAP,
    NGRAM_SIZE,
    MATCH,
    MISMATCH,
    WINDOW_SIZE,
    align,
    winnow,
)
from reelmart.llm.licenses import (
    MIN_COVERAGE,
    LicenseScanner,
    load_common_templates,
    find_license_matches,
)
from tests.llm.made_up import DOCS_SCHEMA, generate_text, with_conflicting_columns

LICENSE_TEXTS = [
    (name, text.replace("{", "").replace("}", "").strip())
    for name, text in load_common_templates()
]
MIT = max((text for name, text in LICENSE_TEXTS if name == "MIT"), key=len)
NOTICES = {
    "All-Rights-Reserved": "All rights reserved",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
}


@pytest.fixture(scope="module")
def scan():
    scanner = LicenseScanner(load_common_templates(), MIN_COVERAGE)
    return lambda text: scanner(pa.array(["é", text]))[0][1]


def test_shared_passage_of_guaranteed_length_yields_common_fingerprint():
    rng = Random(0)
    for _ in range(300):
        passage = rng.randbytes(NGRAM_SIZE + WINDOW_SIZE - 1)
        assert set(winnow(passage)[1]) & set(
            winnow(rng.randbytes(30) + passage + rng.randbytes(30))[1]
        )
    assert len(winnow(rng.randbytes(70_000))[0]) == pytest.approx(
        70_000 * 2 / (WINDOW_SIZE + 1), rel=0.03
    )


@pytest.mark.parametrize(("diagonal", "reach"), [(0, 40), (5, 3), (-4, 2)])
def test_alignment_matches_banded_smith_waterman(diagonal, reach):
    rng = np.random.default_rng(reach)
    for _ in range(40):
        template = rng.integers(0, 4, 20)
        text = rng.integers(0, 4, 30)
        scores = np.zeros((21, 31), int)
        for row, column in np.ndindex(20, 30):
            if abs(column - row - diagonal) <= reach:
                diagonal_score = scores[row, column] + (
                    MATCH if template[row] == text[column] else MISMATCH
                )
                scores[row + 1, column + 1] = max(
                    0,
                    diagonal_score,
                    scores[row, column + 1] + GAP,
                    scores[row + 1, column] + GAP,
                )
        score, pairs = align(template, text, diagonal, reach)
        assert score == scores.max()
        assert (template[pairs[:, 0]] == text[pairs[:, 1]]).all() and (
            np.diff(pairs, axis=0) > 0
        ).all()


@pytest.mark.parametrize(
    ("name", "wording"), LICENSE_TEXTS, ids=[name for name, _ in LICENSE_TEXTS]
)
def test_detects_each_template_with_correct_code_point_offsets(scan, name, wording):
    text = f"é😀 {generate_text(50, 1)}\n# {wording.upper()} {generate_text(50, 2)}"
    ((license_name, coverage, start, end, spans),) = scan(text)
    assert (license_name, coverage, text[start:end], spans) == (
        name,
        1.0,
        wording.upper().rstrip("./"),
        [(start, end)],
    )


def test_edited_license_reports_partial_coverage(scan):
    edited_words = MIT.split()
    edited_words[20:30], edited_words[70:70] = [], generate_text(12, 1).split()
    edited_words[100] = "changed"
    ((name, coverage, _, _, spans),) = scan(" ".join(edited_words))
    assert name == "MIT" and 0.9 < coverage < 0.95 and len(spans) == 3
    assert scan(" ".join(MIT.split()[:60])) == []


def test_notice_requires_keywords_and_matches_every_occurrence(scan):
    assert (
        scan(
            "Released under the Other License. Licensed under the Apache License, Version 1.1. Rights reserved"
        )
        == []
    )
    assert [match[0] for match in scan("All rights reserved. " * 30)] == [
        "All-Rights-Reserved"
    ] * 30


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("// SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"]),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */", ["GPL-2.0-or-later"]),
        ("# SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT"]),
        ("# SPDX-License-Identifier: LicenseRef-Own", []),
        (
            "   GNU LESSER GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n Copyright (C) 2007",
            ["LGPL-3.0"],
        ),
        (
            "under the terms of the GNU Free Documentation License, Version 1.3 or any later version",
            ["GFDL-1.3"],
        ),
    ],
)
def test_detects_license_from_spdx_tags_and_headings(scan, text, names):
    assert [match[0] for match in scan(text)] == names


def test_job_loads_long_templates_from_directory(spark, make_corpus, tmp_path):
    # Synthetic license text.
    license_text = generate_text(5_000, 1)
    (tmp_path / "Own-1.0.txt").write_text(license_text)
    documents = [
        (1, f"{generate_text(30, 2)} {' '.join(license_text.split()[:4_000])}"),
        (2, MIT),
    ]
    licenses_df = jobs.document_licenses(
        spark, make_corpus(documents=documents), str(tmp_path)
    )
    assert licenses_df.select("licenses", "best_coverage").collect() == [
        ("Own-1.0", 0.8),
        ("", None),
    ]


def test_long_template_with_repeated_phrases_requires_few_alignments():
    # Synthetic license text.
    rng = Random(0)
    license_text = " ".join(
        f"{generate_text(rng.randint(1, 9), 100 + i)} {generate_text(6, rng.randrange(9))}"
        for i in range(150)
    )
    with patch("reelmart.llm.licenses.align", wraps=align) as align_spy:
        ((match,),) = LicenseScanner([("Own", license_text)], MIN_COVERAGE)(
            pa.array([license_text])
        )[0]
    assert match[:2] == ("Own", 1.0) and align_spy.call_count < 60


def test_job_detects_notices_in_fixture_documents(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    expected = {
        doc_id: ",".join(name for name, notice in NOTICES.items() if notice in text)
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            jobs.document_licenses(spark, medium_dir)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )


def test_handles_edge_case_rows_and_custom_templates(spark):
    license_text = "You may share this text freely"
    rows = [
        (1, None),
        (2, ""),
        (None, license_text),
        (3, license_text),
        (3, license_text),
        (4, f"{generate_text(300_000, 1)} {license_text}"),
        (5, "a" * 99_999),
    ]
    results = find_license_matches(
        with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA)),
        [("First", license_text), ("Twin", license_text)],
    ).collect()
    assert [[match.license for match in row.matches] for row in results] == [
        [],
        [],
        *[["First"]] * 4,
        [],
    ]
    with pytest.raises(ValueError):
        LicenseScanner([("Short", "too short")], MIN_COVERAGE)
