"""Tests for Wu-Manber search against brute force, and for the contamination job against its reference SQL."""

import numpy as np
import pytest

from reelmart.llm import jobs
from reelmart.llm.decontamination import benchmark_overlap, drop_contaminated
from reelmart.llm.wu_manber import WuManber
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    assert_matches_reference_sql,
    generate_text,
    with_conflicting_columns,
    words,
)

BENCHMARK_TOKENS = [f"q{i}" for i in range(20)]
BENCHMARK_NGRAM = " ".join(BENCHMARK_TOKENS[:13])
BENCHMARK = [
    (10, " ".join(BENCHMARK_TOKENS)),
    (9, BENCHMARK_NGRAM),
    (9, BENCHMARK_NGRAM),
    (3, "Short, Ítem!"),
    (4, "lone"),
    (5, None),
    (6, "?!"),
    (None, "no id"),
]
DOCUMENTS = [
    (1, f"{generate_text(247, 1)} {BENCHMARK_NGRAM}"),
    (2, f"{generate_text(248, 1)} {BENCHMARK_NGRAM}"),
    (3, "_".join(BENCHMARK_TOKENS[3:]).upper()),
    (4, " ".join(BENCHMARK_TOKENS[:12])),
    (5, " ".join(BENCHMARK_TOKENS[12:])),
    (6, "short Ítem, short ítem, lone lone loner; no id"),
    (7, None),
    (8, ""),
    (9, f"{generate_text(3_000, 2)} {BENCHMARK_NGRAM}"),
]


@pytest.mark.parametrize("length", [1, 2, 3, 5, 13])
def test_search_finds_all_matches_with_small_alphabet(length):
    rng = np.random.default_rng(length)
    text = rng.integers(0, 3, 5_000).astype(np.int32)
    patterns = {
        tuple(text[start : start + length]): start
        for start in rng.integers(0, 4_900, 30)
    }
    matcher = WuManber(text, np.array(list(patterns.values())), length)
    matches = {
        (start, pattern_id)
        for starts, matched_ids in matcher.search(text)
        for start, pattern_id in zip(starts, matched_ids)
    }
    pattern_ids = {pattern: pattern_id for pattern_id, pattern in enumerate(patterns)}
    windows = [
        (start, tuple(text[start : start + length])) for start in range(len(text))
    ]
    assert matches == {
        (start, pattern_ids[window])
        for start, window in windows
        if window in pattern_ids
    }


def test_search_skips_most_positions(monkeypatch):
    symbols = np.random.default_rng(0).integers(0, 5_000, 101_000).astype(np.int32)
    matcher = WuManber(symbols, np.arange(900), 13)
    visited_counts = []
    original_slot = WuManber._slot
    monkeypatch.setattr(
        WuManber,
        "_slot",
        lambda self, text, ends: visited_counts.append(len(ends))
        or original_slot(self, text, ends),
    )
    list(matcher.search(symbols[1_000:]))
    assert sum(visited_counts) < 100_000 / 9


def test_job_matches_reference_sql(spark, small_dir, make_corpus):
    for data_dir in (
        small_dir,
        make_corpus(documents=DOCUMENTS, benchmark=BENCHMARK),
        make_corpus(documents=DOCUMENTS),
    ):
        assert_matches_reference_sql(jobs.benchmark_contamination, spark, data_dir)


def test_overlap_is_independent_of_benchmark_partitioning(any_spark):
    docs_df = any_spark.createDataFrame(DOCUMENTS * 2, DOCS_SCHEMA)
    benchmark_df = any_spark.createDataFrame(BENCHMARK, "item_id long, text string")
    baseline_df = benchmark_overlap(docs_df, benchmark_df)
    assert baseline_df.where("doc_id = 1").first()[1:] == (
        260,
        list(range(247, 260)),
        13,
        ["10", "9"],
        True,
    )
    assert_same_rows(
        benchmark_overlap(docs_df, benchmark_df, part_bytes=70), baseline_df
    )


def test_drops_documents_with_at_least_five_percent_overlap_and_preserves_columns(
    spark,
):
    long_text = " ".join(words(300_000, 3) + BENCHMARK_TOKENS * 800)
    rows = [
        *DOCUMENTS,
        (None, "clean"),
        (None, "clean"),
        (None, BENCHMARK_NGRAM),
        (11, long_text),
    ]
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(BENCHMARK, "item_id long, text string")
    )
    clean_df = drop_contaminated(
        with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA)), benchmark_df
    )
    assert_same_rows(
        clean_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in rows
            if row[0] in (2, 4, 5, 7, 8, 9) or row[1] == "clean"
        ],
    )
