"""End-to-end pipeline tests on known cases and empty tables. The toxic term and email address are synthetic."""

import pytest

import corpus_pipeline
from reelmart.llm import pieces, tables
from tests.comparing import assert_same_rows
from tests.llm.made_up import generate_text, with_conflicting_columns


@pytest.fixture
def planted(make_corpus) -> tuple[str, list[tuple]]:
    """Write a test corpus and return its data directory and the expected (doc_id, text) output rows."""
    labelled_docs = [
        (doc_id, generate_text(30, doc_id) + " grok" * (doc_id % 4 == 0))
        for doc_id in range(600)
    ]
    original = generate_text(150, 1_000)
    benchmark_text = generate_text(20, 1_001)
    clean_docs = [
        (700, original),
        (701, None),
        (702, ""),
        (None, "no id"),
        (703, " ".join([generate_text(40, 1_002)] * 5_000)),
    ]
    dropped_docs = [
        (700, original),
        (710, original),
        (711, f"{original} more"),
        (712, f"{generate_text(40, 1_003)} {benchmark_text}"),
    ]
    data_dir = make_corpus(
        documents=[
            *labelled_docs,
            *clean_docs,
            *dropped_docs,
            (713, f"{generate_text(30, 1_004)} grok"),
            (720, "write to jo@example.org"),
        ],
        labels=[(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in labelled_docs],
        benchmark=[(1, benchmark_text)],
    )
    return data_dir, [
        *(row for row in labelled_docs if row[0] % 4),
        *clean_docs,
        (720, "write to [EMAIL]"),
    ]


def test_only_clean_documents_are_encoded(spark, planted):
    data_dir, expected = planted
    decoded = pieces.decode(
        corpus_pipeline.run(spark, data_dir), pieces.load_vocabulary()
    )
    assert_same_rows(decoded.select("doc_id", "text"), expected)


def test_stages_preserve_input_schema(spark, planted):
    data_dir, _ = planted
    input_df = docs = with_conflicting_columns(
        tables.read(spark, data_dir, "documents").where("doc_id IN (701, 720)")
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        assert docs.dtypes == input_df.dtypes
    assert_same_rows(
        docs.select("text", "n_chars"), [(None, None), ("write to [EMAIL]", 16)]
    )


@pytest.mark.parametrize("job", [corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, make_corpus, job):
    assert job(spark, make_corpus()).collect() == []
