"""Tests for subword segmentation sampling against exhaustive enumeration, and for lossless round trips."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from reelmart.llm import jobs, lattice, pieces
from tests.comparing import assert_same_rows
from tests.llm.made_up import DOCS_SCHEMA, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def vocabulary() -> lattice.Vocabulary:
    return pieces.load_vocabulary()


@pytest.fixture(scope="module")
def sample(vocabulary):
    sampler = lattice.SegmentationSampler(vocabulary, pieces.ALPHA)
    return lambda texts: sampler.encode(
        pa.array(texts, pa.string()), pa.array(np.arange(len(texts)) * 7_919)
    )


@pytest.mark.parametrize("text", ["there", "a  in", "нет"])
def test_segmentations_are_sampled_in_proportion_to_weight(vocabulary, sample, text):
    id_by_surface = {
        surface: piece_id
        for piece_id, surface in enumerate(vocabulary.surfaces)
        if piece_id not in vocabulary.byte_ids
    }

    def enumerate_segmentations(suffix: bytes) -> list[tuple]:
        piece_ends = [
            end for end in range(1, len(suffix) + 1) if suffix[:end] in id_by_surface
        ]
        return (
            [
                (id_by_surface[suffix[:end]], *tail)
                for end in piece_ends
                for tail in enumerate_segmentations(suffix[end:])
            ]
            if suffix
            else [()]
        )

    segmentations = enumerate_segmentations(f" {text}".encode())
    weights = {
        segmentation: math.exp(
            pieces.ALPHA * vocabulary.log_probabilities[list(segmentation)].sum()
        )
        for segmentation in segmentations
    }
    sample_counts = Counter(map(tuple, sample([text] * 30_000).to_pylist()))
    assert set(sample_counts) <= set(weights) and len(sample_counts) > 3
    for segmentation, weight in weights.items():
        assert sample_counts[segmentation] / 30_000 == pytest.approx(
            weight / sum(weights.values()), abs=0.012
        )


@settings(max_examples=150, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.none() | strategies.text() | strategies.text(" ▁\n\0aé</s>😀𪚥"),
        min_size=1,
    )
)
def test_arbitrary_text_round_trips(vocabulary, sample, texts):
    assert vocabulary.decode(sample(texts)).cast(pa.string()).to_pylist() == texts


def test_sampling_is_independent_of_long_chunk_threshold(sample, monkeypatch):
    texts = [generate_text(40, 1), "a" * 150, " " * 100, "нет𪚥" * 9]
    expected = sample(texts)
    monkeypatch.setattr(lattice, "LONG_CHUNK", 2)
    assert sample(texts) == expected


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, " </s>▁"),
        (3, generate_text(80, 1)),
        (3, generate_text(80, 1)),
        (4, generate_text(80, 1)),
    ]
    rows.append((5, generate_text(250_000, 2) + "a" * 20_000))
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    encoded_df = pieces.encode(docs_df, vocabulary).cache()
    assert_same_rows(pieces.encode(docs_df.repartition(3), vocabulary), encoded_df)
    assert_same_rows(
        pieces.decode(with_conflicting_columns(encoded_df), vocabulary).select(
            "doc_id", "text"
        ),
        rows,
    )

    rows_by_id = {row.doc_id: row for row in encoded_df.collect()}
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids or [])
        for row in rows_by_id.values()
    )
    assert (rows_by_id[1].piece_ids, rows_by_id[2].piece_ids) == (None, [])
    reseeded_row = pieces.encode(
        docs_df.where("doc_id = 3"), vocabulary, seed=1
    ).first()
    assert rows_by_id[4].piece_ids != rows_by_id[3].piece_ids != reseeded_row.piece_ids


def test_decode_skips_invalid_and_control_ids(spark, vocabulary):
    letter_id = vocabulary.surfaces.index(b" a")
    utf8_lead_byte_id = int(vocabulary.byte_ids[0xC3])
    encoded_df = spark.createDataFrame(
        [([1, letter_id, None, -5, 99_999, utf8_lead_byte_id, 2], 0)],
        "piece_ids array<long>, text int",
    )
    assert pieces.decode(encoded_df, vocabulary).first().text == "a�"


def test_sentencepiece_decodes_job_output(spark, small_dir):
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    assert {
        row.doc_id: processor.decode(row.piece_ids)
        for row in jobs.sampled_pieces(spark, small_dir).collect()
    } == texts
