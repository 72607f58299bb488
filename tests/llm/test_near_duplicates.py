"""Tests for MinHash near-duplicate groups against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import jobs
from reelmart.llm.minhash import MinHash
from reelmart.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from reelmart.llm.stars import star_components
from reelmart.llm.tiles import PendingBuckets
from tests.brute_force import min_node_by_component
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    assert_matches_reference_sql,
    generate_text,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def brute_force_clusters(docs: list[tuple], width: int) -> list[tuple]:
    shingled_docs = [(doc_id, shingles(text, width)) for doc_id, text in docs]
    valid_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if doc_id is not None and shingle_set
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid_docs, 2)
        if 100 * len(x & y) >= 80 * len(x | y)
    ]
    component_ids = min_node_by_component(edges)
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids.get(doc_id, doc_id),
            component_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingle_set in shingled_docs
    ]


def make_edge_case_corpus() -> list[tuple]:
    """Build a corpus of chained near-duplicates, near-threshold variants, shared boilerplate and edge-case rows."""
    rng = Random(3)
    texts = []
    chain_words = words(60, 1)
    for step in range(40):
        chain_words = chain_words[3:] + words(3, 100 + step)
        texts.append(" ".join(chain_words))
    for i in range(80):
        edited_words = words(60, 2)
        for position in rng.sample(range(60), rng.randint(1, 4)):
            edited_words[position] = f"edit{i}x{position}"
        texts.append(" ".join(edited_words))
    texts += [
        f"{generate_text(50, 3)} {generate_text(i % 20 + 1, 500 + i)}"
        for i in range(60)
    ]
    texts += [generate_text(30, 4)] * 40 + [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É",
        "é",
        "a b",
        "A\x0bB",
        "a b",
    ]
    texts += [
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        generate_text(60_000, 5),
        generate_text(59_000, 5),
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return docs + [
        (None, generate_text(30, 4)),
        (900, "repeated row"),
        (900, "repeated row"),
        (900, "one"),
        (901, "repeated row"),
    ]


@pytest.mark.parametrize(
    ("session", "width", "slice_shingles"),
    [("spark", 5, 500_000), ("large_spark", 2, 1_500)],
)
def test_duplicate_groups_match_brute_force(request, session, width, slice_shingles):
    docs = make_edge_case_corpus()
    docs_df = with_conflicting_columns(
        request.getfixturevalue(session).createDataFrame(docs, DOCS_SCHEMA)
    )
    assert_same_rows(
        find_duplicate_groups(docs_df, MinHash(width), slice_shingles=slice_shingles),
        brute_force_clusters(docs, width),
    )


def test_buckets_skewed_by_boilerplate_are_split_without_missing_duplicates(
    spark, monkeypatch
):
    docs = [
        (doc_id, f"{generate_text(85, 1)} {generate_text(15, 100 + doc_id)}")
        for doc_id in range(600)
    ]
    near_duplicates = [
        (1_000 + doc_id, f"{text.rsplit(' ', 6)[0]} {generate_text(6, 900 + doc_id)}")
        for doc_id, text in docs[:20]
    ]
    original_tiles = PendingBuckets.tiles
    tile_dfs = []
    monkeypatch.setattr(
        PendingBuckets,
        "tiles",
        lambda buckets: tile_dfs.append(original_tiles(buckets)) or tile_dfs[-1],
    )
    groups_df = find_duplicate_groups(
        spark.createDataFrame(docs + near_duplicates, DOCS_SCHEMA),
        MinHash(2),
        slice_shingles=3_000,
    )
    assert_same_rows(
        groups_df.where("NOT kept").select("doc_id", "component_id"),
        [(1_000 + n, n) for n in range(20)],
    )
    assert sum(df.count() for df in tile_dfs) < len(docs)


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_reference_sql(jobs.near_duplicate_groups, spark, medium_dir)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(200, 1)
    expected_rows = [
        (1, text),
        (4, None),
        (5, None),
        (6, generate_text(200, 2)),
        (None, text),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            [*expected_rows, (1, text), (2, text), (3, f"{text} more")], DOCS_SCHEMA
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in expected_rows]
    )


def test_signatures_estimate_jaccard_similarity():
    minhash, estimates = MinHash(shingle_words=1), []
    for pair_id in range(200):
        texts = [
            " ".join(f"w{pair_id}x{i}" for i in range(start, start + 90))
            for start in (0, 10)
        ]
        first, second = [
            np.frombuffer(signature, "<u2")
            for signature in minhash.sign(pa.array(texts))[2]
        ]
        estimates.append((first == second).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) == pytest.approx(np.sqrt(0.8 * 0.2 / 240), rel=0.2)


def test_tile_of_near_duplicates_yields_spanning_tree_instead_of_all_pairs():
    minhash = MinHash(shingle_words=2)
    texts = pa.array([f"{generate_text(100, 1)} n{i}" for i in range(300)])
    sizes, _, signatures = minhash.sign(texts)
    tile = {
        "band": [0] * 300,
        "slice": [0] * 300,
        "component": range(300),
        "size": sizes,
        "signature": signatures,
    }
    assert len(minhash.confirmed_links(pa.table({**tile, "text": texts}))) == 299


def test_finds_connected_components_of_chain_hub_and_cycle(spark):
    chain = Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(200, 260)],
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -1),
    ]
    expected = [
        (node, min_node)
        for node, min_node in min_node_by_component(edges).items()
        if node != min_node
    ]
    assert_same_rows(
        star_components(spark.createDataFrame(edges * 2, "a long, b long")), expected
    )
