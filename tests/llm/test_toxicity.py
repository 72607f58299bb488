"""Tests for toxicity classification on held-out data. Toxic terms and group names are synthetic nonsense words."""

from random import Random
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelmart.llm import jobs
from reelmart.llm.factorization import FactorizationMachine, TrainingConfig
from reelmart.llm.toxicity import (
    drop_toxic,
    hash_terms,
    score_toxicity,
    train_toxicity_model,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    generate_text,
    with_conflicting_columns,
    words,
)


def test_margin_includes_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        pd.Index([10, 20, 30, 40]), -1.0, rng.normal(size=4), rng.normal(size=(3, 4))
    )
    actual = model.probabilities(np.array([40, 99, 10, 20]), np.array([0, 0, 4, 4]))
    interaction_sum = sum(
        model.factors[:, a] @ model.factors[:, b] for a, b in [(0, 1), (0, 3), (1, 3)]
    )
    margins = np.array(
        [-1, -1 + model.weights[[0, 1, 3]].sum() + interaction_sum / np.sqrt(3), -1]
    )
    assert actual == pytest.approx(1 / (1 + np.exp(-margins)))


def test_learns_interactions_that_are_not_linearly_separable():
    rng = Random(1)
    term_indices = [(rng.randrange(2), rng.randrange(2)) for _ in range(1_800)]
    texts = [
        f"{('grok', 'blim')[a]} {generate_text(12, i)} {('zorbs', 'quaffs')[b]}"
        for i, (a, b) in enumerate(term_indices)
    ]
    labels = np.array([int(a == b) for a, b in term_indices])

    def evaluate_accuracy(config: TrainingConfig) -> float:
        model = FactorizationMachine.fit(
            *hash_terms(pa.array(texts[600:])), labels[600:], config
        )
        return (
            (model.probabilities(*hash_terms(pa.array(texts[:600]))) >= 0.5)
            == labels[:600]
        ).mean()

    assert evaluate_accuracy(TrainingConfig()) > 0.97
    assert evaluate_accuracy(TrainingConfig(factor_examples=10**9)) < 0.7


def test_distinguishes_unseen_toxic_variants_from_single_word_with_same_prefix():
    labels = np.array([int(i % 4 == 0) for i in range(900)])
    variants_per_doc = [
        [f"grokk{suffix}" for suffix in words(1 + label, 1_000 + i)]
        for i, label in enumerate(labels)
    ]
    texts = [
        " ".join([generate_text(20, i), *variants, *variants])
        for i, variants in enumerate(variants_per_doc)
    ]
    model = FactorizationMachine.fit(*hash_terms(pa.array(texts[300:])), labels[300:])
    assert (
        (model.probabilities(*hash_terms(pa.array(texts[:300]))) >= 0.7) == labels[:300]
    ).mean() > 0.97


def test_auc_recall_and_false_positive_rate_on_held_out_documents(spark, medium_dir):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    scored = jobs.document_toxicity(spark, medium_dir).toPandas()
    assert list(scored.held_out) == [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    assert (
        list(scored.predicted) == list(scored.score >= 0.7)
        and scored.score.between(0, 1).all()
    )
    held_out = scored[scored.held_out].merge(labels)
    toxic_scores, clean_scores = [
        held_out.score[held_out.toxic == label].to_numpy() for label in (1, 0)
    ]
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.93
    assert (toxic_scores >= 0.7).mean() > 0.6 and (clean_scores >= 0.7).mean() < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, make_corpus):
    documents = [
        (doc_id, generate_text(10, doc_id) + " grok" * (doc_id % 2))
        for doc_id in range(90)
    ]
    results = []
    for flip in (0, 1):
        labels = [
            (doc_id, doc_id % 2 ^ flip * (crc32(str(doc_id).encode()) % 3 == 1))
            for doc_id in range(90)
        ]
        results.append(
            jobs.document_toxicity(
                spark, make_corpus(documents=documents, labels=labels)
            )
        )
    assert_same_rows(*results, tolerance=0)


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark):
    examples = [
        (doc_id, generate_text(30, doc_id) + " grok" * (doc_id % 4 == 0))
        for doc_id in range(1_200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1_200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 0),
        (5_000, 1),
    ]
    model = train_toxicity_model(
        with_conflicting_columns(
            spark.createDataFrame(
                [*examples, examples[0], (-1, None), (None, "grok")], DOCS_SCHEMA
            )
        ),
        with_conflicting_columns(
            spark.createDataFrame(labels, "doc_id long, toxic int")
        ),
        max_examples=1_000,
    )
    long_text = " ".join([generate_text(30, 1)] * 9_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (None, generate_text(30, -7)),
        (3, "same"),
        (3, "same"),
        (4, long_text),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*clean_rows, (5, f"{long_text} GROK!")], DOCS_SCHEMA)
    )
    scores = dict(score_toxicity(docs, model).collect())
    assert scores[1] == scores[2] < 0.5 < scores[5]
    assert_same_rows(
        drop_toxic(docs, model), [(*row, *CONFLICTING_COLUMNS) for row in clean_rows]
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(doc_id, 0) for doc_id in range(8)], 0.1)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = spark.createDataFrame(
        [(doc_id, generate_text(5, doc_id)) for doc_id in range(8)], DOCS_SCHEMA
    )
    model = train_toxicity_model(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert_same_rows(
        score_toxicity(docs, model), [(doc_id, score) for doc_id in range(8)]
    )


def test_learns_minority_class_from_small_sample(spark):
    docs = spark.createDataFrame(
        [
            (doc_id, generate_text(20, doc_id) + " grok" * (doc_id < 60))
            for doc_id in range(20_000)
        ],
        DOCS_SCHEMA,
    )
    model = train_toxicity_model(
        docs, docs.selectExpr("doc_id", "doc_id < 60 AS toxic"), max_examples=300
    )
    unseen_rows = [
        (doc_id, generate_text(20, doc_id) + " grok" * (doc_id % 2))
        for doc_id in range(30_000, 30_100)
    ]
    assert_same_rows(
        drop_toxic(spark.createDataFrame(unseen_rows, DOCS_SCHEMA), model),
        unseen_rows[::2],
    )


@pytest.mark.parametrize("share", [0.05, 0.95])
def test_scores_are_calibrated_to_true_class_prior(spark, share):
    docs = spark.range(4_000).selectExpr(
        "id AS doc_id", "'' AS text", f"id < {share} * 4000 AS toxic"
    )
    model = train_toxicity_model(docs, docs, max_examples=200)
    assert score_toxicity(docs, model).first().score == pytest.approx(share, abs=0.02)
