"""Score text toxicity with a factorization machine, which also models pairwise term interactions."""

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, xxhash64

from reelmart.llm.arrays import (
    lengths_to_bounds,
    distinct,
    to_list_array,
    segment_ids,
    run_start_mask,
)
from reelmart.llm.batches import AliasedRows, map_arrow_columns
from reelmart.llm.factorization import FactorizationMachine, TrainingConfig
from reelmart.llm.words import PUNCTUATION, hash_values, split_words
from reelmart.operators.keyed import top_per_group
from reelmart.sources.task_io import pickle_module_by_value

TOXICITY_THRESHOLD = 0.7
MAX_EXAMPLES = 20_000

# Word prefixes of these byte lengths are added as terms, approximating stems shared by inflections and compounds.
STEM_BYTES = (5, 6, 7)

# XORed with a stem's hash to derive a feature indicating that several distinct words in a text share that stem.
SHARED_STEM_SALT = 0x5BD1E995


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the holdout set, a deterministic third of all ids reserved for evaluation."""
    return crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a model on the full text of up to `max_examples` labelled documents, sampled by id hash.

    The minority class gets up to half of the sample, so scarce toxic examples aren't downsampled further.
    The bias is corrected so that scores reflect the true class proportions. Texts are converted to
    hashed terms on the executors, so raw text is never collected to the driver.

    Null ids and labels are ignored, and null text is treated as empty. An id with multiple labels is
    toxic if any label is, and an id with multiple texts uses the first in sort order. With no
    training examples, every text scores 0.5.
    """
    doc_labels = labels.select(
        labels[id_column].alias("id"),
        (labels[label_column].cast("int") != 0).alias("label"),
    )
    doc_labels = doc_labels.dropna().groupBy("id").agg(F.max("label").alias("label"))
    sampled_labels, log_odds_offset = _stratified_sample(
        doc_labels, max_examples, config.seed
    )
    texts = docs.select(
        docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")
    )
    examples = top_per_group(
        texts.join(broadcast(sampled_labels), "id"), ["id"], ["text"], 1
    )
    hashed = map_arrow_columns(
        examples, _term_lists, ["text"], "terms array<int>", keep=["id", "label"]
    )
    training_data = _collect_sorted_examples(hashed.toArrow())
    pa.default_memory_pool().release_unused()
    model = FactorizationMachine.fit(*training_data, config)
    return replace(model, bias=model.bias - log_odds_offset)


def score_toxicity(
    docs: DataFrame,
    model: FactorizationMachine,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id and `score`, the probability that its full text is toxic.

    Scores depend only on the text, so duplicate rows get the same score and ids may be null. Null or
    empty text scores the same as text with no known terms. Other columns are ignored.
    """
    texts = docs.select(
        docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")
    )
    return map_arrow_columns(
        texts, partial(_score_texts, model), ["text"], "score double", keep=["id"]
    ).toDF(id_column, "score")


def drop_toxic(
    docs: DataFrame,
    model: FactorizationMachine,
    text_column: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, with all columns unchanged."""
    aliased = AliasedRows(docs)
    text_alias = aliased.alias(text_column)
    scored = map_arrow_columns(
        aliased.rows,
        partial(_score_texts, model),
        [text_alias],
        "score double",
        keep=aliased.aliases,
    )
    return aliased.restore(scored.where(col("score") < threshold))


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 32-bit hashes of each text's words, stems and shared stems, and the per-text bounds.

    Shared stems are a stronger signal: one word may match an insult's prefix by chance, but several rarely do.
    """
    words = split_words(texts, PUNCTUATION)
    vocabulary, codes = words.vocabulary()
    text_word_pairs = distinct(segment_ids(words.bounds) << 32 | codes)
    text_id_bits = text_word_pairs >> 32 << 32
    word_ids = text_word_pairs & 0xFFFFFFFF
    term_arrays = [
        text_id_bits | (hash_values(vocabulary) >> 32).astype(np.int64)[word_ids]
    ]
    for length in STEM_BYTES:
        stems = np.sort(text_id_bits | _hash_stems(vocabulary, length)[word_ids])
        term_arrays.append(
            np.where(run_start_mask(stems), stems, stems ^ SHARED_STEM_SALT)
        )
    terms = distinct(np.concatenate(term_arrays))
    return terms.astype(np.int32), np.searchsorted(
        terms, np.arange(len(texts) + 1) << 32
    )


def _hash_stems(vocabulary: pa.Array, length: int) -> np.ndarray:
    stems = pc.binary_slice(vocabulary, 0, length).dictionary_encode()
    return (hash_values(stems.dictionary) & 0xFFFFFFFF).astype(np.int64)[
        stems.indices.to_numpy()
    ]


def _stratified_sample(
    labels: DataFrame, max_examples: int, seed: int
) -> tuple[DataFrame, float]:
    """Return up to `max_examples` rows and the log-odds offset introduced by sampling (King and Zeng, 2001)."""
    total_toxic, total_clean = labels.selectExpr(
        "count_if(label)", "count_if(NOT label)"
    ).first()
    num_toxic = min(total_toxic, max(max_examples // 2, max_examples - total_clean))
    num_clean = min(total_clean, max_examples - num_toxic)

    def sample_class(condition: str, count: int) -> DataFrame:
        return (
            labels.where(condition)
            .orderBy(xxhash64(lit(seed), "id"), "id")
            .limit(count)
        )

    log_odds_offset = (
        math.log(num_toxic / total_toxic * total_clean / num_clean)
        if num_toxic and num_clean
        else 0.0
    )
    return (
        sample_class("label", num_toxic).union(sample_class("NOT label", num_clean)),
        log_odds_offset,
    )


def _collect_sorted_examples(
    examples: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the examples' terms, bounds and labels, sorted by id so the order is independent of partitioning."""
    order = pc.sort_indices(examples["id"]).to_numpy()
    terms = [term_list.values.to_numpy() for term_list in examples["terms"]]
    flat_terms = np.concatenate(
        [np.zeros(0, np.int32), *[terms[index] for index in order]]
    )
    return (
        flat_terms,
        lengths_to_bounds([len(terms[index]) for index in order]),
        examples["label"].to_numpy()[order].astype(int),
    )


def _term_lists(texts: pa.Array) -> tuple[pa.Array]:
    return (to_list_array(*hash_terms(texts)),)


def _score_texts(model: FactorizationMachine, texts: pa.Array) -> tuple[np.ndarray]:
    return (model.probabilities(*hash_terms(texts)),)


pickle_module_by_value(__name__)
