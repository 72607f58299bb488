"""Detect and redact personally identifiable information (PII).

Strict patterns produce base spans, which are always kept. High-recall generators add candidates, which
boosted trees score by format and context. A calibrated threshold per PII kind selects the final spans.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, xxhash64

from reelmart.llm.arrays import sigmoid
from reelmart.llm.batches import AliasedRows, map_arrow_columns
from reelmart.llm.boosting import (
    BoostedTrees,
    fit_platt_scaling,
    threshold_for_precision,
)
from reelmart.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
    features,
)
from reelmart.llm.pii_examples import generate_synthetic_examples
from reelmart.sources.task_io import pickle_module_by_value

TARGET_PRECISION = 0.98
MAX_EXAMPLES = 6_000

# Lower bound for every threshold: a selected span must be more likely PII than not.
MIN_PROBABILITY = 0.5

# Number of candidate spans scored per batch.
SCORING_BATCH_SIZE = 4_096

SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, is_base: boolean, chance: double>>"


@dataclass(frozen=True)
class SpanModel:
    """PII span classifier: boosted trees, Platt scaling parameters, and a probability threshold per kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[str, list[Span]]],
        precision: float = TARGET_PRECISION,
    ) -> Self:
        """Train on labelled texts, holding out every third example to tune thresholds for the target `precision`.

        A kind that is missing from the holdout set or never reaches the target gets only its base spans.
        """
        rows = [
            (features(text, span), span in true_spans, span[0], index % 3 == 0)
            for index, (text, true_spans) in enumerate(examples)
            for span in find_candidate_spans(text)
        ]
        if all(held_out for *_, held_out in rows):
            raise ValueError("the examples hold too few candidates to learn from")
        inputs, labels, kinds, held_out = map(np.array, zip(*rows))
        trees = BoostedTrees.fit(inputs[~held_out], labels[~held_out])
        margins, labels, kinds = (
            trees.margins(inputs[held_out]),
            labels[held_out],
            kinds[held_out],
        )
        slope, intercept = fit_platt_scaling(margins, labels)
        probs = sigmoid(slope * margins + intercept)
        thresholds = {
            kind: threshold_for_precision(
                probs[kinds == kind], labels[kinds == kind], precision
            )
            for kind in KINDS
        }
        return cls(
            trees,
            slope,
            intercept,
            {
                kind: max(threshold, MIN_PROBABILITY)
                for kind, threshold in thresholds.items()
            },
        )

    def spans(self, text: str) -> list[tuple[str, int, int, bool, float]]:
        """Return the base spans and selected candidates, sorted by kind and start offset.

        Overlapping candidates are resolved by highest probability, then longest span. Candidates whose
        alphanumeric characters are all covered by base spans are skipped.
        """
        results = [(*span, True, 1.0) for span in find_base_spans(text)]
        selected_mask = bytearray(len(text))
        uncovered_alnum = bytearray(map(str.isalnum, text))
        for _, start, end, *_ in results:
            uncovered_alnum[start:end] = bytes(end - start)

        candidates = (
            span
            for span in find_candidate_spans(text)
            if 1 in uncovered_alnum[span[1] : span[2]]
        )
        accepted = []
        while batch := list(islice(candidates, SCORING_BATCH_SIZE)):
            margins = self.trees.margins(
                np.array([features(text, span) for span in batch])
            )
            probs = sigmoid(self.slope * margins + self.intercept).tolist()
            accepted += [
                (prob, *span)
                for prob, span in zip(probs, batch)
                if prob >= self.thresholds[span[0]]
            ]

        for prob, kind, start, end in sorted(
            accepted, key=lambda x: (-x[0], x[2] - x[3], x[2])
        ):
            if 1 not in selected_mask[start:end]:
                selected_mask[start:end] = b"\1" * (end - start)
                results.append((kind, start, end, False, prob))
        return sorted(results, key=lambda span: (KINDS.index(span[0]), *span[1:3]))

    def redacted(self, text: str) -> str:
        parts, offset = [], 0
        for kind, start, end, *_ in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= offset:
                parts += [text[offset:start], f"[{kind.upper()}]"]
            offset = max(offset, end)
        return "".join([*parts, text[offset:]])

    def span_lists(self, texts: pa.Array) -> tuple[list]:
        mask, candidate_texts = _prefilter_texts(texts)
        results = map(self.spans, candidate_texts)
        return (
            [
                next(results) if is_candidate else []
                for is_candidate in mask.to_pylist()
            ],
        )

    def redacted_texts(self, texts: pa.Array) -> tuple[pa.Array]:
        mask, candidate_texts = _prefilter_texts(texts)
        return (
            pc.replace_with_mask(
                texts, mask, pa.array(map(self.redacted, candidate_texts), texts.type)
            ),
        )


def default_span_model() -> SpanModel:
    """Train a deterministic model on synthetic examples, for corpora without annotations."""
    return SpanModel.fit(generate_synthetic_examples(MAX_EXAMPLES))


def train_span_model(
    annotated: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    precision: float = TARGET_PRECISION,
) -> SpanModel:
    """Train a model on up to `max_examples` hash-sampled rows of `text` and `spans` (`kind`, `start`, `end`).

    Null texts and spans are ignored, and a null list is treated as empty. Raises `ValueError` on too few examples.
    """
    valid_df = annotated.select("text", array_compact("spans").alias("spans")).where(
        "text IS NOT NULL"
    )
    sample = valid_df.orderBy(xxhash64("text", "spans")).take(max_examples)
    examples = [
        (text, [(span.kind, span.start, span.end) for span in spans or []])
        for text, spans in sample
    ]
    return SpanModel.fit(examples, precision)


def detect_pii_spans(
    docs: DataFrame,
    model: SpanModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and PII `spans` (`kind`, `start`, `end`, `is_base`, `chance`) for each input row.

    Offsets are in code points, with exclusive ends. Null and empty texts have no spans, and long
    texts are never truncated. Spans depend only on the text, so duplicate rows get the same result
    and ids may be null. Other columns are ignored.
    """
    input_df = docs.select(
        docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")
    )
    return map_arrow_columns(
        input_df, model.span_lists, ["text"], SPANS_SCHEMA, keep=["id"]
    ).toDF(id_column, "spans")


def redact(docs: DataFrame, model: SpanModel, text_column: str = "text") -> DataFrame:
    """Replace each span from `detect_pii_spans` with a placeholder such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged and labelled with the first span's kind. Null texts and texts without PII are unchanged.
    """
    aliased = AliasedRows(docs)
    text_alias = aliased.alias(text_column)
    input_df = aliased.rows.withColumn(text_alias, col(text_alias).cast("string"))
    other_columns = [alias for alias in aliased.aliases if alias != text_alias]
    return aliased.restore(
        map_arrow_columns(
            input_df,
            model.redacted_texts,
            [text_alias],
            f"{text_alias} string",
            keep=other_columns,
        )
    )


def _prefilter_texts(texts: pa.Array) -> tuple[pa.Array, list[str]]:
    """Return a mask of the texts that may contain PII, along with those texts."""
    texts = texts.cast(pa.large_binary())
    mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
    return mask, [
        data.decode(errors="replace") for data in texts.filter(mask).to_pylist()
    ]


pickle_module_by_value(__name__)
