"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelmart.llm import jobs
from reelmart.llm.arrays import sigmoid
from reelmart.llm.boosting import (
    BoostedTrees,
    fit_platt_scaling,
    threshold_for_precision,
)
from reelmart.llm.pii import (
    default_span_model,
    detect_pii_spans,
    redact,
    train_span_model,
)
from reelmart.llm.pii_candidates import (
    PREFILTER_PATTERN,
    find_base_spans,
    find_candidate_spans,
)
from reelmart.llm.pii_examples import generate_synthetic_examples
from tests.comparing import assert_same_rows
from tests.llm.made_up import CONFLICTING_COLUMNS, DOCS_SCHEMA, with_conflicting_columns


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def luhn(text: str) -> bool:
    return (
        sum(
            digit * 2 - 9 * (digit > 4) if i % 2 else digit
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    rules = REFERENCE_RULES.items()
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model():
    return default_span_model()


def test_base_spans_match_reference_and_prefilter_has_no_false_negatives():
    rng = Random(0)
    parts = [
        "a",
        "é",
        "@",
        ".",
        ".",
        "b.c",
        "+",
        "-",
        " ",
        "(",
        ")",
        "0",
        "25",
        "256",
        "4242",
        "4242",
        "_",
        " at ",
        " dot ",
    ]
    for _ in range(20_000):
        text = "".join(
            rng.choices(rng.sample(parts, rng.randint(2, 8)), k=rng.randint(1, 24))
        )
        assert find_base_spans(text) == find_reference_spans(text)
        assert re.search(PREFILTER_PATTERN, text) or not (
            find_base_spans(text) or list(find_candidate_spans(text))
        )


def test_job_detects_base_spans_and_secrets_without_false_positives(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    rows = jobs.personal_data(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        base_spans = [":".join(map(str, span)) for span in find_reference_spans(text)]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_RULES
        ]
        spans = list(filter(None, row.spans.split(",")))
        assert [span for span in spans if span in base_spans] == base_spans
        extra_matches = [
            text[slice(*map(int, span.split(":")[1:]))]
            for span in spans
            if span not in base_spans
        ]
        # The base pattern misses a card that directly follows another number.
        cards = [
            match[0]
            for match in re.finditer(r"\b\d{16}\b", text)
            if f"card:{match.start()}:{match.end()}" not in base_spans
        ]
        secrets = re.findall(r'AKIA\w+|(?<=password=)\w+|(?<=token = ")\w+', text)
        assert extra_matches == [*filter(luhn, cards), *secrets]


def test_precision_and_recall_on_held_out_examples(model):
    examples = list(generate_synthetic_examples(1_500, seed=99))
    predicted = {
        (i, *span[:3])
        for i, (text, _) in enumerate(examples)
        for span in model.spans(text)
        if not span[3]
    }
    expected = {
        (i, *span)
        for i, (text, spans) in enumerate(examples)
        for span in spans
        if not find_base_spans(text)
    }
    assert len(predicted & expected) > 0.95 * len(predicted) and len(
        predicted & expected
    ) > 0.9 * len(expected)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("Please call 415-555-0134 today", "Please call [PHONE] today"),
        ("See part 415-555-0134 in the list", None),
        ("They were born on 1984-03-17.", "They were born on [BIRTHDATE]."),
        ("It was published 1984-03-17 at 12:30:45, pages 1984-2001.", None),
        ("Write to jo [at] example [dot] org soon", "Write to [EMAIL] soon"),
        ("My SSN is 321-54-9876.", "My SSN is [SSN]."),
        ("Pay to DE89 3704 0044 0532 0130 00 now", "Pay to [IBAN] now"),
        ("Visa 4242 4242 4242 4242 04/29", "Visa [CARD] 04/29"),
        ("😀 from 2001:db8::8a2e:370:7334 or 10.0.0.1", "😀 from [IP] or [IP]"),
        ('token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"', 'token = "[SECRET]"'),
        ("commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", None),
        ("key = option.strip().lower()\ntokens = list(token_table.values())", None),
        ("mail jo@10.0.0.1 now", "mail [EMAIL] now"),
        (
            "They moved to 742 Larkspur Hollow Drive last May.",
            "They moved to [STREET] last May.",
        ),
        ("Büro: Lindwurmgasse 14b, Wien", "Büro: [STREET], Wien"),
        ("au 18 rue des Tilleuls, à gauche", "au [STREET], à gauche"),
        (
            "See Chapter 12 on the 2024 Summer Games, or Apache License, Version 2.0.",
            None,
        ),
        (
            "Dear Dr. Quillfeather, my name is Robin T. Ashgrove.",
            "Dear Dr. [NAME], my name is [NAME].",
        ),
        ("Thanks and regards,\nÉlodie Vasseur-Marin", "Thanks and regards,\n[NAME]"),
        ("Dear Customer, the file name is Annual Report.", None),
    ],
)
def test_redaction_depends_on_format_and_context(model, text, redacted):
    assert model.redacted(text) == (redacted or text)


def test_handles_edge_case_rows_and_very_long_texts(spark, model):
    long_text = "a" * 400_000 + " " + "7" * 400_000 + " "
    rows = [
        (1, None),
        (2, ""),
        (None, "clean é"),
        (3, "jo@example.org"),
        (3, "jo@example.org"),
        (4, f"{long_text}jo@a.b"),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    assert [len(row.spans) for row in detect_pii_spans(docs, model).collect()] == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    expected = [*rows[:3], (3, "[EMAIL]"), (3, "[EMAIL]"), (4, f"{long_text}[EMAIL]")]
    assert redact(docs, model).columns == docs.columns
    assert_same_rows(
        redact(docs, model), [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_trains_span_model_from_annotated_table(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    rows = [(f"call 555{i:04}", [("phone", 5, 12)]) for i in range(60)]
    rows += [(f"order 555{i:04}", None) for i in range(60)] + [
        (None, None),
        ("unmarked", [None]),
    ]
    assert (
        train_span_model(spark.createDataFrame(rows, schema)).redacted("call 5559999")
        == "call [PHONE]"
    )
    with pytest.raises(ValueError):
        train_span_model(spark.createDataFrame([], schema))


def test_boosted_trees_learn_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((9_000, 3))
    true_probs = np.where((features[:, 0] > 0.3) & (features[:, 1] < 0.6), 0.9, 0.1)
    labels = rng.random(9_000) < true_probs
    margins = BoostedTrees.fit(
        features[3_000:], labels[3_000:], trees=10, depth=2
    ).margins(features[:3_000])
    slope, intercept = fit_platt_scaling(margins, labels[:3_000])
    assert (
        np.abs(sigmoid(slope * margins + intercept) - true_probs[:3_000]).mean() < 0.04
    )
    assert (
        threshold_for_precision(
            np.array([0.9, 0.8, 0.8, 0.2]), np.array([1, 1, 0, 0]), 0.9
        )
        == 0.9
    )
