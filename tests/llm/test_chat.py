"""Tests for training windows against a Python reference, and for chat template round trips. All turns are synthetic."""

from hashlib import sha256
from itertools import groupby
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from reelmart.llm import jobs
from reelmart.llm.chat import audit_windows, format_windows
from reelmart.llm.chat_template import escape, unescape
from tests.llm.made_up import generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[ANS]",
    "[TEXT]",
    "[/ROLE]",
    "\\",
    "<",
    "[",
    "/s>",
    "SYS]",
    "é😀",
    "\n",
]


def expected_digests(rows) -> dict:
    """Return the expected audit counts and digests for each conversation."""
    expected = {}
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            str(row[0]),
            row[1] is None,
            row[1],
            row[2] or "",
            row[3] or "",
        ),
    )
    for conv_id, conv_rows in groupby(sorted_rows, key=lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected[conv_id] = (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
    return expected


def collect_audit_digests(windows_df) -> dict:
    return {row[0]: tuple(row[1:5]) for row in audit_windows(windows_df).collect()}


def test_windows_repeat_system_turn_and_history_without_duplicating_loss_spans(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    turns_df = spark.createDataFrame(
        [(1, i, role, f"t{i}") for i, role in enumerate(roles)], TURNS_SCHEMA
    )
    windows = (
        format_windows(turns_df, budget=6, history=2, count_tokens=lambda _: lit(1))
        .orderBy("first_token")
        .collect()
    )
    assert [(row.text, row.n_repeated, row.n_tokens) for row in windows] == [
        ("<s>[SYS]t0[/SYS][INST]t1[/INST][ANS]t2</s>[INST]t3[/INST][ANS]t4</s>", 0, 6),
        ("<s>[SYS]t0[/SYS][INST]t3[/INST][ANS]t4</s>[INST]t5[/INST][ANS]t6</s>", 3, 6),
    ]
    assert [
        [row.text[start:end] for start, end in row.loss_spans] for row in windows
    ] == [["t2", "t4"], ["t6"]]
    full_window = format_windows(turns_df, learn_to_stop=True).first()
    assert [full_window.text[start:end] for start, end in full_window.loss_spans] == [
        "t2</s>",
        "t4</s>",
        "t6</s>",
    ]


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    rng = Random(1)
    texts = [("".join(rng.choices(FRAGMENTS, k=8)),) for _ in range(400)]
    escaped_df = spark.createDataFrame(texts, "text string").withColumn(
        "escaped", escape(col("text"))
    )
    for text, escaped, unescaped in escaped_df.withColumn(
        "back", unescape(col("escaped"))
    ).collect():
        assert unescaped == text and not any(
            token in escaped for token in FRAGMENTS[:7]
        )


def test_edge_case_and_long_conversations_round_trip_within_token_budget(any_spark):
    rng = Random(2)
    roles = ["user", "assistant", "assistant", "system", None, "to[TEXT]ol"]
    rows = [(1, -1, "system", "Be brief.")]
    rows += [
        (1, i, rng.choice(roles), generate_text(rng.randrange(25), i))
        for i in range(400)
    ]
    rows += [
        (
            2,
            rng.choice([0, 1, None]),
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=4)),
        )
        for _ in range(40)
    ]
    rows += [
        (None, 0, "assistant", None),
        (None, 1, "assistant", ""),
        (3, 0, "system", "alone"),
    ]
    rows += [(4, 0, "assistant", "same")] * 60
    rows += [
        (5, 0, "system", "x" * 900),
        (5, 1, "user", "y" * 300_000),
        (5, 2, "assistant", "z"),
    ]
    turns_df = (
        with_conflicting_columns(any_spark.createDataFrame(rows, TURNS_SCHEMA))
        .withColumn("before", lit(9))
        .repartition(3)
    )
    windows_df = format_windows(turns_df, budget=120, history=40).cache()
    assert collect_audit_digests(windows_df) == expected_digests(rows)

    windows = windows_df.collect()
    assert {row.conv_id for row in windows if row.over_budget} == {5}
    long_conv_windows = [row for row in windows if row.conv_id == 1]
    assert all(
        row.text.startswith("<s>[SYS]Be brief.[/SYS]") for row in long_conv_windows
    )
    assert sum(row.n_repeated > 1 for row in long_conv_windows) > 0.9 * len(
        long_conv_windows
    )
    assert sum(row.n_tokens for row in long_conv_windows) > 0.8 * 120 * len(
        long_conv_windows
    )


def test_fixture_conversations_round_trip_with_one_shuffle_and_no_python_udfs(
    spark, medium_dir
):
    windows_df = jobs.chat_windows(spark, medium_dir)
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{medium_dir}/conversations.parquet").to_pylist()
    ]
    assert collect_audit_digests(windows_df) == expected_digests(rows)
    plan = windows_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_history_equal_to_budget_raises(spark):
    with pytest.raises(ValueError):
        format_windows(spark.createDataFrame([], TURNS_SCHEMA), budget=10, history=10)
