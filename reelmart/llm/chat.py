"""Split conversations into formatted training windows within a token budget, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    first,
    flatten,
    greatest,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from reelmart.llm.chat_template import (
    ROLE_MARKERS,
    WINDOW_START,
    extract_masked_text,
    parse_turns,
    render_turn,
)
from reelmart.operators.ordered import OrderedRows

# Windows are packed within chunks of this many token budgets, which bounds the row size for long conversations.
BUDGETS_PER_CHUNK = 16


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count at four bytes per token, which approximates common tokenizers on prose."""
    return ceil(octet_length(text) / 4)


def format_windows(
    turns_df: DataFrame,
    budget: int = 1024,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
    learn_to_stop: bool = False,
) -> DataFrame:
    """Return one row per training window of the conversations in `turns_df` (`conv_id`, `turn`, `role`, `text`).

    A window contains the conversation's leading system turn, if any; then up to `history` tokens of
    the most recent whole turns from earlier windows; then as many new turns as fit in `budget`.
    `loss_spans` (code points, end exclusive) cover only the text of new assistant turns, so each
    contributes to the loss once; with `learn_to_stop` they also cover the end markers. The other
    columns are `conv_id`, `first_token` (token offset of the first new turn, and the windows' sort
    key), `text`, `n_repeated` (leading turns repeated from earlier windows), `n_tokens` and `over_budget`.

    Turns are never truncated: an oversized turn gets its own window, flagged `over_budget`. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Turns are
    ordered by `turn`, nulls last, then by role and text; duplicate rows are kept as separate turns.
    Extra columns are ignored, and empty input produces no windows.
    """
    if not 0 <= history < budget:
        raise ValueError("the history must be shorter than the budget")
    chunks_df = _chunk_turns(
        _with_prefix_sums(turns_df, count_tokens), BUDGETS_PER_CHUNK * budget, history
    )
    overhead_tokens = count_tokens(lit(WINDOW_START)) + coalesce(
        col("system.end"), lit(0)
    )
    spans_df = chunks_df.withColumn(
        "span", explode(_pack_window_spans(budget - overhead_tokens, history))
    )

    def is_in_span(turn: Column) -> Column:
        is_system_prompt = col("system").isNotNull() & (turn["start"] == 0)
        return (
            ~is_system_prompt
            & (turn["start"] >= col("span.shown"))
            & (turn["end"] <= col("span.end"))
        )

    window_turns = concat(array_compact(array("system")), F.filter("turns", is_in_span))
    windows_df = spans_df.select(
        "conv_id", col("span.start").alias("first_token"), window_turns.alias("turns")
    )
    bos_tokens = count_tokens(lit(WINDOW_START)).cast("long")
    return windows_df.select(
        "conv_id",
        "first_token",
        concat(lit(WINDOW_START), array_join("turns.text", "")).alias("text"),
        _loss_spans(learn_to_stop).alias("loss_spans"),
        size(F.filter("turns", lambda turn: turn["start"] < col("first_token"))).alias(
            "n_repeated"
        ),
        aggregate(
            "turns", bos_tokens, lambda acc, turn: acc + turn["end"] - turn["start"]
        ).alias("n_tokens"),
    ).withColumn("over_budget", col("n_tokens") > budget)


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Parse the formatted windows and return counts and checksums for each conversation.

    `turns_sha256` hashes each turn's role and text, each followed by a newline; `loss_sha256` hashes
    the text covered by the loss masks. SHA-256 doesn't support partial aggregation, so unlike
    formatting this requires each conversation to fit in one row.
    """
    new_turns = F.filter(parse_turns(col("text")), lambda _, i: i >= col("n_repeated"))
    lines = transform(
        new_turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_text = extract_masked_text(col("text"), col("loss_spans"))
    conversations_df = windows_df.groupBy("conv_id").agg(
        sort_array(
            collect_list(
                struct("first_token", lines.alias("lines"), loss_text.alias("loss"))
            )
        ).alias("read"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_windows"),
        count_if("over_budget").alias("n_over_budget"),
    )
    all_lines = flatten("read.lines")
    all_loss_text = array_join("read.loss", "")
    return conversations_df.select(
        "conv_id",
        size(all_lines).cast("long").alias("n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        length(all_loss_text).cast("long").alias("loss_chars"),
        sha2(all_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
        "n_over_budget",
    )


def _with_prefix_sums(
    turns_df: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return each rendered `turn` with its start and end token offsets in the conversation, plus the `system` turn."""
    role, text = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    ]
    df = turns_df.select(
        "conv_id", isnull("turn").alias("unnumbered"), "turn", role, text
    )
    df = df.withColumn("rendered", render_turn(col("role"), col("text")))
    df = df.withColumn(
        "tokens", greatest(count_tokens(col("rendered")), lit(1)).cast("long")
    )
    # Duplicate rows are interchangeable, so an arbitrary tiebreaker is enough to split them across slices.
    df = df.withColumn("copy", monotonically_increasing_id())

    start = coalesce(col("before"), lit(0))
    turn = struct(
        start.alias("start"),
        (start + col("tokens")).alias("end"),
        (col("role") == "assistant").alias("is_target"),
        col("rendered").alias("text"),
    )
    return (
        OrderedRows.by(df, ["conv_id"], ["unnumbered", "turn", "role", "text", "copy"])
        .with_preceding("before", F.sum, col("tokens"))
        .with_preceding(
            "system",
            F.max,
            system_prompt := when((start == 0) & (col("role") == "system"), turn),
        )
        .rows()
        .select(
            "conv_id",
            turn.alias("turn"),
            coalesce("system", system_prompt).alias("system"),
        )
    )


def _chunk_turns(turns_df: DataFrame, chunk_size: int, history: int) -> DataFrame:
    """Group turns by start offset into chunks of `chunk_size` tokens, each preceded by its history turns.

    The `stretch` column holds the chunk's starting token offset.
    """
    chunk_start, lookahead_start = [
        expr(f"(turn.start + {shift}) DIV {chunk_size} * {chunk_size}")
        for shift in (0, history)
    ]
    return (
        turns_df.withColumn(
            "stretch", explode(array_distinct(array(chunk_start, lookahead_start)))
        )
        .groupBy("conv_id", "stretch")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            first("system").alias("system"),
        )
    )


def _pack_window_spans(capacity: Column, history: int) -> Column:
    """Greedily pack a chunk into window spans. A span covers tokens `shown` to `end`; new tokens begin at `start`."""

    def add_turn(spans: Column, turn: Column) -> Column:
        last_span = try_element_at(spans, lit(-1))
        min_start = least(
            greatest(turn["start"] - history, turn["end"] - capacity), turn["start"]
        )
        history_start = array_min(
            F.filter(col("turns.start"), lambda start: start >= min_start)
        )
        context_start = greatest(history_start, col("system.end")).alias("shown")
        new_span = struct(
            context_start, turn["start"].alias("start"), turn["end"].alias("end")
        )
        extended_spans = array_append(
            F.slice(spans, 1, size(spans) - 1), last_span.withField("end", turn["end"])
        )
        can_extend = (turn["end"] - last_span["shown"] <= capacity) | (
            last_span["end"] == col("system.end")
        )
        return when(can_extend, extended_spans).otherwise(array_append(spans, new_span))

    new_turns = F.filter("turns", lambda turn: turn["start"] >= col("stretch"))
    return aggregate(
        new_turns,
        array().cast("array<struct<shown: long, start: long, end: long>>"),
        add_turn,
    )


def _loss_spans(learn_to_stop: bool) -> Column:
    open_marker, close_marker = ROLE_MARKERS["assistant"]

    def add_turn(acc: Column, turn: Column) -> Column:
        turn_end = acc["at"] + length(turn["text"])
        span_end = turn_end if learn_to_stop else turn_end - len(close_marker)
        span = struct(
            (acc["at"] + len(open_marker)).alias("start"), span_end.alias("end")
        )
        is_new_target = turn["is_target"] & (turn["start"] >= col("first_token"))
        spans = when(is_new_target, array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(turn_end.alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        "turns",
        struct(lit(len(WINDOW_START)).alias("at"), empty_spans.alias("spans")),
        add_turn,
    )["spans"]
