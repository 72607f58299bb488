"""Render and parse the chat template, including role markers and text escaping.

<s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][ANS]Hi.</s>[ROLE]tool[TEXT]42[/ROLE]
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

WINDOW_START = "<s>"

# Opening and closing markers for the standard roles. Any other role's name is written between generic markers.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
OTHER_OPEN = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_CLOSE = "[/ROLE]"

# Matches any control string without its leading `<` or `[`.
CONTROL_SUFFIX_PATTERN = r"/?(?:s>|(?:SYS|INST|ANS|ROLE|TEXT)\])"


def escape(text: Column) -> Column:
    r"""Escape each control string with a backslash: `</s>` becomes `<\/s>`, and `<\/s>` becomes `<\\/s>`."""
    return regexp_replace(text, rf"([<\[])(?=\\*+{CONTROL_SUFFIX_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[])\\(?=\\*+{CONTROL_SUFFIX_PATTERN})", "$1")


def render_turn(role: Column, text: Column) -> Column:
    """Wrap a turn's escaped text in its role markers. Neither argument may be null."""
    open_cases = [
        when(role == name, marker) for name, (marker, _) in ROLE_MARKERS.items()
    ]
    close_cases = [
        when(role == name, marker) for name, (_, marker) in ROLE_MARKERS.items()
    ]
    custom_role_prefix = concat(lit(OTHER_OPEN), escape(role), lit(OTHER_TEXT))
    return concat(
        coalesce(*open_cases, custom_role_prefix),
        escape(text),
        coalesce(*close_cases, lit(OTHER_CLOSE)),
    )


def parse_turns(window_text: Column) -> Column:
    """Parse a formatted window into an array of (`role`, `text`) structs, one per turn."""
    open_pattern = "|".join(
        map(re.escape, [*(marker for marker, _ in ROLE_MARKERS.values()), OTHER_OPEN])
    )
    return transform(
        split(substr(window_text, lit(len(WINDOW_START) + 1)), f"(?={open_pattern})"),
        _parse_turn,
    )


def extract_masked_text(window_text: Column, spans: Column) -> Column:
    """Return the unescaped text covered by a loss mask's spans, concatenated without a separator."""
    parts = transform(
        spans,
        lambda span: unescape(
            substr(window_text, span["start"] + 1, span["end"] - span["start"])
        ),
    )
    return array_join(parts, "")


def _parse_turn(turn: Column) -> Column:
    def strip_markers(open_marker: str, close_marker: str) -> Column:
        return substr(
            turn,
            lit(len(open_marker) + 1),
            length(turn) - len(open_marker + close_marker),
        )

    def to_struct(role: Column, text: Column) -> Column:
        return struct(role.alias("role"), unescape(text).alias("text"))

    standard_cases = [
        when(turn.startswith(markers[0]), to_struct(lit(name), strip_markers(*markers)))
        for name, markers in ROLE_MARKERS.items()
    ]
    role, text = [
        substring_index(strip_markers(OTHER_OPEN, OTHER_CLOSE), OTHER_TEXT, side)
        for side in (1, -1)
    ]
    return coalesce(*standard_cases, to_struct(unescape(role), text))
