"""Business rules for ad channel, play rate, valid percent viewed and completion."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    regexp_replace,
    trim,
    try_divide,
    upper,
    when,
)

# Ad channels that can appear in a video title, in order of precedence.
CHANNELS = ("Facebook", "YouTube")
UNKNOWN_CHANNEL = "Unknown"

COMPLETION_THRESHOLD = 0.95
SECONDS_PER_HOUR = 3600


def extract_channel(title: Column | str) -> Column:
    """Return the highest-precedence channel found in the title (case-insensitive), or `Unknown`."""
    upper_title = upper(title)
    channel_matches = [
        when(upper_title.contains(channel.upper()), channel) for channel in CHANNELS
    ]
    return coalesce(*channel_matches, lit(UNKNOWN_CHANNEL))


def extract_creative(title: Column | str) -> Column:
    """Normalize the title and strip channel names to get the name shared by all versions of a creative."""
    channel_pattern = "|".join(CHANNELS).lower()
    return trim(
        regexp_replace(regexp_replace(lower(title), channel_pattern, " "), " +", " ")
    )


def play_rate(plays: Column | str, loads: Column | str) -> Column:
    """Return plays per load rounded to four decimals, or null if there are no loads."""
    return F.round(try_divide(plays, loads), 4)


def valid_percent_viewed() -> Column:
    """Return `percent_viewed` if it is between 0 and 1, otherwise null."""
    return expr("IF(percent_viewed BETWEEN 0 AND 1, percent_viewed, NULL)")


def is_completed() -> Column:
    """Check whether `percent_viewed` is valid and meets the completion threshold. Never returns null."""
    return expr(f"(percent_viewed BETWEEN {COMPLETION_THRESHOLD} AND 1) IS TRUE")


def sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))
