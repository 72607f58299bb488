"""Embed URL parsing. Uses regular expressions because `parse_url` rejects many real-world URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_like,
    substring_index,
    trim,
    try_url_decode,
    when,
)

MISSING_LABEL = "(none)"


def _normalize_url_part(part: Column) -> Column:
    return coalesce(nullif(lower(part), lit("")), lit(MISSING_LABEL))


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of an HTTP or HTTPS URL, otherwise `(none)`."""
    return _normalize_url_part(regexp_extract(url, "(?i)^https?://([^/:?#]*)", 1))


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "#", 1), "?", 1)


def extract_query_parameter(url: Column | str, name: str) -> Column:
    """Return a query parameter's first value, lowercased but not URL-decoded, or `(none)` if missing or empty."""
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return _normalize_url_part(regexp_extract(query, rf"(?:^|&)\Q{name}\E=([^&]*)", 1))


def normalize_tracking_tag(tag: Column | str) -> Column:
    """URL-decode, trim and lowercase a tracking tag, defaulting to `(none)`. Malformed tags are not decoded."""
    decoded = try_url_decode(tag)
    is_valid = ~regexp_like(tag, lit("%(?![0-9A-Fa-f]{2})")) & ~decoded.contains(
        "\N{REPLACEMENT CHARACTER}"
    )
    return _normalize_url_part(trim(coalesce(when(is_valid, decoded), tag)))
