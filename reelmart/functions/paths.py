"""Helpers to build and parse the raw zone's `media_id=<id>/date=<day>` partition paths."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, replace

from reelmart.functions.times import as_column, parse_date

# Ids are written verbatim, except that slashes are escaped with NUL, which no stored name can contain.
ESCAPES = (("\0", "\0n"), ("/", "\0s"))


def video_folder(dataset: Column, media_id: Column | str = "media_id") -> Column:
    """Build the path that contains all of a video's date partitions in a dataset."""
    escaped_id = as_column(media_id)
    for character, escape in ESCAPES:
        escaped_id = replace(escaped_id, lit(character), lit(escape))
    return concat(dataset, lit("/media_id="), escaped_id)


def day_folder(dataset: Column, day: Column | str = "date") -> Column:
    """Build the partition path for a row's `media_id` and date. Return null if either is null."""
    return concat(video_folder(dataset), lit("/date="), as_column(day).cast("string"))


def extract_raw_media_id(path: Column | str = "file_path") -> Column:
    """Extract the `media_id=` partition value without unescaping it, or an empty string if it is missing."""
    return regexp_extract(path, "media_id=([^/]+)", 1)


def decode_folder_media_id(path: Column | str = "file_path") -> Column:
    """Extract the original media id, reversing the escaping applied by `video_folder`."""
    media_id = extract_raw_media_id(path)
    for character, escape in reversed(ESCAPES):
        media_id = replace(media_id, lit(escape), lit(character))
    return media_id


def extract_folder_date(path: Column | str = "file_path") -> Column:
    """Extract the `date=` partition value as a date, or null if it is missing or invalid."""
    return parse_date(regexp_extract(path, "/date=([^/]*)/", 1))
