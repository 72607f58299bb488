"""Media dimension history, modeled as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelmart.operators.ordered import OrderedRows
from reelmart.plans.staging import normalize_metadata


def build_media_history(metadata: DataFrame) -> DataFrame:
    """Return one row per video version, starting a new version whenever the title or duration changes."""
    fetches = metadata.select("hashed_id", "name", "duration", "fetched_at").distinct()
    versions = (
        OrderedRows.by(fetches, ["hashed_id"], ["fetched_at"], source=metadata)
        .with_previous("name", "duration")
        .where(
            "previous IS NULL OR NOT (name <=> previous.name AND duration <=> previous.duration)"
        )
        .with_preceding("earlier_versions", F.sum, lit(1))
        .backwards()
        .with_preceding("valid_to", F.min, col("fetched_at"))
        .rows()
    )
    return normalize_metadata(versions).selectExpr(
        "media_id",
        "int(coalesce(earlier_versions, 0) + 1) AS version",
        "title",
        "duration_secs",
        "channel",
        "fetched_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
