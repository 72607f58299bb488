"""Heavy-hitter detection for embed URLs that avoids shuffling the long tail of rare URLs."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def find_heavy_hitter_urls(
    plays: DataFrame, min_share: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Return every URL with at least `min_share` of all plays, and none below `min_share - max_error`.

    Uses lossy counting: each batch emits only the URLs whose share of that batch exceeds
    `max_error`. A URL is therefore undercounted by at most `max_error` times the total play
    count, regardless of row order or partitioning.
    """

    def count_frequent_urls(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.record_batch(
                batch[0].value_counts().flatten(), ["embed_url", "plays"]
            )
            yield counts.filter(counts["plays"].to_numpy() > max_error * batch.num_rows)

    urls = plays.select("embed_url").dropna()
    total_plays = urls.count()
    return (
        urls.mapInArrow(count_frequent_urls, "embed_url string, plays bigint")
        .groupBy("embed_url")
        .agg(
            F.sum("plays").alias("approx_plays"),
            lit(total_plays).cast("bigint").alias("total_plays"),
        )
        .where(col("approx_plays") >= (min_share - max_error) * total_plays)
    )
