"""Test that intermediate row counts grow linearly with video count, not quadratically, under crawler traffic."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from reelmart.graphs import co_viewing
from reelmart.operators.lookup import lookup
from reelmart.sketches import similar_audiences


def make_long_tail_views(
    spark: SparkSession, num_videos: int, num_crawlers: int, num_exclusive_visitors: int
) -> DataFrame:
    """Generate views where each video is played by every crawler and by visitors exclusive to that video."""
    views_df = spark.range(num_videos).selectExpr(
        "string(id) AS media_id",
        f"explode(sequence({-num_crawlers}, {num_exclusive_visitors - 1})) AS n",
    )
    return views_df.selectExpr(
        "media_id", "concat(IF(n < 0, 'crawler', media_id), ' ', n) AS visitor_key"
    )


@pytest.mark.parametrize(
    ("module", "job", "crawlers", "own_visitors", "rows_per_video"),
    [
        (similar_audiences, similar_audiences.similar_audiences, 1, 3, 0),
        (similar_audiences, similar_audiences.similar_audiences, 70, 150, 0),
        (co_viewing, co_viewing.co_viewed, 70, 1, 5),
    ],
)
def test_join_output_grows_linearly(
    spark, monkeypatch, module, job: Callable, crawlers, own_visitors, rows_per_video
):
    joined_dfs, max_row_counts = [], []
    monkeypatch.setattr(
        module,
        "lookup",
        lambda *args: joined_dfs.append(lookup(*args)) or joined_dfs[-1],
    )
    for num_videos in (200, 400):
        joined_dfs.clear()
        assert (
            job(make_long_tail_views(spark, num_videos, crawlers, own_visitors)).count()
            == rows_per_video * num_videos
        )
        max_row_counts.append(max(df.count() for df in joined_dfs))
    assert max_row_counts[1] <= 2.1 * max_row_counts[0]
