"""The bipartite graph of visitors and the videos they viewed."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from reelmart.operators.lookup import lookup
from reelmart.operators.ordered import OrderedRows
from reelmart.settings import WIDE_VISITOR_VIDEOS
from reelmart.storage.folders import materialize


class Audiences(NamedTuple):
    """Distinct visitor-video pairs (`views`) and per-video `audience` and `wide_visitors` counts (`videos`).

    Wide visitors, such as monitors and crawlers, have viewed too many videos for pairwise expansion.
    In `views`, `breadth` is the distinct video count for these high-degree visitors and null otherwise.
    """

    views: DataFrame
    videos: DataFrame

    @classmethod
    def of(cls, plays: DataFrame) -> "Audiences":
        distinct_views = materialize(
            plays.select("visitor_key", "media_id").dropna().distinct()
        )
        video_counts = distinct_views.groupBy("visitor_key").agg(
            count("*").alias("breadth")
        )
        high_degree_visitors = video_counts.where(
            col("breadth") > WIDE_VISITOR_VIDEOS.get(plays.sparkSession)
        )
        views = lookup(
            distinct_views, materialize(high_degree_visitors), ["visitor_key"]
        )
        videos = views.groupBy("media_id").agg(
            count("*").alias("audience"), count("breadth").alias("wide_visitors")
        )
        return cls(views, materialize(videos))

    def widest_first(self) -> OrderedRows:
        """Order each video's high-degree visitors by descending `breadth`, breaking ties consistently across videos."""
        return OrderedRows.by(
            self.views.where("breadth IS NOT NULL"),
            ["media_id"],
            ["breadth", "visitor_key"],
        ).backwards()
