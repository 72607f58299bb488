"""Split arbitrarily large document groups into tiles small enough to compare in one task.

Each group is hash-partitioned into slices by `key`. A tile is one slice, or a pair of slices to compare.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelmart.operators.keyed import top_per_group
from reelmart.operators.lookup import lookup
from reelmart.storage.folders import materialize

BUCKET_KEYS = ["band", "bucket"]
TILE_KEYS = [*BUCKET_KEYS, "left", "right"]

# Fixed overhead added to each document's shingle count, which bounds the number of documents per slice.
DOCUMENT_SHINGLES = 250


def build_hub_tiles(candidates: DataFrame, shingles_per_slice: int) -> DataFrame:
    """Build tiles that compare each slice of a `hub`'s documents with itself and the next slice."""
    hubs = candidates.groupBy("hub").agg(
        ceil(F.sum(_weight()) / shingles_per_slice).alias("slices"), count("*")
    )
    shared_hubs = materialize(
        hubs.toDF("hub", "slices", "members").where("members > 1").drop("members")
    )
    slice_id = pmod(xxhash64("key"), "slices")
    tile_ids = array(
        greatest(slice_id - 1, lit(0)),
        least(slice_id, greatest(col("slices") - 2, lit(0))),
    )
    return lookup(candidates, shared_hubs, ["hub"], "inner").select(
        col("hub").alias("bucket"),
        explode(array_distinct(tile_ids)).alias("left"),
        *[lit(0).alias(name) for name in ("right", "band", "slice")],
        col("id").alias("component"),
        "size",
        "signature",
        "text",
    )


@dataclass(frozen=True)
class PendingBuckets:
    """The `buckets` that still have `members` from different components to compare.

    Two members need no comparison if they share a component or both have `is_passive` set. The largest
    component or the passive set, whichever has more weight, fills a bucket's `last` slices, which are
    compared only with its `first` slices. A bucket with one huge group and a few other documents
    therefore takes linear time.
    """

    members: DataFrame
    buckets: DataFrame

    @classmethod
    def of(cls, members: DataFrame, shingles_per_slice: int) -> Self:
        """Find the pending buckets and deduplicate them by membership, keeping the earliest band."""
        members = materialize(members)
        components = members.groupBy(*BUCKET_KEYS, "component").agg(
            F.sum(_weight()).alias("weight"),
            F.sum(_weight() * col("is_passive").cast("int")).alias("passive"),
            bit_xor(xxhash64("key", "is_passive")).alias("membership"),
        )
        last_slices_weight = greatest(F.max("weight"), F.sum("passive"))
        largest_component = when(
            F.max("weight") == last_slices_weight,
            max_by("component", struct("weight", "component")),
        )
        buckets = components.groupBy(*BUCKET_KEYS).agg(
            largest_component.alias("largest"),
            ceil((F.sum("weight") - last_slices_weight) / shingles_per_slice).alias(
                "first"
            ),
            ceil(last_slices_weight / shingles_per_slice).alias("last"),
            count("*").alias("components"),
            bit_xor("membership").alias("membership"),
        )
        pending = buckets.where("first > 0 AND components > 1")
        return cls(
            members,
            materialize(
                top_per_group(pending, ["membership"], BUCKET_KEYS, 1).drop(
                    "membership", "rank"
                )
            ),
        )

    def where(self, condition: str) -> Self:
        return replace(self, buckets=self.buckets.where(condition))

    def keys(self) -> DataFrame:
        return (
            lookup(self.members, self.buckets.select(*BUCKET_KEYS), BUCKET_KEYS, "semi")
            .select("key")
            .distinct()
        )

    def tiles(self) -> DataFrame:
        """Return one row per member for each tile that includes its `slice`."""
        num_first = col("first")
        num_last = col("last")
        slice_id = col("slice")
        other_slice_id = col("other")
        in_last_slices = coalesce(col("component") == col("largest"), "is_passive")
        key_hash = xxhash64("key")
        first_slices_connected = col("largest").isNotNull() & (col("components") == 2)
        paired_slices = when(in_last_slices, sequence(lit(0), num_first - 1)).otherwise(
            sequence(
                when(first_slices_connected, num_first).otherwise(0),
                num_first + num_last - 1,
            )
        )
        return (
            lookup(self.members, self.buckets, BUCKET_KEYS, "inner")
            .withColumn(
                "slice",
                when(in_last_slices, num_first + pmod(key_hash, num_last)).otherwise(
                    pmod(key_hash, num_first)
                ),
            )
            .withColumn("other", explode(paired_slices))
            .withColumns(
                {
                    "left": least(slice_id, other_slice_id),
                    "right": greatest(slice_id, other_slice_id),
                }
            )
            .select(*TILE_KEYS, "slice", "key", "component", "size")
        )


def _weight() -> Column:
    return col("size") + DOCUMENT_SHINGLES
