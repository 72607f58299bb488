"""Group near-duplicate documents using MinHash LSH, exact Jaccard verification and connected components.

1. Connect documents with identical shingle sets, and keep only the first for the later steps.
2. Hash each signature band to a bucket. Documents that share no bucket need no further work.
3. Assign each remaining document to one hub, the smallest key across its buckets, and compare within
   hubs. This takes linear time and connects most groups, regardless of their size.
4. Exhaustively search buckets that still contain several components, so no match is missed.
5. Shared boilerplate can skew a bucket with documents that are similar but below the threshold.
   Rebucket these by their rarest shingles (prefix filtering) to split them without missing a match.

Documents are compared in tiles of bounded size. Candidate pairs are never materialized: each task
returns only the edges that merge two components.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    substring,
    to_json,
    xxhash64,
)

from reelmart.llm.batches import AliasedRows, map_arrow_columns, map_groups
from reelmart.llm.minhash import MinHash
from reelmart.llm.stars import star_components
from reelmart.llm.tiles import TILE_KEYS, PendingBuckets, build_hub_tiles
from reelmart.operators.keyed import top_per_group
from reelmart.operators.lookup import lookup
from reelmart.storage.folders import materialize

# Target number of shingles per bucket slice.
SLICE_SHINGLES = 150_000

# A bucket is skewed if more than this many of its slices need pairwise comparison.
SKEW_THRESHOLD_SLICES = 4


def find_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return the integer id, `n_shingles`, `component_id` and `kept` flag for each input row.

    `component_id` is the smallest id in the connected component, and that document is marked `kept`.
    Null or blank texts have no shingles or matches. Rows sharing an id form one document, which can
    match on any of their texts. Rows with a null id have no component and are kept. Other columns are
    ignored, long texts are never truncated, and `slice_shingles` affects only task size.
    """
    input_df = docs.select(
        docs[id_column].cast("long").alias("id"),
        docs[text_column].cast("string").alias("text"),
    )
    input_df = input_df.withColumn("key", xxhash64("id", "text"))
    schema = "size long, fingerprint binary, signature binary"
    signatures = materialize(
        map_arrow_columns(input_df, minhash.sign, ["text"], schema, keep=["id", "key"])
    )
    grouped = _with_component(
        signatures, _find_components(input_df, signatures, minhash, slice_shingles)
    )
    return grouped.select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        col("component").alias("component_id"),
        col("id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as `kept`, with all columns unchanged.

    Rows with the same id and text are deduplicated, keeping the first when ordered by column values.
    """
    groups = find_duplicate_groups(docs, minhash, id_column, text_column).toDF(
        "id", "size", "component", "kept"
    )
    by_id = (
        groups.where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("kept").alias("kept"), count("*").alias("rows"))
    )
    duplicate_ids = materialize(by_id.where("NOT kept OR rows > 1").drop("rows"))

    aliased = AliasedRows(docs)
    input_df = aliased.rows.withColumn("id", aliased[id_column].cast("long"))
    unique_rows = aliased.restore(
        lookup(input_df, duplicate_ids.select("id"), ["id"], "anti")
    )
    if duplicate_ids.where("kept").isEmpty():
        return unique_rows
    repeated_rows = lookup(
        input_df, duplicate_ids.where("kept").select("id"), ["id"], "semi"
    )
    deduplicated = top_per_group(
        repeated_rows,
        ["id", aliased[text_column]],
        [to_json(struct(*aliased.aliases))],
        1,
    )
    return unique_rows.union(aliased.restore(deduplicated))


def _find_components(
    docs: DataFrame, signatures: DataFrame, minhash: MinHash, slice_shingles: int
) -> DataFrame:
    valid_signatures = signatures.where("size > 0 AND id IS NOT NULL")
    canonical = materialize(
        top_per_group(valid_signatures, ["fingerprint"], ["id", "key"], 1).drop("rank")
    )
    fingerprints = valid_signatures.select(col("id").alias("a"), "fingerprint")
    exact_edges = lookup(
        fingerprints,
        canonical.select(col("id").alias("b"), "fingerprint"),
        ["fingerprint"],
    ).select("a", "b")

    members = _find_shared_buckets(canonical, minhash)
    hubs = materialize(
        members.groupBy("key")
        .agg(F.min("leader").alias("hub"))
        .join(canonical.drop("fingerprint"), "key")
    )
    texts = lookup(docs.drop("id"), hubs.select("key"), ["key"], "semi").dropDuplicates(
        ["key"]
    )
    candidates = materialize(texts.join(hubs, "key"))

    hub_edges = _verify_candidate_pairs(
        build_hub_tiles(candidates, slice_shingles), minhash
    )
    components = star_components(exact_edges.union(hub_edges))

    tiles = _remaining_tiles(
        members, _with_component(candidates, components), minhash, slice_shingles
    )
    tiles = tiles.join(candidates.select("key", "signature"), "key")
    filtered_tiles = map_groups(
        tiles, TILE_KEYS, ["slice"], minhash.suspects, tiles.schema.toDDL()
    )
    remaining_edges = _verify_candidate_pairs(
        filtered_tiles.join(candidates.select("key", "text"), "key"), minhash
    )
    return star_components(remaining_edges.union(components))


def _find_shared_buckets(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each `key` of every multi-member LSH `bucket`, with the bucket's `band` and smallest key (`leader`)."""
    band_bytes = 2 * minhash.rows
    bands = signatures.withColumn(
        "band", explode(sequence(lit(0), lit(minhash.bands - 1)))
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, lit(band_bytes))
    )
    members = bands.select(bucket.alias("bucket"), "band", "key")
    buckets = members.groupBy("bucket").agg(
        F.min("key").alias("leader"), count("*").alias("members")
    )
    return materialize(
        lookup(
            members,
            materialize(buckets.where("members > 1").drop("members")),
            ["bucket"],
            "inner",
        )
    )


def _remaining_tiles(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, slice_shingles: int
) -> DataFrame:
    """Build tiles covering every pair of documents that share a bucket, could match, and aren't connected yet."""
    labels = candidates.select("key", "component", "size")
    band_members = (
        members.drop("leader").withColumn("is_passive", lit(False)).join(labels, "key")
    )
    band_buckets = PendingBuckets.of(band_members, slice_shingles)
    skewed = band_buckets.where(f"first > {SKEW_THRESHOLD_SLICES}")
    if skewed.buckets.isEmpty():
        return band_buckets.tiles()
    skewed_docs = candidates.select("key", "size", "text").join(
        skewed.keys(), "key", "semi"
    )
    prefix_buckets = PendingBuckets.of(
        _build_prefix_buckets(skewed_docs, minhash).join(labels, "key"), slice_shingles
    )
    return (
        band_buckets.where(f"first <= {SKEW_THRESHOLD_SLICES}")
        .tiles()
        .union(prefix_buckets.tiles())
    )


def _build_prefix_buckets(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign each `key` to a `bucket` for every shingle that could be the rarest one it shares with a match.

    Prefix filtering (Xiao et al., WWW 2008): both sets need enough shingles from that one onward to reach the
    threshold. The smaller set needs a higher fraction, so `is_passive` marks rows that can only be the larger set.
    """
    sets = map_arrow_columns(
        docs,
        minhash.shingle_lists,
        ["text"],
        "shingles array<long>",
        keep=["key", "size"],
    )
    shingles = sets.select("key", "size", explode("shingles").alias("bucket"))
    shared = lookup(
        shingles,
        materialize(shingles.groupBy("bucket").count().where("count > 1")),
        ["bucket"],
        "inner",
    )
    num_remaining = (
        row_number()
        .over(Window.partitionBy("key").orderBy(desc("count"), "bucket"))
        .cast("long")
    )
    is_passive = (
        f"{100 + minhash.percent} * left < {2 * minhash.percent} * size AS is_passive"
    )
    prefixes = shared.withColumn("left", num_remaining).where(
        f"100 * left >= {minhash.percent} * size"
    )
    return prefixes.selectExpr("bucket", "0 AS band", "key", is_passive)


def _verify_candidate_pairs(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    return map_groups(
        tiles,
        TILE_KEYS,
        ["slice", "component"],
        minhash.confirmed_links,
        "a long, b long",
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup(df, components.withColumnRenamed("node", "id"), ["id"])
    return labelled.withColumn("component", coalesce("component", "id"))
