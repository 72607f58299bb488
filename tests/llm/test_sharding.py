"""Tests for shard contents and for the Fisher-Yates expression against an in-place reference shuffle."""

from collections import Counter
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from reelmart.llm import jobs
from reelmart.llm.sharding import fisher_yates, write_shards
from tests.comparing import assert_same_rows
from tests.llm.made_up import DOCS_SCHEMA, with_conflicting_columns


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    counts = Counter(row.shard for row in rows)
    assert set(counts) <= set(range(num_shards))
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }


def test_fisher_yates_matches_in_place_shuffle(spark):
    items = sequence(lit(0).cast("long"), col("id") * col("id"))
    targets = transform(items, lambda step: pmod(xxhash64("id", step), step + 1))
    for swap_indices, shuffled in (
        spark.range(40).select(targets, fisher_yates(items, col("id"))).collect()
    ):
        expected = list(range(len(swap_indices)))
        for step, target in enumerate(swap_indices):
            expected[step], expected[target] = expected[target], expected[step]
        assert shuffled == expected


def test_all_permutations_are_equally_likely(spark):
    permutation_counts = (
        spark.range(12_000)
        .groupBy(fisher_yates(lit([1, 2, 3, 4]), col("id")))
        .count()
        .collect()
    )
    assert len(permutation_counts) == 24 and all(
        400 < count < 600 for _, count in permutation_counts
    )


def test_write_shards_preserves_edge_cases_and_duplicates_regardless_of_partitioning(
    any_spark, tmp_path
):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(300)] + [(7, "copy")] * 2_100
    rows += [(None, None), (None, None), (1, None), (None, ""), (2, "x" * 500_000)]
    docs = with_conflicting_columns(any_spark.createDataFrame(rows, DOCS_SCHEMA))
    input_df = docs.withColumns(
        {"Shard": lit("old"), "tags": create_map(lit("k"), lit(1))}
    )
    sharded_df = write_shards(
        input_df, str(tmp_path / "first"), 7, bucket_bytes=100_000
    )
    assert sharded_df.columns == [*docs.columns, "tags", "shard", "slot"]
    assert_same_rows(sharded_df.drop("tags", "shard", "slot"), docs)
    assert_shards_balanced_and_contiguous(
        sharded_df.select("shard", "slot").collect(), 7
    )
    assert all(
        20 < count < 70
        for _, count in sharded_df.where("text != 'copy'")
        .groupBy("shard")
        .count()
        .collect()
    )

    rerun_df = write_shards(
        input_df.repartition(5), str(tmp_path / "again"), 7, bucket_bytes=100_000
    )
    assert_same_rows(rerun_df.drop("tags"), sharded_df.drop("tags"))


def test_job_returns_manifest_and_writes_shards_in_slot_order(
    spark, small_dir, tmp_path
):
    many_partitions_spark = spark.newSession()
    many_partitions_spark.conf.set("spark.sql.shuffle.partitions", 64)
    rows = jobs.shuffled_shards(
        many_partitions_spark, small_dir, str(tmp_path)
    ).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 16, crc32(text)) for doc_id, text in texts.items()
    )
    assert_shards_balanced_and_contiguous(rows, 40)
    for shard_dir in Path(tmp_path, "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
    assert len(list(tmp_path.rglob("*.parquet"))) < 2 * 40
    assert set(jobs.shuffled_shards(spark, small_dir, seed=1).collect()) != set(rows)


def test_fewer_rows_than_shards(spark, tmp_path):
    assert_shards_balanced_and_contiguous(
        write_shards(spark.range(3), str(tmp_path / "few"), 5).collect(), 5
    )
