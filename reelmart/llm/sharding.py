"""Shuffle records and write them as shards, using only built-in Spark functions.

Records are distributed uniformly by seeded hash into buckets that fit in task memory, and each bucket
is shuffled with Fisher-Yates. Concatenating the buckets gives a uniformly random permutation of all
records, which is split into shards whose row counts differ by at most one.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    isnull,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from reelmart.llm.batches import AliasedRows
from reelmart.operators.lookup import lookup
from reelmart.sources.task_io import repartition_work
from reelmart.storage.folders import materialize

BUCKET_BYTES = 64 * 1024 * 1024

# Per-record memory overhead while shuffling a bucket, excluding the record's values.
RECORD_BYTES = 256

# Duplicates of a record are distributed across tasks in batches of this size.
COPY_BATCH_SIZE = 1_000

# The prefix sum of bucket sizes is computed within batches of this many buckets, then across batches.
BUCKET_BATCH_SIZE = 4_096

# Unique record key: the seeded hash of the record's values and its index among records with that hash.
RECORD_KEY_COLUMNS = ["hash", "copy"]


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle the rows, write them to the new directory `path` as Parquet partitioned by `shard`, and read them back.

    Adds `shard` and `slot` (a contiguous, zero-based index within the shard), replacing any existing
    columns with those names. Files are ordered by slot. The output depends only on the rows and the
    arguments, not on input order or partitioning. Nulls and empty strings are treated as ordinary
    values, each duplicate row gets its own slot, and empty input produces no shards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    aliased = AliasedRows(df)
    values = [
        to_json(struct(alias)) if "map<" in dtype else col(alias)
        for alias, dtype in aliased.rows.dtypes
    ]
    hashed = aliased.rows.withColumn(
        "hash", xxhash64(lit(seed), *values, *map(isnull, values))
    )
    byte_sizes = [
        coalesce(octet_length(value.cast("string")), lit(0)).cast("long")
        for value in values
    ]
    hash_stats = materialize(
        hashed.groupBy("hash").agg(
            count("*").alias("copies"), F.sum(sum(byte_sizes)).alias("bytes")
        )
    )
    row_count, total_bytes = [
        total or 0 for total in hash_stats.agg(F.sum("copies"), F.sum("bytes")).first()
    ]
    num_buckets = max(
        math.ceil((total_bytes + row_count * RECORD_BYTES) / bucket_bytes), num_shards
    )

    def partition_by_bucket(keyed_df: DataFrame) -> DataFrame:
        """Assign one bucket per partition so the join and write need no further shuffle."""
        return keyed_df.select("*", _bucket_id(num_buckets)).repartitionById(
            num_buckets, "bucket"
        )

    records = partition_by_bucket(
        _with_record_keys(hashed, hash_stats, aliased.aliases)
    )
    indexed = records.join(
        partition_by_bucket(
            _assign_shuffled_positions(hash_stats, num_buckets, seed)
        ).hint("shuffle_hash"),
        ["bucket", *RECORD_KEY_COLUMNS],
    )
    indexed = indexed.withColumn(
        "shard", expr(f"int(place * {num_shards} DIV {max(row_count, 1)})")
    )
    indexed = indexed.withColumn(
        "slot",
        expr(f"place - (shard * {row_count}L + {num_shards - 1}) DIV {num_shards}"),
    )
    ordered = aliased.restore(indexed, "shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
    return (
        df.sparkSession.read.schema(ordered.schema)
        .parquet(path)
        .to(ordered.schema.toNullable())
    )


def fisher_yates(items: Column, seed: Column) -> Column:
    """Shuffle a non-empty array by swapping each item `i` in turn with item `xxhash64(seed, i) mod (i + 1)`.

    SQL arrays are immutable, and copying on every swap would take quadratic time, so final positions
    are derived from the swap dependencies instead (Shun et al., SODA 2015). Step `i` writes item `i`
    to its target. The next step with that target moves the item to that step's own position, and so
    on until no later step targets it.
    """
    size = F.size(items).cast("long")

    def encode_writes(step: Column) -> Column:
        """Encode step `i`'s write to its target and its refill of position `i` to sort by position, then step."""
        target = pmod(xxhash64(seed, step), step + 1)
        return F.array((target * size + step) * 2, (step * size + step) * 2 + 1)

    def decode_write(write: Column) -> tuple[Column, Column]:
        return (
            call_function("div", shiftright(write, 1), size),
            shiftright(write, 1) % size,
        )

    def build_intervals(writes: Column) -> Column:
        """Build each write's validity interval: `until` is the step of the next write to its `position`, if any."""

        def to_interval(write: Column, index: Column) -> Column:
            (position, step), (next_position, next_step) = decode_write(
                write
            ), decode_write(get(writes, index + 1))
            until = when(next_position == position, next_step)
            fields = {
                "step": step,
                "position": position,
                "until": until,
                "refill": write % 2 == 1,
            }
            return struct(*[value.alias(name) for name, value in fields.items()])

        return transform(writes, to_interval)

    def apply_permutation(intervals: Column) -> Column:
        successors = transform(
            F.filter(intervals, lambda interval: interval.refill),
            lambda interval: coalesce(interval.until, interval.step),
        )
        doubling_rounds = sequence(lit(0), ceil(log2(size)))
        chain_ends = aggregate(
            doubling_rounds,
            successors,
            lambda acc, _: transform(acc, lambda pointer: _array_get(acc, pointer)),
        )
        target_writes = F.filter(intervals, lambda interval: ~interval.refill)

        def encode_final_positions(ends: Column) -> Column:
            return transform(
                target_writes,
                lambda write: coalesce(_array_get(ends, write.until), write.position)
                * size
                + write.step,
            )

        return transform(
            sort_array(_evaluate_once(chain_ends, encode_final_positions)),
            lambda sort_key: _array_get(items, sort_key % size),
        )

    writes = sort_array(
        flatten(transform(sequence(lit(0).cast("long"), size - 1), encode_writes))
    )
    return _evaluate_once(_evaluate_once(writes, build_intervals), apply_permutation)


def _with_record_keys(
    hashed: DataFrame, hash_stats: DataFrame, columns: list[str]
) -> DataFrame:
    """Assign a unique key to each record.

    Duplicates are counted and regenerated rather than numbered in place, to avoid sending them all to one task.
    """
    duplicate_hashes = hash_stats.where("copies > 1").select("hash")
    if duplicate_hashes.isEmpty():
        return hashed.select(*columns, *_record_key(lit(0)))
    counts = (
        lookup(hashed, duplicate_hashes, ["hash"], "semi")
        .groupBy("hash", *columns)
        .agg(count("*").alias("copies"))
    )
    collision_window = Window.partitionBy("hash").orderBy(to_json(struct(*columns)))
    duplicates = _explode_copies(
        counts.withColumn(
            "first", F.sum("copies").over(collision_window) - col("copies")
        )
    )
    singletons = lookup(hashed, duplicate_hashes, ["hash"], "anti").select(
        *columns, *_record_key(lit(0))
    )
    return singletons.union(
        duplicates.select(*columns, *_record_key(col("first") + col("copy")))
    )


def _assign_shuffled_positions(
    hash_stats: DataFrame, num_buckets: int, seed: int
) -> DataFrame:
    """Return each record key with its global position, `place`. Only keys are permuted, not full records."""
    singleton_keys = hash_stats.where("copies = 1").select(*_record_key(lit(0)))
    record_keys = singleton_keys.union(
        _explode_copies(hash_stats.where("copies > 1")).select(*RECORD_KEY_COLUMNS)
    )
    bucketed = record_keys.groupBy(_bucket_id(num_buckets)).agg(
        sort_array(collect_list(struct(*RECORD_KEY_COLUMNS))).alias("tickets")
    )
    shuffled_keys = fisher_yates(col("tickets"), xxhash64(lit(seed), "bucket")).alias(
        "tickets"
    )
    shuffled = materialize(
        bucketed.select("bucket", F.size("tickets").alias("size"), shuffled_keys)
    )
    return (
        shuffled.join(_bucket_offsets(shuffled.select("bucket", "size")), "bucket")
        .select("start", posexplode("tickets").alias("position", "ticket"))
        .select("ticket.*", (col("start") + col("position")).alias("place"))
    )


def _bucket_offsets(bucket_sizes: DataFrame) -> DataFrame:
    bucket_sizes = bucket_sizes.withColumn(
        "run", expr(f"bucket DIV {BUCKET_BATCH_SIZE}")
    )
    batches = bucket_sizes.groupBy("run").agg(F.sum("size").alias("size"))
    batches = batches.select(
        "run", (F.sum("size").over(Window.orderBy("run")) - col("size")).alias("before")
    )
    offset_in_batch = F.sum("size").over(
        Window.partitionBy("run").orderBy("bucket")
    ) - col("size")
    return bucket_sizes.join(batches, "run").select(
        "bucket", (col("before") + offset_in_batch).alias("start")
    )


def _explode_copies(counts: DataFrame) -> DataFrame:
    """Replicate each row `copies` times, adding a zero-based `copy` index."""
    batches = counts.withColumn(
        "run", explode(expr(f"sequence(0L, copies - 1, {COPY_BATCH_SIZE}L)"))
    )
    copy_indices = expr(f"sequence(run, least(run + {COPY_BATCH_SIZE}, copies) - 1)")
    return repartition_work(batches, "hash", "run").withColumn(
        "copy", explode(copy_indices)
    )


def _bucket_id(num_buckets: int) -> Column:
    return (
        pmod(xxhash64(*RECORD_KEY_COLUMNS), lit(num_buckets))
        .cast("int")
        .alias("bucket")
    )


def _record_key(copy_index: Column) -> list[Column]:
    return [col("hash"), copy_index.cast("long").alias("copy")]


def _array_get(array: Column, index: Column) -> Column:
    return get(array, index.cast("int"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inlining it in a lambda would recompute it for every element."""
    return transform(F.array(value), func)[0]
