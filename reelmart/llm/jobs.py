"""Jobs over the corpus tables in a data directory. Each applies one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from reelmart.llm import pieces, tables
from reelmart.llm.archive_reader import read_index, read_records, resolve_revisits
from reelmart.llm.archive_writer import write_archives
from reelmart.llm.chat import format_windows
from reelmart.llm.decontamination import benchmark_overlap
from reelmart.llm.licenses import find_license_matches, load_templates
from reelmart.llm.minhash import MinHash
from reelmart.llm.near_duplicates import find_duplicate_groups
from reelmart.llm.neighbours import nearest_neighbours
from reelmart.llm.pii import default_span_model, detect_pii_spans
from reelmart.llm.pii_candidates import BASE_KINDS
from reelmart.llm.sharding import write_shards
from reelmart.llm.toxicity import TOXICITY_THRESHOLD, is_held_out, score_toxicity
from reelmart.storage.folders import materialize, table_folder

# Storage overhead per record, in addition to its text.
RECORD_HEADER_BYTES = 16


def chat_windows(
    spark: SparkSession, data_dir: str, budget: int = 1024, history: int = 256
) -> DataFrame:
    """Format conversations as training windows that fit a token budget, with their loss masks."""
    return format_windows(
        tables.read(spark, data_dir, "conversations"), budget, history
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag one document per group to keep."""
    return find_duplicate_groups(
        tables.read(spark, data_dir, "documents"), MinHash(shingle_words, percent)
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shards: int = 40,
    seed: int = 0,
) -> DataFrame:
    """Shuffle documents into shards with equal row counts and return each document's shard and slot.

    `law` is the balancing strategy. Assignments are not stable when a shard is added, so `grown_shard` is null.
    """
    docs_df = tables.read(spark, data_dir, "documents")
    sharded_df = write_shards(
        docs_df, table_folder(spark, out_dir, "shards"), shards, seed
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to web archives with deduplicated payloads, then read back and return the record metadata."""
    archive_dir = table_folder(spark, out_dir, "archives")
    write_archives(tables.read(spark, data_dir, "pages"), archive_dir)
    records_df = read_records(read_index(spark, archive_dir), archive_dir).select(
        "record_id",
        "record_type",
        "refers_to",
        "payload_digest",
        col("page_id").cast("long"),
        length("payload").cast("long").alias("payload_bytes"),
    )
    return resolve_revisits(
        materialize(records_df), "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        *[
            coalesce(f"original.{name}", name).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ],
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels of `held_out` documents are excluded from training."""
    scores_df = score_toxicity(
        tables.read(spark, data_dir, "documents"),
        tables.build_toxicity_model(spark, data_dir),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", predicted
    )


def similar_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top `k` neighbours by inner product for each embedding whose id is divisible by `query_every`."""
    embeddings_df = tables.read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df.where(col("vec_id") % query_every == 0), embeddings_df, k
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams and flag documents with at least 5% overlap."""
    overlap_df = benchmark_overlap(
        tables.read(spark, data_dir, "documents"),
        tables.read(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document. The counts and the digest cover the base spans only."""

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_column: str) -> Column:
        return array_join(
            transform(
                spans_column,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    pii_df = detect_pii_spans(
        tables.read(spark, data_dir, "documents"), default_span_model()
    )
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: span["is_base"])
    ).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_licenses(
    spark: SparkSession, data_dir: str, templates_dir: str | None = None
) -> DataFrame:
    """List the licenses that each document names or quotes, with the coverage and spans of every match.

    The license texts in `templates_dir`, if given, replace the default templates.
    """
    templates = load_templates(templates_dir) if templates_dir else None
    return find_license_matches(
        tables.read(spark, data_dir, "documents"), templates
    ).select(
        "doc_id",
        array_join(sort_array(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        size("matches").cast("long").alias("n_matches"),
        array_max("matches.coverage").alias("best_coverage"),
        to_json("matches").alias("matches"),
    )


def sampled_pieces(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    alpha: float = pieces.ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Encode each document as a reproducible sample of SentencePiece ids, and check that it decodes to its text."""
    vocabulary = pieces.load_vocabulary(model_path)
    return pieces.encode(
        tables.read(spark, data_dir, "documents"), vocabulary, alpha=alpha, seed=seed
    )
