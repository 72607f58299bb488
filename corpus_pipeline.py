"""Training corpus pipeline: filter toxic, duplicate and contaminated documents, redact PII, and tokenize.

Each stage takes a Spark session, the output of the previous stage, and the data directory.
All stages except the last preserve their input columns, regardless of column names. Empty input
produces empty output, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when, xxhash64

from reelmart.llm import pieces, tables
from reelmart.llm.decontamination import drop_contaminated
from reelmart.llm.minhash import MinHash
from reelmart.llm.near_duplicates import drop_near_duplicates
from reelmart.llm.pii import default_span_model, redact
from reelmart.llm.toxicity import drop_toxic
from reelmart.storage.folders import new_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher.

    The model is trained on the labelled documents in `sf_dir`. Null text is scored as an empty string.
    """
    return drop_toxic(docs, tables.build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id per group.

    Exact duplicate rows are kept once. Documents with no words or no id are not grouped and are always kept.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Documents with no words are kept."""
    return drop_contaminated(docs, tables.read(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for redacted rows. Other rows pass through unchanged."""
    if "n_chars" not in docs.columns:
        return redact(docs, default_span_model())
    text_hash = xxhash64("text")
    hashed_docs = docs.withColumn(
        "n_chars", struct(col("n_chars").alias("given"), text_hash.alias("digest"))
    )
    n_chars = when(text_hash == col("n_chars.digest"), col("n_chars.given")).otherwise(
        length("text")
    )
    return redact(hashed_docs, default_span_model()).withColumn("n_chars", n_chars)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning `doc_id`, sampled `piece_ids` (null for null text), `n_pieces` and `lossless`."""
    return pieces.encode(docs, pieces.load_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    output_dir = new_folder(spark, "corpus")
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
