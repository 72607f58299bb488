"""Encode texts as sampled SentencePiece ids for subword regularisation, and decode them losslessly."""

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from reelmart.llm.batches import AliasedRows, map_arrow_columns
from reelmart.llm.lattice import SegmentationSampler, Vocabulary
from reelmart.sources.task_io import pickle_module_by_value

DEFAULT_MODEL = "piece_bpe_32k.model"

# Smoothing parameter: 0 samples segmentations uniformly, and higher values favour the most likely one.
ALPHA = 0.3


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load the model at `model_path`, or the default model in `TOKENIZER_DIR`. Only the driver needs the file."""
    return Vocabulary.load(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    key_column: str = "doc_id",
    text_column: str = "text",
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Return the key, sampled `piece_ids`, `n_pieces` and a `lossless` round-trip flag for each input row.

    Sampling depends only on the text, key and `seed`, so it is deterministic across repartitioning and
    task retries. Use a different seed per epoch. Duplicate rows get the same segmentation, and null is a
    valid key. Null texts give null ids and empty texts an empty list. Texts are never truncated or
    normalised, and a literal `</s>` or U+2581 is treated as plain text. Other columns are ignored.
    """
    sampler = SegmentationSampler(vocabulary, alpha)

    def encode_batch(
        texts: pa.Array, seeds: pa.Array
    ) -> tuple[pa.Array, pa.Array, pa.Array]:
        piece_ids = sampler.encode(texts, seeds)
        lossless = pc.equal(
            vocabulary.decode(piece_ids), texts.cast(pa.large_binary())
        ).fill_null(True)
        return piece_ids, pc.list_value_length(piece_ids).fill_null(0), lossless

    input_df = docs.select(
        docs[key_column].alias("key"), docs[text_column].cast("string").alias("text")
    )
    input_df = input_df.withColumn(
        "seed", xxhash64(lit(seed), col("key").cast("string"))
    )
    schema = "piece_ids array<int>, n_pieces long, lossless boolean"
    return map_arrow_columns(
        input_df, encode_batch, ["text", "seed"], schema, keep=["key"]
    ).withColumnRenamed("key", key_column)


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "piece_ids"
) -> DataFrame:
    """Add a `text` column decoded from the piece ids, replacing any existing column of that name.

    A null list decodes to null, and an empty list to an empty string. Control ids, null elements and
    out-of-vocabulary ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batch(piece_ids: pa.Array) -> tuple[list]:
        texts = vocabulary.decode(piece_ids).to_pylist()
        return (
            [None if text is None else text.decode(errors="replace") for text in texts],
        )

    aliased = AliasedRows(df)
    with_ids = aliased.rows.withColumn("ids", aliased[ids_column].cast("array<int>"))
    return aliased.restore(
        map_arrow_columns(
            with_ids, decode_batch, ["ids"], "text string", keep=aliased.aliases
        ),
        "text",
    )


pickle_module_by_value(__name__)
