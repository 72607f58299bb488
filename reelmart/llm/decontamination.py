"""Detect n-gram overlap between documents and benchmark items to keep test data out of the training set."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from reelmart.llm.arrays import (
    lengths_to_bounds,
    distinct,
    to_list_array,
    segment_ids,
    concat_ranges,
)
from reelmart.llm.batches import AliasedRows, map_arrow_columns
from reelmart.llm.words import PUNCTUATION, split_words
from reelmart.llm.wu_manber import WuManber
from reelmart.operators.lookup import lookup
from reelmart.sources.task_io import pickle_module_by_value
from reelmart.storage.folders import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Approximate size of each benchmark partition sent to tasks. Each partition requires one pass over the documents.
PART_BYTES = 8 * 1024 * 1024


def benchmark_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ngram_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the id, `n_words`, `hit_words`, `n_hit`, `item_ids` and `contaminated` for each input row.

    Text is split on ASCII punctuation and whitespace, and A-Z is lowercased. Each item in `benchmark_df`
    (`item_id`, `text`) yields n-grams of `ngram_size` words; a shorter item yields one n-gram of all its
    words. `hit_words` holds the zero-based positions of words covered by a matching n-gram, and `item_ids`
    holds the sorted ids of the matching items, as strings. A document is `contaminated` if at least
    `threshold_percent` percent of its words are matched.

    Null and empty texts have no words in either input, and long texts are never truncated. Items with a
    null id still match but are omitted from `item_ids`, and duplicate items count once. Duplicate documents
    and documents with a null id are processed like any other. Other columns are ignored.
    """
    input_df = docs_df.select(
        docs_df[id_column].alias("id"),
        docs_df[text_column].cast("string").alias("text"),
    )
    overlap_df = _with_overlap(
        input_df,
        "text",
        ["id"],
        benchmark_df,
        ngram_size,
        threshold_percent,
        part_bytes,
    )
    return overlap_df.select(
        col("id").alias(id_column),
        "n_words",
        "hit_words",
        "n_hit",
        "item_ids",
        "contaminated",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_column: str = "text",
    ngram_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows that `benchmark_overlap` flags as contaminated, leaving all columns unchanged."""
    aliased = AliasedRows(docs_df)
    text_alias = aliased.alias(text_column)
    overlap_df = _with_overlap(
        aliased.rows,
        text_alias,
        aliased.aliases,
        benchmark_df,
        ngram_size,
        threshold_percent,
        part_bytes,
    )
    return aliased.restore(overlap_df.where("NOT contaminated"))


class BenchmarkNgramIndex:
    """Index of benchmark n-grams, with one Wu-Manber matcher per length so short items don't limit all shifts."""

    def __init__(self, items: pa.Table, ngram_size: int):
        self.item_ids = items["item_id"].combine_chunks()
        words = split_words(items["text"].combine_chunks(), PUNCTUATION)
        self.vocabulary, token_ids = words.vocabulary()
        lengths = np.minimum(words.counts, ngram_size)
        self.searches = []
        for length in distinct(lengths[lengths > 0]).tolist():
            counts = np.where(lengths == length, words.counts - length + 1, 0)
            starts = concat_ranges(words.bounds[:-1], counts)
            ngrams = (
                np.lib.stride_tricks.sliding_window_view(token_ids, length)[starts]
                .view(f"V{4 * length}")
                .ravel()
            )
            _, first_idx, pattern_ids = np.unique(
                ngrams, return_index=True, return_inverse=True
            )
            source_items = segment_ids(lengths_to_bounds(counts))[
                np.argsort(pattern_ids)
            ]
            self.searches.append(
                (
                    WuManber(token_ids, starts[first_idx], length),
                    source_items,
                    lengths_to_bounds(np.bincount(pattern_ids)),
                )
            )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's word count, matched word positions and matching benchmark item ids."""
        words = split_words(texts, PUNCTUATION)
        token_ids = (
            pc.index_in(words.values, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        is_hit = np.zeros(len(token_ids), bool)
        text_item_pairs = [np.zeros(0, np.int64)]
        for matcher, source_items, source_bounds in self.searches:
            for starts, pattern_ids in matcher.search(token_ids):
                text_idx = np.searchsorted(words.bounds, starts, "right") - 1
                in_bounds = starts + matcher.length <= words.bounds[text_idx + 1]
                for offset in range(matcher.length):
                    is_hit[starts[in_bounds] + offset] = True
                text_idx, pattern_ids = np.divmod(
                    distinct(text_idx[in_bounds] << 32 | pattern_ids[in_bounds]),
                    1 << 32,
                )
                counts = source_bounds[pattern_ids + 1] - source_bounds[pattern_ids]
                text_item_pairs.append(
                    np.repeat(text_idx, counts) << 32
                    | source_items[concat_ranges(source_bounds[pattern_ids], counts)]
                )

        hits = np.flatnonzero(is_hit)
        hit_bounds = np.searchsorted(hits, words.bounds)
        text_idx, item_idx = np.divmod(
            distinct(np.concatenate(text_item_pairs)), 1 << 32
        )
        item_ids = to_list_array(
            self.item_ids.take(item_idx),
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        )
        return (
            words.counts,
            to_list_array(hits - words.bounds[segment_ids(hit_bounds)], hit_bounds),
            item_ids,
        )


def _with_overlap(
    df: DataFrame,
    text_column: str,
    keep_columns: list[str],
    benchmark_df: DataFrame,
    ngram_size: int,
    threshold_percent: int,
    part_bytes: int,
) -> DataFrame:
    schema = "n_words long, hit_words array<int>, item_ids array<string>"
    indexes = (
        BenchmarkNgramIndex(items, ngram_size)
        for items in _split_benchmark(benchmark_df, part_bytes)
    )
    first_index = next(indexes)
    keyed_df = df.withColumn("digest", sha2(text_column, 256))
    extra_hit_dfs = [
        materialize(
            map_arrow_columns(keyed_df, index, [text_column], schema, ["digest"]).where(
                "size(hit_words) > 0"
            )
        )
        for index in indexes
    ]
    if extra_hit_dfs:
        hits_df = _merge_hits(
            map_arrow_columns(
                keyed_df, first_index, [text_column], schema, [*keep_columns, "digest"]
            ),
            reduce(DataFrame.union, extra_hit_dfs),
        )
    else:
        hits_df = map_arrow_columns(
            df, first_index, [text_column], schema, keep_columns
        )
    return (
        hits_df.withColumn(
            "item_ids", sort_array(array_distinct(array_compact("item_ids")))
        )
        .withColumn("n_hit", size("hit_words").cast("long"))
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {threshold_percent} * n_words"),
        )
    )


def _split_benchmark(benchmark_df: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Yield deduplicated items in one or more hash partitions of about `part_bytes`, collected one at a time."""
    items_df = benchmark_df.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    )
    total_bytes = items_df.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()[0]
    n_partitions = math.ceil((total_bytes or 1) / part_bytes)
    for partition_id in range(n_partitions):
        yield items_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_partitions)) == partition_id
        ).distinct().toArrow()


def _merge_hits(hits_df: DataFrame, extra_hits_df: DataFrame) -> DataFrame:
    """Merge hits from the remaining benchmark partitions into each row, joining on the text digest."""
    columns = ("hit_words", "item_ids")
    agg_exprs = [flatten(collect_list(name)).alias(f"more_{name}") for name in columns]
    joined_df = lookup(
        hits_df,
        materialize(extra_hits_df.distinct().groupBy("digest").agg(*agg_exprs)),
        ["digest"],
    )
    return joined_df.withColumns(
        {
            name: sort_array(coalesce(array_union(name, f"more_{name}"), name))
            for name in columns
        }
    )


pickle_module_by_value(__name__)
