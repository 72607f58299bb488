"""Apply vectorized functions to a DataFrame in small batches, passing other columns through."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.llm.arrays import run_start_mask
from reelmart.sources.task_io import pickle_module_by_value

# Target input size per vectorized call; a single text may exceed it. A call needs about 50x as much memory.
SLICE_BYTES = 1 << 20

# Small per-group results are buffered and flushed once they reach this many rows.
OUTPUT_ROWS = 2_000


class AliasedRows:
    """A DataFrame with its columns aliased to avoid name collisions with an operator's internal columns."""

    def __init__(self, df: DataFrame):
        self.names = df.columns
        self.aliases = [f"_carried{i}" for i in range(len(self.names))]
        self.rows = df.toDF(*self.aliases)

    def alias(self, name: str) -> str:
        return self.aliases[
            [col_name.lower() for col_name in self.names].index(name.lower())
        ]

    def __getitem__(self, name: str) -> Column:
        return col(self.alias(name))

    def restore(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the original column names and append `added_cols`, which replace columns of the same name."""
        restored_cols = [
            col(alias).alias(name)
            for alias, name in zip(self.aliases, self.names)
            if name.lower() not in added_cols
        ]
        return df.select(*restored_cols, *added_cols)


def map_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    input_cols: Sequence[str],
    output_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply `func` to `input_cols` as Arrow arrays, returning the `keep` columns followed by its outputs.

    `output_ddl` is the schema of those outputs. The first input column must hold strings or lists,
    whose lengths determine how batches are sliced. Does not shuffle.
    """
    keep, input_cols = list(keep), list(input_cols)
    added_schema = StructType.fromDDL(output_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    output_cols = [*keep, *added_schema.names]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, input_cols[0]):
            results = func(*[batch[name] for name in input_cols])
            arrays = [
                _to_arrow_array(values, arrow_type)
                for values, arrow_type in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*[batch[name] for name in keep], *arrays], output_cols
            )

    schema = StructType([*df.select(*keep).schema, *added_schema])
    return df.select(*dict.fromkeys([*keep, *input_cols])).mapInArrow(
        process_partition, schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    output_ddl: str,
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. Group sizes must be bounded, and `keys` must be integer columns.

    Unlike `applyInArrow`, this sends many groups per batch, which matters when most groups have only two rows.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for result in filter(len, map(func, _iter_groups(batches, keys))):
            buffer.append(result)
            num_rows += len(result)
            if num_rows >= OUTPUT_ROWS:
                yield from pa.concat_tables(buffer).combine_chunks().to_batches()
                buffer, num_rows = [], 0
        if buffer:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, output_ddl)
    )


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        starts = np.flatnonzero(
            run_start_mask(np.cumsum(lengths.fill_null(0).to_numpy()) // SLICE_BYTES)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    buffer, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        starts = np.flatnonzero(
            np.any([run_start_mask(column) for column in key_columns], axis=0)
        )
        for start, end in pairwise([*starts, len(batch)]):
            key = [column[start] for column in key_columns]
            if buffer and key != current_key:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = key
    if buffer:
        yield pa.Table.from_batches(buffer)


pickle_module_by_value(__name__)
