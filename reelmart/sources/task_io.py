"""Run blocking I/O for each DataFrame row inside Spark tasks."""

import sys
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.settings import task_count

# Backoff in seconds after each failed attempt. Requests and writes are attempted up to three times.
RETRY_DELAYS = (2, 4, 8)

# A task flushes its output buffer to Spark when it reaches this many rows or characters.
BATCH_ROWS = 10_000
BATCH_CHARACTERS = 16 * 1024 * 1024

# Number of rows a task prefetches before processing the first of them.
PREFETCH_ROWS = 64


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so the module need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def repartition_work(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition work items for parallelism. By data size alone they would fit in a single partition."""
    return df.repartition(task_count(df.sparkSession), *keys)


def for_each_row(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: StructType,
    threads: int = 1,
    prefetch: Callable[[str], None] | None = None,
) -> DataFrame:
    """Flat-map `func(*row)` over `df`, with up to `threads` concurrent calls per task.

    `func` must be idempotent because Spark retries tasks when an executor is lost. `prefetch` is
    called with each row's first value shortly before that row is processed.
    """
    arrow_schema = to_arrow_schema(schema)

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        with ThreadPoolExecutor(threads) as pool:
            map_func = pool.map if threads > 1 else map
            for batch in batches:
                columns = [column.to_pylist() for column in batch.columns]
                prefetch_end = 0
                for start in range(0, batch.num_rows, threads):
                    if prefetch and start >= prefetch_end:
                        prefetch_end = start + PREFETCH_ROWS
                        for value in columns[0][start:prefetch_end]:
                            prefetch(value)
                    for output_rows in map_func(
                        func, *[column[start : start + threads] for column in columns]
                    ):
                        yield from output_rows

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for row in iter_results(batches):
            buffer.append(row)
            buffered_chars += sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if len(buffer) >= BATCH_ROWS or buffered_chars >= BATCH_CHARACTERS:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffered_chars = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


pickle_module_by_value(__name__)
