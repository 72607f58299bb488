"""Base class for streaming tables with checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmart.sources.streams import file_stream
from reelmart.sources.tables import PLAYS, InputTable, Tables
from reelmart.storage.folders import new_folder

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
QUERY_START_LOCK = Lock()


class StreamingTable(ABC):
    """A table stored with its streaming checkpoint under `root`, by default a new folder on shared storage.

    After a restart, Spark replays the unfinished batch with the same batch ID, so `store` must
    be idempotent.
    """

    # The input tables whose streams are passed to `prepare`.
    inputs: tuple[InputTable, ...] = (PLAYS,)

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_folder(spark, "stream")

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""
        return streams[0]

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: int) -> None:
        """Apply one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a `trigger_interval` such as "1 minute". Without one, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.root}/checkpoint"
            ).start()

    def catch_up(self, tables: Tables, num_batches: int = 3) -> DataFrame:
        """Process the input files not yet recorded in the checkpoint and return the table."""
        streams = [
            file_stream(tables, table, num_batches, f"{self.root}/inbox")
            for table in self.inputs
        ]
        self.start(*streams).awaitTermination()
        return self.read()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries started in this block, unless the session sets a provider."""
    with QUERY_START_LOCK:
        is_unset = spark.conf.get(STATE_STORE, None) is None
        if is_unset:
            spark.conf.set(STATE_STORE, ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            if is_unset:
                spark.conf.unset(STATE_STORE)
