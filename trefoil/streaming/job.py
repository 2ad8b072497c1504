"""Base class and shared helpers for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trefoil.runtime.staging import stage, temporary_tables
from trefoil.sources.tables import SCHEMAS

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_query_start_lock = threading.Lock()


def stream_events(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream edge events from a Parquet directory, passing `options` to the file source."""
    return (
        spark.readStream.schema(SCHEMAS["edge_events"]).options(**options).parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    There is no watermark, so late rows are not dropped. Spark's streaming deduplication has no
    map-side combine, so identical rows are removed before the shuffle sends them all to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_cols)
    )


class StreamJob(ABC):
    """Base class for jobs that store their checkpoint and tables in one shared `folder`.

    Spark replays an unfinished micro-batch with the same batch ID, and table writes are idempotent
    per batch ID, so a job can be stopped at any point and restarted from the same folder.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has published so far."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Run in the background with a Spark trigger, such as `processingTime="1 minute"`."""
        writer = (
            self.prepare(stream_df)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        with _query_start_lock, _default_to_rocksdb_state_store(stream_df.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            # Jobs read a batch several times, so stage it to avoid recomputing it from the source.
            self.apply(batch_id, stage(batch_df, session=self.spark).frame)


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is set."""
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
