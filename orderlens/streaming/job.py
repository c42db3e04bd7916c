"""Base classes for streaming jobs with an output directory, a checkpoint and exactly-once micro-batch writes."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from orderlens.sources.scratch import Scratch
from orderlens.sources.versioned import VersionedTable

STATE_PARTITIONS = "spark.sql.shuffle.partitions"
# Fan-in for tiered compaction: this many directories of one generation are merged into one of the next.
FOLDERS_PER_MERGE = 8
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def batch_tag() -> Column:
    """Return the micro-batch timestamp, which is constant within a batch, even on retry, and differs between batches.

    Tagging state entries with it lets a single row show the state both before and after the batch.
    """
    return current_timestamp().alias("batch")


def _with_isolated_session(
    stream_df: DataFrame, conf_overrides: Mapping[str, str]
) -> DataFrame:
    """Rebind the stream to a copy of its session with config overrides, leaving the caller's session unchanged."""
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | conf_overrides
    ).items() - isolated_session.conf.getAll.items():
        # Spark rejects changes to application-wide configs, which do not need to be copied.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.readStream.table(f"global_temp.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


class StreamJob(ABC):
    """A job that maintains the tables in ``folder``. A new instance on the same directory resumes from the checkpoint.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. Every write is labeled with that
    ID, so tables that already committed the batch skip it. No job sets a watermark, so late data is never
    dropped.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables: list[VersionedTable] = []

    def table(self, name: str, partition: Column | None = None) -> VersionedTable:
        """Register and return an output table, which the job compacts periodically."""
        self._tables.append(
            VersionedTable(self.spark, f"{self.folder}/{name}", partition)
        )
        return self._tables[-1]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, label: str, scratch: Scratch) -> None:
        """Write one micro-batch of ``prepare``'s output to the tables. It is materialized and cheap to reread."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last completed batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query. Keyword arguments are passed to ``DataStreamWriter.trigger``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(self.spark) as scratch:
                self.absorb(scratch.keep(batch_df), f"batch-{batch_id}", scratch)
            for table in self._tables:
                if table.current():
                    table.compact(FOLDERS_PER_MERGE)

        prepared_df = self.prepare(_with_isolated_session(stream_df, self.settings))
        writer = prepared_df.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the ``result``."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()


class StatefulStreamJob(StreamJob):
    """A job that keeps per-customer or per-order state in the RocksDB state store rather than on the JVM heap.

    Each batch reads and writes state only for its own keys, so its cost does not grow with the history.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, partitions: int | None = None):
        """``partitions`` sets the state partition count (default: shuffle partitions), fixed after the first run."""
        super().__init__(spark, folder)
        self.settings = _ROCKSDB_STATE_SETTINGS | (
            {STATE_PARTITIONS: str(partitions)} if partitions else {}
        )
