"""Base class for checkpointed streaming jobs that run in the background or process available data and stop."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.session import temporary_defaults

STATE_STORE_DEFAULTS = {
    # State grows with the feed, so keep it on disk in RocksDB rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under ``folder``.

    Restarting with the same folder resumes from the checkpoint. Spark then replays the last uncommitted micro-batch,
    which is safe because every sink is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the input stream and return a writer for its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background. ``trigger`` is passed to Spark, e.g. ``processingTime="1 minute"``."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # A streaming query copies the session config at startup, so the defaults only need to be set until then.
        with temporary_defaults(self.spark, STATE_STORE_DEFAULTS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()
