"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from nearpass.sources.versioned import VersionedTable


class StreamJob(ABC):
    """Ingests new files from a landing directory, storing its tables and checkpoint under ``folder``.

    On restart, Spark replays the last uncommitted micro-batch with the same batch ID. Each table write
    is atomic and labelled with that ID, so a table that already contains the batch skips it, which
    gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def start(
        self,
        input_dir: str,
        *,
        keep_running: bool = True,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume from the checkpoint. If ``keep_running`` is false, stop after the available files."""
        reader = self.spark.readStream.option("recursiveFileLookup", "true")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.feed(reader, input_dir)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        if not keep_running:
            writer = writer.trigger(availableNow=True)
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last checkpoint, then stop."""
        self.start(
            input_dir, keep_running=False, files_per_batch=files_per_batch
        ).awaitTermination()

    @abstractmethod
    def feed(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`process`."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent when the last batch is replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def _table(
        self, name: str, schema: StructType, *time_columns: str, **bucketing: Any
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, *time_columns, **bucketing
        )
