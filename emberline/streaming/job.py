"""Base classes for streaming jobs: the file source, output and checkpoint folders, and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from emberline.session import SHUFFLE_PARTITIONS, is_local, settings, task_count
from emberline.sources.storage import (
    exists,
    is_file,
    resolve_output_folder,
    qualify_path,
)
from emberline.sources.tables import (
    OPTIONAL_COLUMNS,
    TABLES,
    Columns,
    to_ddl,
    read_table,
    table_path,
)

MAX_BYTES_PER_BATCH = 64 << 30

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def store_batches(
    df: DataFrame, output_mode: str, write_batch: Callable[[DataFrame, int], bool]
) -> DataStreamWriter:
    """Pass each micro-batch and its ID to ``write_batch``, which returns False if that batch was already written.

    That happens when a job stopped between writing a batch and checkpointing its progress. The replayed batch is
    still evaluated against the ``noop`` sink, because the streaming state is not updated otherwise.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            batch_df.write.format("noop").mode("append").save()

    return df.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings, defaulting to one partition per core and, on a cluster, off-heap RocksDB state."""
    conf = {SHUFFLE_PARTITIONS: str(task_count(spark))}
    if not is_local(spark):
        conf[_STATE_STORE_PROVIDER_KEY] = spark.conf.get(
            _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        )
    return conf


@dataclass(frozen=True)
class StreamJob(ABC):
    """A job that reads the Parquet files arriving in ``inbox`` and writes its tables under ``output``.

    Progress and state are checkpointed under ``output`` too, so a job restarted with the same folders resumes
    without losing or duplicating rows. ``bytes_per_batch`` limits the micro-batch size when there is a backlog.
    Results do not depend on file order or batch boundaries.
    """

    spark: SparkSession
    inbox: str
    output: str
    bytes_per_batch: int = MAX_BYTES_PER_BATCH

    # The name of the source table.
    source: ClassVar[str]

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers by query name, ready to be started."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    @classmethod
    def catch_up(
        cls, spark: SparkSession, tables: str, output: str | None = None, **options: Any
    ) -> DataFrame:
        """Stream the source files not yet processed into ``output``, and return the result."""
        # Validate the table first, because a stream's declared schema would read a missing column as null.
        read_table(spark, tables, cls.source)
        job = cls(
            spark,
            table_path(tables, cls.source),
            resolve_output_folder(spark, output, "stream"),
            **options,
        )
        job.run()
        return job.result()

    def start(self, trigger_interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries with ``trigger_interval`` (such as ``"1 minute"``), or with ``availableNow`` if omitted."""
        writers = self.writers(self._arriving())
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with settings(self.spark, _state_settings(self.spark)):
            return [
                writer.option("checkpointLocation", f"{self.output}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def run(self, trigger_interval: str | None = None) -> None:
        """Start the job and await termination. If one of its queries fails, all are stopped."""
        queries = self.start(trigger_interval)
        try:
            active_queries = list(queries)
            while active_queries:
                query = active_queries.pop(0)
                if not query.awaitTermination(timeout=10):
                    active_queries.append(query)
        finally:
            for query in queries:
                query.stop()

    def append_to(self, df: DataFrame, folder: str) -> DataStreamWriter:
        """Return a writer that appends to a Parquet table. The file sink's metadata log makes it exactly-once."""
        return df.writeStream.format("parquet").option(
            "path", f"{self.output}/{folder}"
        )

    def appended(self, folder: str, columns: Columns) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.output}/{folder}"
        )

    def _arriving(self) -> DataFrame:
        if not exists(self.spark, self.inbox):
            raise FileNotFoundError(f"the inbox {self.inbox} does not exist")
        schema = to_ddl(
            {**TABLES[self.source], **OPTIONAL_COLUMNS.get(self.source, {})}
        )
        # With the default maxFileAge, Spark silently skips files more than a week older than the newest.
        reader = self.spark.readStream.schema(schema).options(
            maxFileAge="36500d", maxBytesPerTrigger=self.bytes_per_batch
        )
        # The file source requires a folder or a glob, so a single-file table is passed as a glob pattern.
        folder, _, name = qualify_path(self.spark, self.inbox).rpartition("/")
        return reader.parquet(
            f"{folder}/{{{name}}}" if is_file(self.spark, self.inbox) else self.inbox
        )


@dataclass(frozen=True, kw_only=True)
class CountyStreamJob(StreamJob):
    """A job that also reads county boundaries from ``counties`` (shapefile or Parquet), once per start."""

    counties: str

    @classmethod
    def catch_up(
        cls, spark: SparkSession, tables: str, output: str | None = None, **options: Any
    ) -> DataFrame:
        return super().catch_up(
            spark, tables, output, counties=table_path(tables, "counties"), **options
        )
