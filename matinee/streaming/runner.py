"""Start, trigger and resume a job's streaming queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matinee.session import session_defaults
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import scratch_scope
from matinee.storage.tables import Output

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a stream.

    With an `interval`, such as '1 minute', the job runs until stopped. Otherwise it processes the
    available files and returns. `files_per_batch` splits a backlog into multiple micro-batches.
    """

    interval: str | None = None
    files_per_batch: int | None = None


class StreamJob:
    """Manage the sources, sinks and checkpoints of a streaming job."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        pace: TriggerConfig,
    ):
        self.data = Dataset(spark, data_dir)
        self.output = Output(spark, output_dir)
        self._name = name
        self._spark = spark
        self._pace = pace

    def source(self, table: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return self.data.stream(table, self._pace.files_per_batch)

    def each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> None:
        """Run `process_batch` on each micro-batch. It must use the batch ID as the table version.

        On restart, Spark replays the last batch with the same ID. Tables that already have that
        version skip the write, and `read(before=batch_id)` returns the snapshot the first attempt
        saw. A stateful batch must still be evaluated once on replay, via `materialize` or `upsert`.
        """

        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                process_batch(batch_df, batch_id)

        self._run(
            {
                "batches": df.writeStream.outputMode(output_mode).foreachBatch(
                    process_in_scratch_scope
                )
            }
        )

    def append(self, streams: Mapping[str, DataFrame]) -> None:
        """Append streams to Parquet directories. The file sink's log ensures exactly-once writes."""
        self._run(
            {
                name: df.writeStream.format("parquet").option(
                    "path", self.output.path(name)
                )
                for name, df in streams.items()
            }
        )

    def _run(self, writers: Mapping[str, DataStreamWriter]) -> None:
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        active_queries: list[StreamingQuery] = []
        try:
            with session_defaults(self._spark, STATE_STORE_DEFAULTS):
                for name, writer in writers.items():
                    checkpoint = self.output.path(f"checkpoints/{self._name}/{name}")
                    active_queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
