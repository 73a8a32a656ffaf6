"""A streaming job wrapper that manages a stream writer, its checkpoint and its output tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airshed.sources.snapshots import SnapshotTable
from airshed.workspace import brief_scratch


@dataclass(frozen=True)
class StreamJob:
    """Calls `apply` with each micro-batch of `stream` and its batch ID.

    The checkpoint is stored in `output_dir` and must stay with the tables: a job created on the
    same directory resumes where the previous one stopped. Table maintenance runs before each batch,
    so files superseded by a commit stay readable only until the next batch starts.
    """

    stream: DataFrame
    apply: Callable[[DataFrame, int], None]
    tables: Mapping[str, SnapshotTable]
    output_dir: str
    output_mode: str = "append"

    def start(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._writer().trigger(processingTime=trigger_interval).start()

    def catch_up(self) -> "StreamJob":
        """Process all available data, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self

    def read(self, table_name: str) -> DataFrame:
        return self.tables[table_name].read()

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        for table in self.tables.values():
            table.tidy()
        with brief_scratch(batch.sparkSession):
            self.apply(batch, batch_id)

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._step
        )
        return writer.option("checkpointLocation", f"{self.output_dir}/checkpoint")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse in a micro-batch and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
