"""Base class and sink helpers shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sparkmart.params import DEFAULT_PARAMS, Params
from sparkmart.sources.files import join_path
from sparkmart.sources.scratch import cached
from sparkmart.sources.tables import stream_table


class StreamJob(ABC):
    """A job that streams one table from ``data_dir`` and maintains tables in ``state_dir``.

    Checkpoints are stored alongside the tables, so a job restarted with the same ``state_dir``
    resumes where the previous run stopped. No job sets a watermark: results are independent of
    row order and micro-batch boundaries, and late data is never dropped.
    """

    source: str

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        state_dir: str,
        params: Params = DEFAULT_PARAMS,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.state_dir = state_dir
        self.params = params

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current stored result. Other processes may call this while the job runs."""

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with trigger interval ``every``, or ``availableNow`` if it is unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        stream = stream_table(self.spark, self.data_dir, self.source, files_per_batch)
        return [
            writer.option("checkpointLocation", self.path("_checkpoints", name))
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(stream).items()
        ]

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available files, stop the queries, and return the result."""
        queries = self.start(files_per_batch=files_per_batch)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def path(self, *parts: str) -> str:
        """Build a path under the job's state directory."""
        return join_path(self.state_dir, *parts)


def append_to_table(df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends each row to a Parquet table exactly once."""
    return df.writeStream.format("parquet").option("path", path)


def merge_each_batch(
    df: DataFrame, merge: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``merge`` with each micro-batch (cached for reuse) and its ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            merge(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_batch)
