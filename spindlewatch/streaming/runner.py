"""Helpers for starting streaming jobs and awaiting their termination."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spindlewatch.sinks.tables import StoredTable

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamJob:
    """A job's active streaming ``queries`` and a ``read`` callable for their current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the result. Stop them all if one fails."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                continue
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


@dataclass(frozen=True)
class StreamTarget:
    """A job's output location for tables and checkpoints, and its trigger interval.

    If ``every`` is an interval such as ``"10 minutes"``, the job runs until stopped. Otherwise it
    processes the available input and terminates. Restarting with the same ``output`` resumes from
    the checkpoint.
    """

    output: str
    every: str | None = None

    def table(
        self,
        spark: SparkSession,
        name: str,
        schema: str,
        partition_expr: Column | None = None,
    ) -> StoredTable:
        """Return the table ``name`` under the job's output directory."""
        return StoredTable(spark, f"{self.output}/{name}", schema, partition_expr)

    def each_batch(
        self,
        df: DataFrame,
        name: str,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to ``batch_handler``; a restart may replay the last."""
        return self._start(
            df.writeStream.outputMode(output_mode).foreachBatch(batch_handler), name
        )

    def upsert(
        self,
        agg_df: DataFrame,
        name: str,
        key_cols: Sequence[str],
        partition_expr: Column,
    ) -> StreamJob:
        """Materialize a streaming aggregate by upserting its changed rows into table ``name``."""
        table = self.table(
            agg_df.sparkSession, name, agg_df.schema.toDDL(), partition_expr
        )
        query = self.each_batch(
            agg_df, name, lambda batch_df, _: table.upsert(batch_df, key_cols), "update"
        )
        return StreamJob([query], table.read)

    def set_aside(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append rows to the Parquet directory ``name`` with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option(
            "path", f"{self.output}/{name}"
        )
        return self._start(writer, name)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_dir = f"{self.output}/progress/{name}"
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
