"""Streaming jobs that apply each micro-batch to a stored table exactly once."""

import threading
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeprep import paths
from lakeprep.scratch import scratch_scope
from lakeprep.tables.stored import WATCH_OPTIONS, StoredTable

# Each batch adds a folder to every period it writes to. Exceeding this limit triggers compaction.
MAX_FOLDERS_PER_PERIOD = 24


class StreamJob:
    """Updates ``target`` by calling ``apply(batch_df, target)`` for each source micro-batch.

    The checkpoint is stored in the target's folder, so a new job with the same name and target
    resumes where the last one stopped. Spark replays a batch that was applied just before a
    crash. ``apply`` must therefore commit to the table at most once: the batch ID is stored in
    that commit, so the replay is skipped.
    """

    def __init__(
        self,
        name: str,
        source_df: DataFrame,
        target: StoredTable,
        apply: Callable[[DataFrame, StoredTable], object],
    ):
        self.source = source_df
        self.target = target
        self.apply = apply
        self.checkpoint = f"{target.location}/_streams/{name}"
        self.query: StreamingQuery | None = None
        self.started_at: datetime | None = None
        self._writing = threading.Lock()

    @property
    def is_running(self) -> bool:
        return self.query is not None and self.query.isActive

    def start(self, interval: str = "5 minutes") -> None:
        """Run in the background, polling every ``interval``. Batches run only for new data."""
        self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process all available data and return. A job that was stopped stops again afterwards."""
        if self.is_running:
            self.query.processAllAvailable()
        else:
            self._start(availableNow=True).awaitTermination()

    def stop(self) -> None:
        if self.is_running:
            self.query.stop()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_id_key = f"stream.{self.checkpoint}"
        with self._writing, scratch_scope():
            if batch_id > self.target.state().properties.get(batch_id_key, -1):
                self.apply(batch_df, self.target.marked({batch_id_key: batch_id}))
                self.target.compact_crowded(MAX_FOLDERS_PER_PERIOD)

    def _start(self, **trigger_options) -> StreamingQuery:
        self.started_at = datetime.now(UTC)
        self.query = (
            self.source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_options)
            .start()
        )
        return self.query


def materialized_view_job(
    spark: SparkSession,
    location: str,
    schema: str,
    transform: Callable[[DataFrame], DataFrame],
    target: StoredTable,
) -> StreamJob:
    """Build a job that materializes a row-wise ``transform`` of a Parquet folder into a table."""
    reader = spark.readStream.schema(schema).options(**WATCH_OPTIONS)
    view_df = transform(reader.parquet(paths.escape_glob(location)))
    target.create(view_df.schema, if_exists="keep")
    return StreamJob(
        "view", view_df, target, lambda batch_df, table: table.append(batch_df)
    )
