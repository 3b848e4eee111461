"""Continuous ingestion of files as they arrive in a folder."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, struct, when

from lakeprep.functions.temporal import now
from lakeprep.sources.folders import Folder
from lakeprep.sources.loads import Load, read_load_history
from lakeprep.streaming.jobs import StreamJob
from lakeprep.tables.stored import StoredTable
from lakeprep.tables.warehouse import Warehouse

FILE_WAIT_TIMEOUT = timedelta(minutes=10)

_STATUSES = ("loaded", "rejected", "waiting")


class FileIngest(StreamJob):
    """Loads files as they arrive. Batch runs share the same load history, so the two can be mixed.

    The stream acts only as a timer. In each micro-batch, tasks list the whole folder and compare
    it with the load history. Spark's file stream source would skip empty and hidden files, causing
    them to be processed out of order, and would keep every file name it has seen in memory.
    """

    def __init__(self, load: Load, folder: Folder, warehouse: Warehouse):
        self.load = load
        self.folder = folder
        self.warehouse = warehouse
        self._is_stopping = False
        rate_reader = folder.spark.readStream.format("rate-micro-batch")
        trigger_df = rate_reader.load(rowsPerBatch=1, numPartitions=1)
        super().__init__(
            "ingestion", trigger_df, load.table(warehouse), self._load_arrivals
        )

    def _load_arrivals(self, _trigger_df: DataFrame, _table: StoredTable) -> None:
        # The load history already makes batch replays idempotent.
        if not self._is_stopping:
            self.load.run(self.folder, self.warehouse)

    def catch_up(self) -> None:
        if not self.is_running:
            return super().catch_up()
        with self._writing:
            self.load.run(self.folder, self.warehouse)

    def stop(self) -> None:
        """Stop gracefully: wait for any in-progress load to finish without starting another."""
        self._is_stopping = True
        try:
            self._writing.acquire()
            self._writing.release()
            super().stop()
        finally:
            self._is_stopping = False

    def backlog(self) -> DataFrame:
        """List each file as ``loaded``, ``rejected`` or ``waiting``, without loading anything."""
        history_df = read_load_history(self.target).drop("size_bytes", "last_modified")
        files_df = self.folder.files_at(self.load.path).join(
            history_df, "relative_path", "left"
        )
        return files_df.fillna({"status": "waiting", "rows_loaded": 0})

    def health(
        self, clock: datetime | None = None, timeout: timedelta = FILE_WAIT_TIMEOUT
    ) -> DataFrame:
        """Return a single-row summary of ingestion health.

        ``state`` is ``failed`` if the stream ended with an error, ``paused`` if it is not running,
        ``stalled`` if files have waited longer than ``timeout`` with no load, otherwise ``alive``.
        """
        status = col("status")
        last_load = F.max(
            when(status == "loaded", struct("loaded_at", "relative_path"))
        )
        oldest_waiting = F.min(when(status == "waiting", col("last_modified")))
        if self.is_running:
            idle_since = greatest(
                oldest_waiting, F.max("loaded_at"), lit(self.started_at)
            )
            is_stalled = oldest_waiting.isNotNull() & (
                idle_since + lit(timeout) < now(clock)
            )
            state = when(is_stalled, "stalled").otherwise("alive")
        else:
            state = lit("failed" if self.query and self.query.exception() else "paused")
        return self.backlog().agg(
            state.alias("state"),
            *(count_if(status == name).alias(f"files_{name}") for name in _STATUSES),
            oldest_waiting.alias("oldest_waiting_since"),
            last_load["loaded_at"].alias("last_loaded_at"),
            last_load["relative_path"].alias("last_loaded_file"),
        )
