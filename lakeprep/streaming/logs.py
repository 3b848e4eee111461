"""Streaming jobs that incrementally update enriched events, sessions and hourly counts from logs.

None of these jobs uses a watermark, since late events are always accepted. Their state lives in
their target tables, which are partitioned by day, so a batch only rewrites the affected partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    timestamp_add,
)

from lakeprep.functions.temporal import floor_to_hour, to_utc_ntz
from lakeprep.operators.frames import is_small
from lakeprep.plans.enrichment import (
    ENRICHED_TABLE,
    EVENT_KEY_COLUMNS,
    create_enriched_table,
    enrich,
)
from lakeprep.plans.log_files import TYPED_LOGS
from lakeprep.plans.sessions import SESSION_SCHEMA, sessions
from lakeprep.scratch import materialize
from lakeprep.sources.folders import Folder
from lakeprep.streaming.feeds import ChangeFeed
from lakeprep.streaming.ingest import FileIngest
from lakeprep.streaming.jobs import StreamJob
from lakeprep.tables.merges import MergeReport, merge_first_arrivals
from lakeprep.tables.stored import StoredTable
from lakeprep.tables.warehouse import Warehouse

LATE_AFTER_MINUTES = 10

# Spark does not push column pruning from a micro-batch into the streaming scan, so each job
# selects its columns explicitly.
_EVENT_COLUMNS = ("datetime_iso8601", "user_event", "user_login", "ip_address")

_HOURLY_SCHEMA = (
    "hour_utc timestamp_ntz, user_event string, events bigint, late_events bigint"
)


def merge_new_logs(
    logs: DataFrame, ranges: DataFrame, target: StoredTable, arrival: str = "load_ltz"
) -> MergeReport:
    """Enrich newly loaded logs and insert the first arrival of each event.

    The target also stores the ``arrival`` column, so the result is independent of batch boundaries.
    """
    return merge_first_arrivals(
        target, enrich(logs, ranges, keep=[arrival]), EVENT_KEY_COLUMNS, arrival
    )


def enrichment_job(
    logs: StoredTable, ranges: DataFrame, target: StoredTable, arrival: str = "load_ltz"
) -> StreamJob:
    """Build a streaming job that runs ``merge_new_logs`` on the rows appended to ``logs``."""
    create_enriched_table(target, extra=f"{arrival} timestamp", period="day")
    return StreamJob(
        "enrichment",
        logs.stream_added().select(*_EVENT_COLUMNS, arrival),
        target,
        lambda batch_df, table: merge_new_logs(batch_df, ranges, table, arrival),
    )


def merge_pending_logs(
    feed: ChangeFeed, ranges: DataFrame, target: StoredTable
) -> bool:
    """Run ``merge_new_logs`` on a feed's pending rows, for use in scheduled jobs.

    Returns False if no rows are pending.
    """
    create_enriched_table(target, extra="load_ltz timestamp", period="day")
    return feed.consume_into(
        target, lambda batch_df, table: merge_new_logs(batch_df, ranges, table)
    )


def extend_sessions(table: StoredTable, events_df: DataFrame) -> None:
    """Merge new events into a sessions table, splitting any session that they fall within.

    A session that ended before its gamer's earliest new event cannot change. The gamer's remaining
    sessions are recomputed together with the new events. If there are too many gamers to
    broadcast, the earliest new event across all gamers is used as a global cutoff. Only folders
    that contain a changed session are rewritten.
    """
    events_df = materialize(events_df.select("gamer_name", "game_event_ltz"))
    min_event_time = F.min("game_event_ltz").alias("earliest")
    cutoffs_df = materialize(
        events_df.groupBy(col("gamer_name").alias("gamer")).agg(min_event_time)
    )
    if not (start_date := cutoffs_df.agg(F.min("earliest").cast("date")).first()[0]):
        return
    candidates_df = table.read(table.folders_from(start_date))
    if is_small(cutoffs_df):
        logout = col("logout")
        join_condition = col("gamer_name").eqNullSafe(col("gamer")) & (
            logout.isNull() | (logout >= col("earliest"))
        )
        candidates_df = candidates_df.join(
            broadcast(cutoffs_df), join_condition, "left_semi"
        )
    recomputed_df = sessions(
        events_df.union(candidates_df.select("gamer_name", "login"))
    )

    session = struct(*candidates_df.columns).alias("session")
    deltas_df = recomputed_df.select(session, lit(1).alias("gain")).union(
        candidates_df.select(session, lit(-1))
    )
    changes_df = deltas_df.groupBy("session").agg(
        F.sum("gain").cast("int").alias("gain")
    )
    changes_df = materialize(changes_df.filter("gain != 0"))
    # Only zero-length sessions can have duplicates, and those are never split.
    removed_df = changes_df.filter("gain < 0").select("session")
    added_df = changes_df.select(inline(array_repeat("session", col("gain"))))

    def join_removed_sessions(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return df.select("*", session).join(removed_df, "session", how).drop("session")

    folders, _ = table.find(
        join_removed_sessions, table.folders_for(removed_df.select("session.logout"))
    )
    unchanged_df = join_removed_sessions(table.read(folders), "left_anti")
    table.rewrite(table.gathered(unchanged_df.union(added_df)), folders)


def session_job(logs: StoredTable, ranges: DataFrame, target: StoredTable) -> StreamJob:
    """Build a streaming job that incrementally sessionizes the enriched ``logs``.

    The target matches the result of a full recomputation.
    """
    target.create(SESSION_SCHEMA, time_column="logout", period="day", if_exists="keep")
    return StreamJob(
        "sessions",
        logs.stream_added().select(*_EVENT_COLUMNS),
        target,
        lambda batch_df, table: extend_sessions(table, enrich(batch_df, ranges)),
    )


def hourly_activity(logs: DataFrame) -> DataFrame:
    """Count total and late-arriving events per UTC hour and event name."""
    event_time = col("datetime_iso8601")
    late_cutoff = timestamp_add("MINUTE", lit(LATE_AFTER_MINUTES), event_time)
    is_late = to_utc_ntz("load_ltz") > late_cutoff
    return (
        logs.filter(event_time.isNotNull())
        .groupBy(floor_to_hour(event_time).alias("hour_utc"), "user_event")
        .agg(count("*").alias("events"), count_if(is_late).alias("late_events"))
    )


def hourly_activity_job(logs: StoredTable, target: StoredTable) -> StreamJob:
    """Build a streaming job that adds each batch's ``hourly_activity`` to the stored totals."""

    def add_counts(batch_df: DataFrame, table: StoredTable) -> None:
        counts_df = materialize(hourly_activity(batch_df))
        folders = table.folders_for(counts_df)
        grouped = table.read(folders).union(counts_df).groupBy("hour_utc", "user_event")
        table.rewrite(
            grouped.sum("events", "late_events").toDF(*counts_df.columns), folders
        )

    target.create(_HOURLY_SCHEMA, time_column="hour_utc", if_exists="keep")
    events_df = logs.stream_added().select("datetime_iso8601", "user_event", "load_ltz")
    return StreamJob("hourly_activity", events_df, target, add_counts)


class LogEnrichmentPipeline:
    """Streaming pipeline that ingests log files into the typed table and enriches its new rows.

    The stages share only the typed table, so each can be stopped and restarted independently.
    """

    def __init__(self, folder: Folder, ranges: DataFrame, warehouse: Warehouse):
        self.ingest = FileIngest(TYPED_LOGS, folder, warehouse)
        self.enrichment = enrichment_job(
            self.ingest.target,
            ranges,
            warehouse.table(ENRICHED_TABLE),
            arrival="arrived_at",
        )

    def start(self, interval: str = "5 minutes") -> None:
        self.ingest.start(interval)
        self.enrichment.start(interval)

    def run(self, interval: str = "5 minutes") -> None:
        """Run until either stage is stopped or fails, and then stop the other."""
        self.start(interval)
        try:
            queries = (self.ingest.query, self.enrichment.query)
            while not any(query.awaitTermination(1) for query in queries):
                continue
        finally:
            self.stop()

    def catch_up(self) -> None:
        """Process all available files through both stages."""
        self.ingest.catch_up()
        self.enrichment.catch_up()

    def stop(self) -> None:
        """Stop both stages and merge any loaded rows that are still pending."""
        self.ingest.stop()
        self.enrichment.stop()
        self.enrichment.catch_up()
