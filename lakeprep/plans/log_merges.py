"""Merge incremental log loads into the enriched events table.

Each job treats logs loaded before ``cutoff`` as existing data and the rest as the incremental batch.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from lakeprep.functions.expressions import all_of
from lakeprep.plans.enrichment import (
    ENRICHED_COLUMNS_SQL,
    ENRICHED_LOGS_SQL,
    ENRICHED_SCHEMA,
    ENRICHED_TABLE,
    ENRICHED_WITH_SOURCES_SQL,
    EVENT_KEY_COLUMNS,
    create_enriched_table,
    enrich,
    enriched_events,
    with_event_key,
)
from lakeprep.sources.datasets import read_dataset
from lakeprep.tables.merges import MergeReport, merge_insert, merge_update, upsert
from lakeprep.tables.stored import StoredTable
from lakeprep.tables.warehouse import Warehouse

CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)
BACKUP_TABLE = "enhanced.logs_enhanced_backup"
QUARANTINE_TABLE = "enhanced.logs_without_key"

# Placeholder that merge_update_logs writes over the IP address of matched events.
MATCH_MARKER = "Hey I updated matching rows!"

_LINEAGE_COLUMNS = ("load_ltz", "log_file_name", "log_file_row_id")


def insert_new_events(
    table: StoredTable, logs: DataFrame, ranges: DataFrame, **extra_columns: Column
) -> MergeReport:
    """Enrich events that are not yet in the table and insert them with ``extra_columns``."""

    def enrich_new_logs(new_logs: DataFrame) -> DataFrame:
        return enrich(new_logs, ranges).withColumns(extra_columns)

    return merge_insert(table, with_event_key(logs), EVENT_KEY_COLUMNS, enrich_new_logs)


def merge_insert_logs(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Merge all events into a table of those loaded before ``cutoff``; ``inserted`` flags new rows."""
    table = (warehouse or Warehouse.temporary(spark)).table(ENRICHED_TABLE)
    logs, ranges = (
        read_dataset(spark, data_dir, name) for name in ("game_logs", "ip_ranges")
    )
    initial_events = enrich(logs.filter(col("load_ltz") < cutoff), ranges)
    create_enriched_table(
        table, initial_events.withColumn("inserted", lit(False)), "inserted boolean"
    )
    insert_new_events(table, logs, ranges, inserted=lit(True))
    return table.read()


def merge_update_logs(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = CUTOFF,
    marker: str = MATCH_MARKER,
) -> DataFrame:
    """Back up the enriched table, then mask the IP of events that match the incremental batch.

    Returns the union of the backup and current tables, distinguished by ``table_version``.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    table = create_enriched_table(
        warehouse.table(ENRICHED_TABLE), enriched_events(spark, data_dir)
    )
    backup = table.copy_to(warehouse.table(BACKUP_TABLE), if_exists="replace")

    is_update = (col("load_ltz") >= cutoff) & col("ip_address").isNotNull()
    updates = with_event_key(
        read_dataset(spark, data_dir, "game_logs").filter(is_update)
    )
    merge_update(table, updates, EVENT_KEY_COLUMNS, {"ip_address": lit(marker)})

    backup_events = backup.read().select(lit("backup").alias("table_version"), "*")
    return backup_events.union(table.read().select(lit("current"), "*"))


def upsert_logs(
    warehouse: Warehouse, logs: DataFrame, ranges: DataFrame
) -> MergeReport:
    """Enrich and upsert a batch of logs, keeping one row per event.

    Deduplication keeps the most recently loaded record, with its narrowest matching IP range.
    Events with a null key column can never match in a merge, so they go to ``QUARANTINE_TABLE``.
    """
    has_key = all_of(col(name).isNotNull() for name in EVENT_KEY_COLUMNS)
    events = enrich(
        logs, ranges, keep=[*_LINEAGE_COLUMNS, "start_ip_int", "end_ip_int"]
    )
    dedup_order = [
        *map(desc, _LINEAGE_COLUMNS),
        col("end_ip_int") - col("start_ip_int"),
        *map(asc_nulls_last, ("gamer_ltz_name", "country", "region", "city")),
    ]
    table = create_enriched_table(warehouse.table(ENRICHED_TABLE))
    report = upsert(table, events.filter(has_key), EVENT_KEY_COLUMNS, dedup_order)

    schema = f"{ENRICHED_SCHEMA}, load_ltz timestamp, log_file_name string, log_file_row_id bigint"
    quarantine = warehouse.table(QUARANTINE_TABLE).create(schema, if_exists="keep")
    merge_insert(
        quarantine,
        events.filter(~has_key).drop("start_ip_int", "end_ip_int"),
        _LINEAGE_COLUMNS,
    )
    return report


def upsert_enriched_logs(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Upsert the logs loaded before ``cutoff``, then the rest, and return the resulting table."""
    warehouse = warehouse or Warehouse.temporary(spark)
    logs, ranges = (
        read_dataset(spark, data_dir, name) for name in ("game_logs", "ip_ranges")
    )
    is_before_cutoff = col("load_ltz") < cutoff
    for batch in (logs.filter(is_before_cutoff), logs.filter(~is_before_cutoff)):
        upsert_logs(warehouse, batch, ranges)
    return warehouse.table(ENRICHED_TABLE).read()


# Equivalent DuckDB queries, used to cross-check the results.

INSERT_MERGED_LOGS_SQL = f"""
    WITH source AS ({ENRICHED_WITH_SOURCES_SQL}),
         target AS (SELECT * FROM source WHERE load_ltz < TIMESTAMPTZ '2024-04-01 00:00:00+00')
    SELECT {ENRICHED_COLUMNS_SQL}, false AS inserted FROM target
    UNION ALL
    SELECT {ENRICHED_COLUMNS_SQL}, true
    FROM source ANTI JOIN target USING (gamer_name, game_event_utc, game_event_name)"""

UPDATE_MERGED_LOGS_SQL = f"""
    WITH target AS ({ENRICHED_LOGS_SQL})
    SELECT 'backup' AS table_version, * FROM target
    UNION ALL
    SELECT 'current', * REPLACE (CASE WHEN EXISTS (
        SELECT 1 FROM game_logs s
        WHERE s.ip_address IS NOT NULL AND load_ltz >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
          AND user_login = gamer_name AND datetime_iso8601 = game_event_utc
          AND user_event = game_event_name
        ) THEN '{MATCH_MARKER}' ELSE ip_address END AS ip_address)
    FROM target"""

UPSERTED_LOGS_SQL = f"""
    SELECT {ENRICHED_COLUMNS_SQL} FROM ({ENRICHED_WITH_SOURCES_SQL})
    WHERE gamer_name IS NOT NULL AND game_event_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY gamer_name, game_event_utc, game_event_name
        ORDER BY load_ltz DESC, log_file_name DESC, log_file_row_id DESC,
            end_ip_int - start_ip_int, gamer_ltz_name, country, region, city) = 1"""
