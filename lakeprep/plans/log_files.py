"""Load JSON log files from the landing area into raw, typed and enriched tables.

The feed has two schema versions: the original has ``agent``, the current one ``ip_address``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode_outer,
    get,
    lit,
    split,
    struct,
)

from lakeprep.functions.documents import (
    json_type,
    extract_object,
    scalar_text_at,
    string_at,
)
from lakeprep.functions.temporal import parse_iso_timestamp
from lakeprep.operators.frames import register_view, with_computed_column
from lakeprep.plans.enrichment import ENRICHED_TABLE, create_enriched_table
from lakeprep.plans.log_merges import insert_new_events
from lakeprep.plans.log_quality import RECORDS_PER_FILE
from lakeprep.sources.datasets import SCHEMAS
from lakeprep.sources.folders import Folder, exclude_failed_files
from lakeprep.sources.formats import JsonArray
from lakeprep.sources.loads import Load, document_load, read_load_history
from lakeprep.tables.merges import MergeReport
from lakeprep.tables.stored import StoredTable
from lakeprep.tables.warehouse import Warehouse

FEED_PREFIX = "logs/feed/"
TYPED_SCHEMA = f"{SCHEMAS['game_logs']}, arrived_at timestamp"


def _extract_log_fields(json_column: str) -> dict[str, Column]:
    string_fields = ("agent", "ip_address", "user_event", "user_login")
    return {
        **{key: scalar_text_at(json_column, f"$.{key}") for key in string_fields},
        "datetime_iso8601": parse_iso_timestamp(
            string_at(json_column, "$.datetime_iso8601")
        ),
    }


def _to_typed_logs(records: DataFrame) -> DataFrame:
    lineage = {
        "log_file_name": col("relative_path"),
        "log_file_row_id": col("record_number"),
        "load_ltz": col("loaded_at"),
        "arrived_at": col("last_modified"),
    }
    return records.withColumns({**lineage, **_extract_log_fields("value")})


RAW_LOGS = document_load("raw.all_logs", "logs/", "raw_log")
RAW_FEED = document_load("raw.feed_logs", FEED_PREFIX, "raw_log")
ARCHIVED_LOGS = document_load(
    "raw.archived_logs", "archive/", "raw_log", JsonArray(gzip=True)
)
TYPED_LOGS = Load(
    "raw.typed_logs", TYPED_SCHEMA, FEED_PREFIX, JsonArray(), _to_typed_logs
)


def parse_logs(raw_table: StoredTable) -> DataFrame:
    """Parse raw logs of either feed version into typed columns. Missing keys become null."""
    fields = struct(
        *(value.alias(name) for name, value in _extract_log_fields("raw_log").items())
    )
    return with_computed_column(raw_table.read(), "fields", fields).select(
        col("relative_path").alias("log_file_name"),
        col("record_number").alias("log_file_row_id"),
        "fields.*",
        col("fields.ip_address").isNotNull().alias("has_address"),
        "raw_log",
    )


def load_log_feeds(folder: Folder, warehouse: Warehouse) -> DataFrame:
    """Load both feed versions into one table and register rows with an IP as the ``logs`` view."""
    parsed = parse_logs(RAW_LOGS.run(folder, warehouse).table)
    register_view(parsed.filter("has_address").drop("agent", "has_address"), "logs")
    return parsed.drop("raw_log")


def summarize_files(raw_table: StoredTable) -> DataFrame:
    """Return the document count and event time range of each file in a raw table's load history."""
    file_stats = (
        raw_table.read()
        .withColumn("time", _extract_log_fields("raw_log")["datetime_iso8601"])
        .groupBy("relative_path")
        .agg(
            count("*").alias("documents"),
            F.min("time").alias("first_event"),
            F.max("time").alias("last_event"),
        )
    )
    history = read_load_history(raw_table).select(
        "relative_path", "status", "reason", "load_run"
    )
    return history.join(file_stats, "relative_path", "left").fillna({"documents": 0})


def count_rows_and_files(typed_table: StoredTable) -> DataFrame:
    """Count the current rows and distinct source files in a typed log table."""
    file_count = count_distinct("log_file_name")
    return typed_table.read().agg(
        count("*").alias("table_rows"), file_count.alias("table_files")
    )


def load_and_merge(
    folder: Folder, ranges: DataFrame, warehouse: Warehouse
) -> MergeReport:
    """Load new feed files, then merge the whole raw table into the enriched one.

    Intended to run on a schedule. If a run fails between the two steps, the next run catches up.
    ``merge_run`` is the number of the run that inserted the event, counting only completed runs.
    """
    raw_table = RAW_FEED.run(folder, warehouse).table
    target = create_enriched_table(
        warehouse.table(ENRICHED_TABLE), extra="merge_run int"
    )
    run_number = target.state().properties.get("merge_run", 0) + 1
    marked_target = target.marked({"merge_run": run_number})
    return insert_new_events(
        marked_target, parse_logs(raw_table), ranges, merge_run=lit(run_number)
    )


def reconcile_counts(folder: Folder, warehouse: Warehouse) -> DataFrame:
    """Return the count ``n`` at each ``step`` of ``load_and_merge`` to locate dropped records."""
    files = folder.files(FEED_PREFIX)
    raw_table = warehouse.table(RAW_FEED.table_name)
    row_count = count("*")
    step_counts = {
        "files": files.agg(row_count),
        "expected": files.agg(row_count * RECORDS_PER_FILE),
        "raw": raw_table.read().agg(row_count),
        "parsed": raw_table.read().agg(
            count(scalar_text_at("raw_log", "$.ip_address"))
        ),
        "enriched": warehouse.table(ENRICHED_TABLE).read().agg(row_count),
    }
    labelled_counts = (
        df.select(lit(step), "*").toDF("step", "n") for step, df in step_counts.items()
    )
    return reduce(DataFrame.union, labelled_counts)


def profile_schema_drift(folder: Folder) -> DataFrame:
    """Count documents and files by feed, top-level key and JSON type."""
    fields = folder.records(RAW_LOGS.file_format, RAW_LOGS.path).select(
        "relative_path",
        "error",
        explode_outer(extract_object("value")).alias("key_name", "member"),
    )
    value_type = json_type("member").alias("value_type")
    return (
        exclude_failed_files(
            fields.groupBy("relative_path", "error", "key_name", value_type).count()
        )
        .filter(col("key_name").isNotNull())
        .groupBy(
            get(split("relative_path", "/"), 1).alias("feed"), "key_name", "value_type"
        )
        .agg(F.sum("count").alias("documents"), count("*").alias("files"))
    )
