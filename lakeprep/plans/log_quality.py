"""Data quality checks for the loaded logs and the IP range table used to enrich them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from lakeprep.functions.network import ip_join_key, ip_to_int
from lakeprep.functions.temporal import minutes_between, to_local_time, to_utc_ntz
from lakeprep.operators.ordering import with_running_totals
from lakeprep.plans.enrichment import LOGS_WITH_IP_INT_SQL, join_ip_ranges, with_clock
from lakeprep.scratch import materialize
from lakeprep.sources.datasets import read_dataset

RECORDS_PER_FILE = 10

# Default time zones for reporting load times.
REPORT_ZONES = ("UTC", "Africa/Nairobi", "Pacific/Funafuti", "Asia/Shanghai")


def rows_per_log_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct records and loads per file to find incomplete files and duplicate loads."""
    has_expected_counts = (col("loaded_rows") == RECORDS_PER_FILE) & (
        col("records") == RECORDS_PER_FILE
    )
    return (
        read_dataset(spark, data_dir, "game_logs")
        .groupBy("log_file_name")
        .agg(
            count("*").alias("loaded_rows"),
            count_distinct("log_file_row_id").alias("records"),
            count_distinct("load_ltz").alias("loads"),
        )
        .withColumn("as_expected", has_expected_counts)
    )


def load_times_in_zones(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = REPORT_ZONES
) -> DataFrame:
    """Convert each distinct load timestamp to local time in each of the given time zones."""
    load_times = (
        read_dataset(spark, data_dir, "game_logs").select("load_ltz").distinct()
    )
    return (
        load_times.select(to_utc_ntz("load_ltz").alias("load_utc"))
        .withColumn("zone_name", explode(lit(list(zones))))
        .withColumn("local_time", to_local_time("load_utc", "zone_name"))
        .withColumn(
            "offset_minutes", minutes_between("load_utc", "local_time").cast("int")
        )
    )


def enrichment_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows by load date and outcome: enriched, or the reason they were dropped."""
    logs, ranges = (
        read_dataset(spark, data_dir, name) for name in ("game_logs", "ip_ranges")
    )
    # Pre-aggregate to avoid join skew: even the hottest IP address has at most two rows per day.
    daily_counts = materialize(
        logs.groupBy(
            to_utc_ntz("load_ltz").cast("date").alias("load_date"),
            "ip_address",
            col("datetime_iso8601").isNotNull().alias("has_time"),
        ).count()
    )
    range_zones = ranges.select(
        "start_ip_int", "end_ip_int", "join_key", "timezone"
    ).distinct()
    matched_ips = (
        join_ip_ranges(
            daily_counts.select("ip_address").distinct(),
            with_clock(range_zones, "left"),
        )
        .groupBy("ip_address")
        .agg(bool_or(col("clock").isNotNull()).alias("has_zone"))
    )
    outcome = (
        when(col("ip_address").isNull(), "no_address")
        .when(ip_to_int("ip_address").isNull(), "bad_address")
        .when(col("has_zone").isNull(), "no_range")
        .when(~col("has_zone"), "bad_zone")
        .when(~col("has_time"), "no_time")
        .otherwise("enriched")
    )
    return (
        daily_counts.join(matched_ips, "ip_address", "left")
        .groupBy("load_date", outcome.alias("outcome"))
        .agg(F.sum("count").alias("log_rows"))
    )


def audit_ranges(ranges: DataFrame) -> DataFrame:
    """Count the rows, missing join keys and overlapping ranges for each distinct IP range.

    Overlaps are counted with a sweep line to avoid a self-join. A range overlaps every other range
    that starts at or before its end, except those that end before its start. Both counts are
    running totals over the sorted endpoints.
    """
    start = col("start_ip_int")
    end = col("end_ip_int")
    first_key = ip_join_key(start)
    last_key = ip_join_key(end)
    valid_key = when(col("join_key").between(first_key, last_key), col("join_key"))
    distinct_ranges = (
        ranges.filter(start <= end)
        .groupBy(start, end)
        .agg(
            count("*").alias("listed_rows"),
            (last_key - first_key + 1 - count_distinct(valid_key)).alias(
                "missing_keys"
            ),
        )
    )
    is_end = col("is_end")
    endpoints = distinct_ranges.withColumn("is_end", explode(lit([False, True])))
    running_totals = with_running_totals(
        endpoints.withColumn("address", when(is_end, end).otherwise(start)),
        order=["address", "is_end"],
        amounts={"started": (~is_end).cast("int"), "ended": is_end.cast("int")},
    )
    overlap_contribution = when(is_end, col("started") - 1).otherwise(-col("ended"))
    return running_totals.groupBy(*distinct_ranges.columns).agg(
        F.sum(overlap_contribution).alias("overlapping_ranges")
    )


def ip_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the overlaps and missing join keys that would duplicate or drop enriched events."""
    return audit_ranges(read_dataset(spark, data_dir, "ip_ranges"))


# Equivalent DuckDB queries, used to cross-check the results.

ROWS_PER_LOG_FILE_SQL = """
    SELECT log_file_name, count(*) AS loaded_rows, count(DISTINCT log_file_row_id) AS records,
        count(DISTINCT load_ltz) AS loads, loaded_rows = 10 AND records = 10 AS as_expected
    FROM game_logs GROUP BY log_file_name"""

LOAD_TIMES_IN_ZONES_SQL = """
    SELECT timezone('UTC', load_ltz) AS load_utc, zone_name,
        timezone(zone_name, load_ltz) AS local_time,
        date_diff('minute', load_utc, local_time)::INT AS offset_minutes
    FROM (SELECT DISTINCT load_ltz,
              unnest(['UTC', 'Africa/Nairobi', 'Pacific/Funafuti', 'Asia/Shanghai']) AS zone_name
          FROM game_logs)"""

ENRICHMENT_LOSSES_SQL = f"""
    WITH logs AS ({LOGS_WITH_IP_INT_SQL}),
    matches AS (
        SELECT ip_int, count(*) FILTER (timezone IN (SELECT name FROM pg_timezone_names())) AS zones
        FROM (SELECT DISTINCT ip_int FROM logs)
        JOIN ip_ranges ON join_key = ip_int // 65536 AND ip_int BETWEEN start_ip_int AND end_ip_int
        GROUP BY ip_int)
    SELECT timezone('UTC', load_ltz)::DATE AS load_date,
        CASE WHEN ip_address IS NULL THEN 'no_address' WHEN ip_int IS NULL THEN 'bad_address'
             WHEN zones IS NULL THEN 'no_range' WHEN zones = 0 THEN 'bad_zone'
             WHEN datetime_iso8601 IS NULL THEN 'no_time' ELSE 'enriched' END AS outcome,
        count(*) AS log_rows
    FROM logs LEFT JOIN matches USING (ip_int) GROUP BY ALL"""

IP_RANGE_AUDIT_SQL = """
    WITH ranges AS (
        SELECT start_ip_int, end_ip_int, count(*) AS listed_rows, list(join_key) AS listed
        FROM ip_ranges WHERE start_ip_int <= end_ip_int GROUP BY ALL)
    SELECT start_ip_int, end_ip_int, listed_rows,
        len([k FOR k IN generate_series(start_ip_int >> 16, end_ip_int >> 16)
             IF NOT list_contains(listed, k)]) AS missing_keys,
        (SELECT count(*) - 1 FROM ranges o
         WHERE o.start_ip_int <= r.end_ip_int AND o.end_ip_int >= r.start_ip_int
        ) AS overlapping_ranges
    FROM ranges r"""
