"""Enrich game events with location and local time based on their IP address."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dayname,
    greatest,
    least,
    shiftleft,
)

from lakeprep.functions.network import JOIN_KEY_BITS, ip_join_key, ip_to_int
from lakeprep.functions.temporal import get_iana_zones, to_local_time
from lakeprep.operators.frames import (
    literal_table,
    repartition_for_parallelism,
    with_non_null_column,
)
from lakeprep.operators.joins import range_join
from lakeprep.operators.skew import salted_join
from lakeprep.scratch import materialize
from lakeprep.sources.datasets import read_dataset, read_parquet
from lakeprep.tables.stored import StoredTable
from lakeprep.tables.warehouse import Warehouse

ENRICHED_TABLE = "enhanced.logs_enhanced"
ENRICHED_SCHEMA = """
    ip_address string, gamer_name string, game_event_name string, game_event_utc timestamp_ntz,
    city string, region string, country string, gamer_ltz_name string,
    game_event_ltz timestamp_ntz, dow_name string, tod_name string"""
LOCATION_COLUMNS = ("city", "region", "country", "timezone")

# Event key columns in the enriched and raw schemas. The timestamp is first as it sorts fastest.
EVENT_KEY_COLUMNS = ("game_event_utc", "gamer_name", "game_event_name")
_LOG_KEY_COLUMNS = ("datetime_iso8601", "user_login", "user_event")

# Maps each time-of-day label to the local hours it covers.
TIMES_OF_DAY = {
    "Late at night": (0, 1, 2),
    "Toward morning": (3, 4, 5),
    "Early morning": (6, 7, 8),
    "Mid-morning": (9, 10),
    "Late morning": (11, 12),
    "Early afternoon": (13, 14),
    "Mid-afternoon": (15, 16),
    "Late afternoon": (17, 18),
    "Early evening": (19, 20),
    "Late evening": (21, 22, 23),
}


def time_of_day_lookup(
    spark: SparkSession, labels: Mapping[str, Iterable[int]] = TIMES_OF_DAY
) -> DataFrame:
    """Build the 24-row ``(hour, tod_name)`` lookup table.

    Missing or duplicate hours are rejected, as they would drop or duplicate events in a join.
    """
    rows = sorted((hour, label) for label, hours in labels.items() for hour in hours)
    if [hour for hour, _ in rows] != list(range(24)):
        raise ValueError("every hour from 0 to 23 needs exactly one label")
    return literal_table(spark, rows, "hour int, tod_name string")


def with_event_key(logs: DataFrame) -> DataFrame:
    """Add ``EVENT_KEY_COLUMNS`` to raw logs so they can be matched before enrichment."""
    return logs.withColumns(dict(zip(EVENT_KEY_COLUMNS, map(col, _LOG_KEY_COLUMNS))))


def with_clock(ranges: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``clock``, the zone ID for ``to_local_time``, by joining on the exact IANA zone name."""
    spark = ranges.sparkSession
    zones = literal_table(
        spark, get_iana_zones(spark).items(), "timezone string, clock string"
    )
    return ranges.join(broadcast(zones), "timezone", how)


def join_ip_ranges(
    df: DataFrame, ranges: DataFrame, by_join_key: bool = True
) -> DataFrame:
    """Join each row to every IP range that contains its ``ip_address``.

    ``ranges`` has one row per range and address block (``join_key``) that the range overlaps.
    With ``by_join_key``, each row is clipped to its own block to avoid duplicate matches.
    """
    low = col("start_ip_int")
    high = col("end_ip_int")
    if by_join_key:
        ranges = ranges.filter(
            col("join_key").between(ip_join_key(low), ip_join_key(high))
        )
        block_start = shiftleft("join_key", JOIN_KEY_BITS)
        low = greatest(low, block_start)
        high = least(high, block_start + ((1 << JOIN_KEY_BITS) - 1))
    with_ip_int = with_non_null_column(df, "_number", ip_to_int("ip_address"))
    bounded_ranges = ranges.withColumns({"_low": low, "_high": high})
    joined = range_join(with_ip_int, "_number", bounded_ranges, "_low", "_high")
    return joined.drop("_number", "_low", "_high")


def enrich(
    logs: DataFrame,
    ranges: DataFrame,
    keep: Sequence[str] = (),
    times_of_day: Mapping[str, Iterable[int]] = TIMES_OF_DAY,
) -> DataFrame:
    """Return one ``ENRICHED_SCHEMA`` row per event and matching IP range, plus ``keep`` columns.

    Drops events with no timestamp or matching range, and ranges with an unknown time zone.
    """
    timestamped_logs = logs.filter(col("datetime_iso8601").isNotNull())
    locations = with_clock(
        ranges.select("start_ip_int", "end_ip_int", "join_key", *LOCATION_COLUMNS)
    )
    geolocated = join_ip_ranges(
        repartition_for_parallelism(timestamped_logs, "datetime_iso8601"), locations
    )
    geolocated = geolocated.withColumn(
        "game_event_ltz", to_local_time("datetime_iso8601", "clock")
    )
    # Every hour has a label, so a left join gives the same result as an inner join. An inner join
    # would add a null check, making Spark convert each timestamp twice.
    labels = broadcast(time_of_day_lookup(logs.sparkSession, times_of_day))
    labelled = geolocated.join(labels, F.hour("game_event_ltz") == col("hour"), "left")
    return with_event_key(labelled).select(
        "ip_address",
        "gamer_name",
        "game_event_name",
        "game_event_utc",
        "city",
        "region",
        "country",
        col("timezone").alias("gamer_ltz_name"),
        "game_event_ltz",
        dayname(col("game_event_ltz").cast("date")).alias("dow_name"),
        "tod_name",
        *keep,
    )


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and enrich the source logs without writing the result."""
    return enrich(
        *(read_dataset(spark, data_dir, name) for name in ("game_logs", "ip_ranges"))
    )


def create_enriched_table(
    table: StoredTable,
    df: DataFrame | None = None,
    extra: str = "",
    period: str = "week",
    if_exists: str = "keep",
) -> StoredTable:
    """Create the enriched table with any ``extra`` columns, partitioned by event time for merges."""
    schema = f"{ENRICHED_SCHEMA}, {extra}" if extra else ENRICHED_SCHEMA
    return table.create(
        schema, df, time_column="game_event_utc", period=period, if_exists=if_exists
    )


def write_enriched_logs(
    spark: SparkSession, logs_location: str, ranges_location: str, output_location: str
) -> StoredTable:
    """Enrich the input logs and create or replace the table at ``output_location``."""
    logs = read_parquet(spark, logs_location, "game_logs")
    enriched = enrich(logs, read_parquet(spark, ranges_location, "ip_ranges"))
    return create_enriched_table(
        StoredTable(spark, output_location), enriched, if_exists="replace"
    )


def enrich_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add location, local time, weekday and time of day to the log events, and write the result."""
    output_path = Warehouse.temporary(spark).table(ENRICHED_TABLE).location
    input_paths = f"{data_dir}/game_logs.parquet", f"{data_dir}/ip_ranges.parquet"
    return write_enriched_logs(spark, *input_paths, output_path).read()


def locate_logs_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events to IP ranges on the bounds alone, for range tables without a usable join key."""
    logs, ranges = (
        read_dataset(spark, data_dir, name) for name in ("game_logs", "ip_ranges")
    )
    geolocated = join_ip_ranges(
        logs,
        ranges.select("start_ip_int", "end_ip_int", *LOCATION_COLUMNS),
        by_join_key=False,
    )
    return geolocated.select(
        "ip_address", "user_event", "user_login", "datetime_iso8601", *LOCATION_COLUMNS
    )


def parse_log_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows per IP address and add its integer value and join key (null if malformed)."""
    logs = read_dataset(spark, data_dir, "game_logs").filter(
        col("ip_address").isNotNull()
    )
    return (
        logs.groupBy("ip_address")
        .agg(count("*").alias("log_rows"))
        .withColumn("ip_int", ip_to_int("ip_address"))
        .select(
            "ip_address", "ip_int", ip_join_key("ip_int").alias("join_key"), "log_rows"
        )
    )


def trace_gamer_addresses(
    spark: SparkSession, data_dir: str, search: str = "osk"
) -> DataFrame:
    """Return the IP addresses of logins containing ``search``, with any matching IP ranges."""
    matches_search = col("user_login").contains(search) & col("ip_address").isNotNull()
    logs = read_dataset(spark, data_dir, "game_logs").filter(matches_search)
    login_ips = materialize(logs.select("user_login", "ip_address").distinct())
    ranges = read_dataset(spark, data_dir, "ip_ranges").drop("join_key").distinct()
    geolocated = join_ip_ranges(
        login_ips.select("ip_address").distinct(), ranges, by_join_key=False
    )
    locations = geolocated.select(
        "ip_address", "start_ip", "end_ip", *LOCATION_COLUMNS
    ).distinct()
    login_locations = salted_join(login_ips, locations, ["ip_address"], "left")
    return login_locations.select("user_login", *locations.columns)


# Equivalent DuckDB queries, used to cross-check the results.

LOGS_WITH_IP_INT_SQL = r"""
    SELECT * EXCLUDE (o), CASE WHEN list_max(o) <= 255
        THEN o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] END AS ip_int
    FROM (SELECT *, CASE WHEN regexp_full_match(ip_address, '([0-9]{1,3}\.){3}[0-9]{1,3}')
              THEN try_cast(string_split(ip_address, '.') AS BIGINT[]) END AS o
          FROM game_logs)"""

ENRICHED_COLUMNS_SQL = """ip_address, gamer_name, game_event_name, game_event_utc, city, region,
    country, gamer_ltz_name, game_event_ltz, dow_name, tod_name"""

ENRICHED_WITH_SOURCES_SQL = f"""
    SELECT *, strftime(game_event_ltz, '%a') AS dow_name,
        CASE WHEN hour(game_event_ltz) <= 2 THEN 'Late at night'
             WHEN hour(game_event_ltz) <= 5 THEN 'Toward morning'
             WHEN hour(game_event_ltz) <= 8 THEN 'Early morning'
             WHEN hour(game_event_ltz) <= 10 THEN 'Mid-morning'
             WHEN hour(game_event_ltz) <= 12 THEN 'Late morning'
             WHEN hour(game_event_ltz) <= 14 THEN 'Early afternoon'
             WHEN hour(game_event_ltz) <= 16 THEN 'Mid-afternoon'
             WHEN hour(game_event_ltz) <= 18 THEN 'Late afternoon'
             WHEN hour(game_event_ltz) <= 20 THEN 'Early evening'
             ELSE 'Late evening' END AS tod_name
    FROM (SELECT l.*, r.*, user_login AS gamer_name, user_event AS game_event_name,
              datetime_iso8601 AS game_event_utc, r.timezone AS gamer_ltz_name,
              timezone(z.name, timezone('UTC', datetime_iso8601)) AS game_event_ltz
          FROM ({LOGS_WITH_IP_INT_SQL}) l
          JOIN ip_ranges r
            ON r.join_key = l.ip_int // 65536 AND l.ip_int BETWEEN start_ip_int AND end_ip_int
          JOIN (SELECT DISTINCT name FROM pg_timezone_names()) z ON z.name = r.timezone
          WHERE datetime_iso8601 IS NOT NULL)"""

ENRICHED_LOGS_SQL = f"SELECT {ENRICHED_COLUMNS_SQL} FROM ({ENRICHED_WITH_SOURCES_SQL})"

LOGS_BY_RANGE_SQL = f"""
    SELECT ip_address, user_event, user_login, datetime_iso8601, city, region, country, timezone
    FROM ({LOGS_WITH_IP_INT_SQL}) JOIN ip_ranges ON ip_int BETWEEN start_ip_int AND end_ip_int"""

LOG_ADDRESSES_SQL = f"""
    SELECT ip_address, ip_int, ip_int // 65536 AS join_key, count(*) AS log_rows
    FROM ({LOGS_WITH_IP_INT_SQL}) WHERE ip_address IS NOT NULL GROUP BY ALL"""

GAMER_ADDRESSES_SQL = f"""
    SELECT DISTINCT user_login, ip_address, start_ip, end_ip, city, region, country, timezone
    FROM ({LOGS_WITH_IP_INT_SQL}) LEFT JOIN ip_ranges ON ip_int BETWEEN start_ip_int AND end_ip_int
    WHERE contains(user_login, 'osk') AND ip_address IS NOT NULL"""
