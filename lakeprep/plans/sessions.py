"""Game session durations, measured from each event to the same gamer's next event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    hour,
    lit,
    percentile_approx,
    struct,
)

from lakeprep.functions.temporal import format_millis, minutes_between
from lakeprep.operators.ordering import (
    with_row_numbers,
    concat_ordered_by_key,
    sort_with_ties,
    with_next_event_time,
)
from lakeprep.operators.skew import HotKeys, find_hot_keys, salted_join
from lakeprep.plans.enrichment import ENRICHED_LOGS_SQL, enriched_events
from lakeprep.scratch import materialize
from lakeprep.sources.datasets import read_dataset

SESSION_SCHEMA = """
    gamer_name string, login timestamp_ntz, logout timestamp_ntz, game_session_length bigint"""

EVENTS_PER_PART = 1_000


def sessions(events_df: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Pair each event, regardless of type, with the gamer's next event by local time.

    Session length is the number of minute boundaries crossed in local time, or 0 for a gamer's
    last event.
    """
    logins_df = events_df.select("gamer_name", col("game_event_ltz").alias("login"))
    sessions_df = with_next_event_time(
        logins_df, ["gamer_name"], "login", "logout", hot_keys
    )
    duration_minutes = coalesce(minutes_between("login", "logout"), lit(0))
    return sessions_df.withColumn("game_session_length", duration_minutes)


def _build_source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    # Detect hot keys from a single column of the raw logs to avoid enriching them twice.
    hot_keys = find_hot_keys(read_dataset(spark, data_dir, "game_logs"), ["user_login"])
    return sessions(enriched_events(spark, data_dir), hot_keys)


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions, longest first."""
    return sort_with_ties(
        _build_source_sessions(spark, data_dir), desc("game_session_length")
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 completed session length by login hour, within 0.1% rank error."""
    quantiles = percentile_approx("game_session_length", [0.5, 0.9, 0.99], 1_000)
    return (
        _build_source_sessions(spark, data_dir)
        .filter(col("logout").isNotNull())
        .groupBy(hour("login").alias("login_hour"))
        .agg(count("*").alias("sessions"), quantiles.alias("minutes"))
        .withColumns(
            {f"p{p}_minutes": col("minutes")[i] for i, p in enumerate((50, 90, 99))}
        )
        .drop("minutes")
    )


def _collect_event_times(
    events_df: DataFrame, key_cols: Sequence[str], section: Column
) -> DataFrame:
    formatted_time = format_millis("game_event_ltz")
    event_times_df = concat_ordered_by_key(
        events_df, key_cols, formatted_time, ["game_event_ltz"], " / ", section
    )
    return event_times_df.toDF(*key_cols, "events", "login_and_logout")


def login_logout_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each gamer's local event times into one string, in chronological order."""
    local_date = col("game_event_ltz").cast("date")
    return _collect_event_times(
        enriched_events(spark, data_dir), ["gamer_name"], section=local_date
    )


def daily_login_logout_lists(
    spark: SparkSession, data_dir: str, events_per_part: int = EVENTS_PER_PART
) -> DataFrame:
    """Return ``login_logout_lists`` per local date, split into size-limited parts numbered from 1."""
    key_cols = ["gamer_name", "local_date"]
    order_cols = ["gamer_name", "game_event_ltz"]
    events_df = materialize(enriched_events(spark, data_dir).select(*order_cols))
    events_df = with_row_numbers(events_df, "rank", order_cols)
    events_df = events_df.withColumn("local_date", col("game_event_ltz").cast("date"))
    events_df = events_df.withColumn("day", struct(*key_cols))
    min_ranks_df = events_df.groupBy("day").agg(F.min("rank").alias("first"))
    part_number = floor((col("rank") - col("first")) / events_per_part) + 1
    parts_df = salted_join(events_df, min_ranks_df, ["day"]).withColumn(
        "part", part_number
    )
    return _collect_event_times(parts_df, [*key_cols, "part"], section=col("part"))


# Equivalent DuckDB queries, used to cross-check the results.

SESSION_LENGTHS_SQL = f"""
    SELECT *, coalesce(date_diff('minute', login, logout), 0) AS game_session_length
    FROM (SELECT gamer_name, game_event_ltz AS login,
              lead(game_event_ltz) OVER (PARTITION BY gamer_name ORDER BY game_event_ltz) AS logout
          FROM ({ENRICHED_LOGS_SQL}))
    ORDER BY game_session_length DESC"""

LOGIN_LOGOUT_LISTS_SQL = f"""
    SELECT gamer_name, count(*) AS events,
        string_agg(strftime(game_event_ltz, '%Y-%m-%d %H:%M:%S.%g'), ' / ' ORDER BY game_event_ltz)
            AS login_and_logout
    FROM ({ENRICHED_LOGS_SQL}) GROUP BY gamer_name"""

DAILY_LOGIN_LOGOUT_LISTS_SQL = f"""
    SELECT gamer_name, game_event_ltz::DATE AS local_date, part, count(*) AS events,
        string_agg(strftime(game_event_ltz, '%Y-%m-%d %H:%M:%S.%g'), ' / ' ORDER BY game_event_ltz)
            AS login_and_logout
    FROM (SELECT *, 1 + (row_number() OVER (PARTITION BY gamer_name, game_event_ltz::DATE
              ORDER BY game_event_ltz) - 1) // {EVENTS_PER_PART} AS part
          FROM ({ENRICHED_LOGS_SQL}))
    GROUP BY ALL"""
