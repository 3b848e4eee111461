"""Concurrent gamer counts, computed with a sweep line over login and logout events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    extract,
    lit,
    max_by,
    minute,
    stack,
    struct,
    timestamp_add,
    when,
)

from lakeprep.functions.temporal import floor_to_hour, minutes_between
from lakeprep.operators.ordering import with_running_totals, with_next_event_time
from lakeprep.scratch import materialize
from lakeprep.sources.datasets import read_dataset


def build_play_sessions(logs: DataFrame) -> DataFrame:
    """Return ``user_login``, ``start`` and ``end`` for each login directly followed by a logout.

    Events are deduplicated, and a logout is ordered before a login with the same timestamp.
    """
    event_type = col("user_event")
    deduped_events = materialize(
        logs.filter(event_type.isin("login", "logout"))
        .groupBy("user_login", col("datetime_iso8601").alias("start"))
        .agg(
            bool_or(event_type == "login").alias("opens"),
            bool_or(event_type == "logout").alias("closes"),
        )
        .dropna()
    )
    logins = with_next_event_time(
        deduped_events, ["user_login"], "start", "end"
    ).filter("opens")
    logouts = deduped_events.filter("closes").select(
        "user_login", col("start").alias("end")
    )
    return logins.join(logouts, logouts.columns, "left_semi").select(
        "user_login", "start", "end"
    )


def _generate_hour_starts(deltas: DataFrame) -> DataFrame:
    """Generate the start timestamp of every hour in the ``time`` range of ``deltas``, inclusive."""
    first_hour = floor_to_hour(F.min("time"))
    span = minutes_between(first_hour, F.max("time"))
    start, minutes = deltas.agg(first_hour.cast("string"), span).first()
    hour_offsets = deltas.sparkSession.range(minutes // 60 + 1 if start else 0)
    return hour_offsets.select(
        timestamp_add("HOUR", "id", lit(start).cast("timestamp_ntz"))
    )


def hourly_concurrency(sessions: DataFrame) -> DataFrame:
    """Return peak concurrency, earliest peak time and total seconds played for each active hour.

    Each session emits +1 at ``start`` and -1 at ``end``, so its cost is independent of duration.
    """
    delta_cols = stack(lit(2), "start", lit(1), "end", lit(-1)).alias("time", "change")
    deltas = materialize(sessions.select(delta_cols))
    timeline = deltas.union(_generate_hour_starts(deltas).withColumn("change", lit(0)))
    timeline = timeline.groupBy("time").agg(F.sum("change").alias("change"))
    online_counts = with_running_totals(timeline, ["time"], {"online": col("change")})

    seconds_left = 3600 - 60 * minute("time") - extract(lit("SECOND"), "time")
    delta_with_carryover = when(seconds_left == 3600, col("online")).otherwise(
        col("change")
    )
    return (
        online_counts.groupBy(floor_to_hour("time").alias("hour_utc"))
        .agg(
            F.max("online").alias("peak_gamers"),
            max_by("time", struct("online", seconds_left)).alias("peak_utc"),
            F.sum(delta_with_carryover * seconds_left)
            .cast("double")
            .alias("played_seconds"),
        )
        .filter(col("peak_gamers") > 0)
    )


def concurrent_gamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent gamers and total play time per hour."""
    return hourly_concurrency(
        build_play_sessions(read_dataset(spark, data_dir, "game_logs"))
    )


# Equivalent DuckDB query, used to cross-check the result.

CONCURRENT_GAMERS_SQL = """
    WITH events AS (
        SELECT DISTINCT user_login, datetime_iso8601 AS moment, user_event FROM game_logs
        WHERE user_login IS NOT NULL AND moment IS NOT NULL AND user_event IN ('login', 'logout')),
    sessions AS (
        SELECT moment AS began, lead(moment) OVER in_order AS ended FROM events
        WINDOW in_order AS (PARTITION BY user_login ORDER BY moment, user_event DESC)
        QUALIFY user_event = 'login' AND lead(user_event) OVER in_order = 'logout'),
    pieces AS (
        SELECT hour_utc, greatest(began, hour_utc) AS since,
            least(ended, hour_utc + INTERVAL 1 HOUR) AS until
        FROM (SELECT *, unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) AS hour_utc
              FROM sessions)),
    levels AS (
        SELECT hour_utc, moment, count(*) AS online
        FROM (SELECT DISTINCT hour_utc, since AS moment FROM pieces) JOIN pieces USING (hour_utc)
        WHERE since <= moment AND moment < until GROUP BY ALL)
    SELECT hour_utc, max(online) AS peak_gamers,
        first(moment ORDER BY online DESC, moment) AS peak_utc,
        any_value(micros) / 1e6 AS played_seconds
    FROM levels JOIN (
        SELECT hour_utc, sum(epoch_us(until) - epoch_us(since)) AS micros FROM pieces GROUP BY ALL
    ) USING (hour_utc)
    GROUP BY hour_utc"""
