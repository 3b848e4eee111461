"""Gamer activity metrics and audience segmentation by time of day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_distinct,
    count_if,
    date_add,
    explode,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    when,
    xxhash64,
)

from lakeprep.operators.clustering import k_means, nearest_centroid
from lakeprep.operators.frames import literal_table
from lakeprep.plans.enrichment import ENRICHED_LOGS_SQL, enriched_events
from lakeprep.scratch import materialize
from lakeprep.sources.datasets import read_dataset
from lakeprep.tables.stored import StoredTable
from lakeprep.tables.warehouse import Warehouse

SEGMENTS_TABLE = "curated.time_segments"

_SEGMENTS = 4
_SEGMENT_SCHEMA = "segment int, profile array<double>"

# A sketch of the 2**14 smallest hashes has a standard error of 0.8%.
_SKETCH_BITS = 14
_MERGE_BUCKETS = 256


def audience_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct gamers by country, local weekday and time of day."""
    return (
        enriched_events(spark, data_dir)
        .groupBy("country", "dow_name", "tod_name")
        .agg(F.count("*").alias("events"), count_distinct("gamer_name").alias("gamers"))
    )


def approx_active_gamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct gamers for each day and its trailing seven-day window.

    The logs are scanned once to build daily sketches, which are merged for the weekly counts.
    Theta sketches are used, so estimates are unaffected by row order or duplicates.
    """
    logs = read_dataset(spark, data_dir, "game_logs").select(
        "datetime_iso8601", "user_login"
    )
    day = col("datetime_iso8601").cast("date").alias("day")
    # Hash the logins first, because sketches ignore the empty string, which is a valid login.
    sketch = theta_sketch_agg(xxhash64("user_login"), _SKETCH_BITS)
    merged_sketch = theta_union_agg("gamers", _SKETCH_BITS)
    daily_sketches = (
        logs.dropna()
        # Aggregate in two stages: one sketch per task per day is too many for one task to merge.
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(day, "lane")
        .agg(F.count("*").alias("events"), sketch.alias("gamers"))
        .groupBy("day")
        .agg(F.sum("events").alias("events"), merged_sketch.alias("gamers"))
    )
    is_same_day = col("day") == col("event_date")
    return (
        daily_sketches.withColumn(
            "event_date", explode(array([date_add("day", n) for n in range(7)]))
        )
        .groupBy("event_date")
        .agg(
            F.max(when(is_same_day, col("events"))).alias("events"),
            F.max(when(is_same_day, theta_sketch_estimate("gamers"))).alias(
                "daily_gamers"
            ),
            theta_sketch_estimate(merged_sketch).alias("weekly_gamers"),
        )
        .filter(col("events").isNotNull())
    )


def build_hourly_profiles(events: DataFrame) -> DataFrame:
    """Return each non-null gamer's event count, local-hour distribution and peak 6-hour block."""
    gamer_events = events.filter(col("gamer_name").isNotNull())
    event_hours = gamer_events.select(
        "gamer_name", F.hour("game_event_ltz").alias("hour")
    )
    hourly_counts = array([count_if(col("hour") == hour) for hour in range(24)])
    gamer_stats = event_hours.groupBy("gamer_name").agg(
        F.count("*").alias("events"), hourly_counts.alias("counts")
    )
    counts = col("counts")
    block_counts = array(
        [sum(counts[start + n] for n in range(6)) for start in range(0, 24, 6)]
    )
    return gamer_stats.select(
        "gamer_name",
        "events",
        transform(counts, lambda count: count / col("events")).alias("profile"),
        (array_position(block_counts, array_max(block_counts)) - 1)
        .cast("int")
        .alias("busiest_block"),
    )


def train_segment_model(events: DataFrame, model_table: StoredTable) -> DataFrame:
    """Cluster gamers by hourly activity with k-means and save the centroids to ``model_table``."""
    profiles = materialize(build_hourly_profiles(events))
    clustered, centroids = k_means(
        profiles, "profile", _SEGMENTS, start=col("busiest_block")
    )
    centroids_df = literal_table(
        events.sparkSession, centroids.items(), _SEGMENT_SCHEMA
    )
    model_table.create(_SEGMENT_SCHEMA, centroids_df, if_exists="replace")
    segment = col("cluster").alias("segment")
    return clustered.select("gamer_name", "events", segment, "squared_distance")


def score_gamers(events: DataFrame, model_table: StoredTable) -> DataFrame:
    """Assign each gamer in ``events`` to the segment with the nearest saved centroid."""
    nearest = nearest_centroid("profile", dict(model_table.read().collect()))
    scored = build_hourly_profiles(events).withColumn("nearest", nearest)
    segment = col("nearest.cluster").alias("segment")
    return scored.select("gamer_name", "events", segment, "nearest.squared_distance")


def gamer_time_segments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign each gamer to one of four segments, with the squared distance to its centroid."""
    model_table = (warehouse or Warehouse.temporary(spark)).table(SEGMENTS_TABLE)
    return train_segment_model(enriched_events(spark, data_dir), model_table)


# Equivalent DuckDB query, used to cross-check the result.

AUDIENCE_BY_TIME_OF_DAY_SQL = f"""
    SELECT country, dow_name, tod_name, count(*) AS events, count(DISTINCT gamer_name) AS gamers
    FROM ({ENRICHED_LOGS_SQL}) GROUP BY ALL"""
