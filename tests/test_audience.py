import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from lakeprep.plans import audience, enrichment, sessions
from tests.helpers import at, create_df, to_tuples, read_source_rows

EVENTS_SCHEMA = "gamer_name string, game_event_ltz timestamp_ntz"


def test_approx_active_gamers_are_close_to_exact_counts(spark, data_dir):
    logins_by_day = defaultdict(list)
    for row in read_source_rows(data_dir, "game_logs"):
        if row["datetime_iso8601"] and row["user_login"] is not None:
            logins_by_day[row["datetime_iso8601"].date()].append(row["user_login"])

    actual = to_tuples(audience.approx_active_gamers(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(logins_by_day)
    for day, event_count, daily_active, weekly_active in actual:
        weekly_gamers = {
            name
            for n in range(7)
            for name in logins_by_day.get(day - timedelta(days=n), ())
        }
        assert event_count == len(logins_by_day[day])
        assert daily_active == pytest.approx(len(set(logins_by_day[day])), rel=0.02)
        assert weekly_active == pytest.approx(len(weekly_gamers), rel=0.02)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates_and_order(
    spark, tmp_path
):
    event_time = expr("timestampadd(DAY, id % 2, TIMESTAMP_NTZ '2024-03-01 00:00:00')")
    logs_df = spark.range(200_000).select(event_time, col("id").cast("string"))
    logs_df = logs_df.toDF("datetime_iso8601", "user_login")
    estimates = []
    for name, df in (
        ("once", logs_df.coalesce(1)),
        ("twice", logs_df.union(logs_df).repartition(5)),
    ):
        df.write.parquet(str(tmp_path / name / "game_logs.parquet"))
        result_df = audience.approx_active_gamers(spark, str(tmp_path / name)).orderBy(
            "event_date"
        )
        estimates.append([count for row in to_tuples(result_df) for count in row[2:]])
    assert estimates[0] == estimates[1]
    assert estimates[0] == pytest.approx([100_000, 100_000, 100_000, 200_000], rel=0.03)


def test_session_quantile_rank_error_is_within_one_percent(spark, data_dir, duck):
    lengths_by_hour = defaultdict(list)
    for _, login, logout, minutes in to_tuples(duck(sessions.SESSION_LENGTHS_SQL)):
        if logout:
            lengths_by_hour[login.hour].append(minutes)

    actual = to_tuples(sessions.approx_session_quantiles(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(lengths_by_hour)
    for hour, count, *estimates in actual:
        assert count == len(lengths_by_hour[hour]) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert (
                estimate
                in sorted(lengths_by_hour[hour])[max(min_rank, 1) - 1 : max_rank]
            )


def compute_inertia(profiles, labels):
    clusters = [profiles[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_segments_converge_and_are_no_worse_than_peak_hours_baseline(
    spark, data_dir, duck, warehouse
):
    counts_by_gamer = defaultdict(lambda: np.zeros(24))
    sql = (
        f"SELECT gamer_name, hour(game_event_ltz) FROM ({enrichment.ENRICHED_LOGS_SQL})"
    )
    for name, hour in to_tuples(duck(f"{sql} WHERE gamer_name IS NOT NULL")):
        counts_by_gamer[name][hour] += 1

    actual = to_tuples(audience.gamer_time_segments(spark, data_dir, warehouse))
    names, event_counts, segments, distances = zip(*actual)
    assert sorted(names) == sorted(counts_by_gamer) and set(segments) == {0, 1, 2, 3}
    hourly_counts, segments = np.array(
        [counts_by_gamer[name] for name in names]
    ), np.array(segments)
    assert list(event_counts) == list(hourly_counts.sum(axis=1))

    profiles = hourly_counts / hourly_counts.sum(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(names)), segments]
    assert np.allclose(distances, assigned_sq_distances)
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    peak_periods = hourly_counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    assert assigned_sq_distances.sum() <= compute_inertia(profiles, peak_periods) + 1e-9

    stored_centroids = sorted(
        to_tuples(warehouse.table(audience.SEGMENTS_TABLE).read())
    )
    assert np.allclose([profile for _, profile in stored_centroids], centroids)


@pytest.mark.parametrize(
    ("hours", "segments"), [([], 0), ([7, 7], 1), ([1, 2, 2], 2), (range(6), 4)]
)
def test_segment_count_is_capped_by_distinct_profiles(
    spark, warehouse, hours, segments
):
    rows = [(f"g{n}", at(f"2024-03-01 {hour:02}:00")) for n, hour in enumerate(hours)]
    assignments_df = audience.train_segment_model(
        create_df(spark, rows, EVENTS_SCHEMA), warehouse.table("a.model")
    )
    assert {row.segment for row in assignments_df.collect()} == set(range(segments))


def test_assigns_held_out_gamers_to_segments_with_matching_hours(spark, warehouse):
    def make_events(prefix):
        rows = [
            (
                f"{prefix}{peak_hour}-{n}",
                at(f"2024-03-01 {peak_hour + (n + k) % 2:02}:00"),
            )
            for peak_hour in (1, 8, 14, 20)
            for n in range(5)
            for k in range(5)
        ]
        return create_df(spark, rows, EVENTS_SCHEMA)

    def count_assignments(df):
        return Counter(
            (row.gamer_name[1:].split("-")[0], row.segment) for row in df.collect()
        )

    model_table = warehouse.table("a.model")
    train_counts = count_assignments(
        audience.train_segment_model(make_events("a"), model_table)
    )
    assert (
        len(train_counts) == 4
        and count_assignments(audience.score_gamers(make_events("b"), model_table))
        == train_counts
    )
