import json
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from lakeprep.plans.enrichment import enrich
from lakeprep.plans.log_files import TYPED_LOGS
from lakeprep.plans.sessions import sessions
from lakeprep.sources.datasets import SCHEMAS
from lakeprep.streaming import logs
from lakeprep.streaming.feeds import ChangeFeed
from lakeprep.streaming.ingest import FileIngest
from lakeprep.streaming.jobs import StreamJob, materialized_view_job
from tests.helpers import assert_rows_equal, at, create_df, utc


@pytest.fixture
def ranges(spark):
    rows = [
        ("0.0.0.0", "0.0.0.9", 0, 9, 0, "Denver", "CO", "US", "America/Denver"),
        ("0.0.0.9", "0.0.0.19", 9, 19, 0, "Auckland", None, "NZ", "Pacific/Auckland"),
    ]
    return create_df(spark, rows, SCHEMAS["ip_ranges"])


@pytest.fixture
def numbers(warehouse):
    return warehouse.table("raw.numbers").create("id bigint")


def make_log_json(*logins, address="0.0.0.1"):
    event_time = "2024-03-01 10:00:00"
    event = {
        "user_event": "login",
        "datetime_iso8601": event_time,
        "ip_address": address,
    }
    return json.dumps([{**event, "user_login": login} for login in logins])


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def make_event_batches():
    """Yield three batches, two weeks apart, with duplicates, null logins and weeks-late events."""
    rng = random.Random(9)
    for batch_number in (1, 2, 3):
        loaded_at = utc("2024-03-01") + timedelta(days=14 * batch_number)
        earliest_day = 22 if batch_number == 3 else 0
        yield [
            (
                f"file{batch_number}",
                row_number,
                loaded_at,
                at("2024-03-01 02:30")
                + timedelta(days=rng.randint(earliest_day, 14 * batch_number)),
                "login",
                rng.choice(["ann", "ann", "bo", None, f"only{batch_number}"]),
                f"0.0.0.{rng.choice([1, 9, 15, 30])}",
            )
            for row_number in range(60)
        ]


def test_batch_replay_after_crash_is_idempotent(spark, warehouse, numbers):
    target = warehouse.table("enhanced.numbers").create("id bigint")

    def append_then_crash(batch_df, table):
        table.append(batch_df)
        raise RuntimeError("lost before the stream saved its progress")

    numbers.append(spark.range(3))
    with pytest.raises(StreamingQueryException):
        StreamJob("copy", numbers.stream_added(), target, append_then_crash).catch_up()
    numbers.append(spark.range(3, 5))
    job = StreamJob(
        "copy", numbers.stream_added(), target, lambda df, table: table.append(df)
    )
    job.catch_up()
    assert_rows_equal(target.read(), spark.range(5))

    version = target.version()
    numbers.rewrite(numbers.read())
    job.catch_up()
    assert target.version() == version


def test_materialized_view_processes_only_new_files(spark, warehouse, tmp_path):
    def compute_squares(df):
        return df.select((col("id") * col("id")).alias("square"))

    view = warehouse.table("views.squares")
    location = str(tmp_path / "files")
    for start in (0, 3):
        spark.range(start, start + 3).write.mode("append").parquet(location)
        job = materialized_view_job(spark, location, "id bigint", compute_squares, view)
        job.catch_up()
    assert_rows_equal(view.read(), [(n * n,) for n in range(6)])
    assert_rows_equal(
        view.read_added(view.version() - 1, view.version()), [(9,), (16,), (25,)]
    )


def test_change_feed_advances_offset_only_on_success(spark, numbers):
    numbers.append(spark.range(2))
    feed, other_feed = (
        ChangeFeed(numbers, name).create() for name in ("feed", "other")
    )
    assert not feed.has_data() and not feed.consume(pytest.fail)

    numbers.append(spark.range(2, 4))
    with pytest.raises(ZeroDivisionError):
        feed.consume(lambda df: 1 / 0)
    for _ in range(2):
        assert_rows_equal(ChangeFeed(numbers, "feed").pending(), [(2,), (3,)])

    assert feed.consume(lambda df: numbers.append(spark.range(4, 5)))
    assert_rows_equal(
        ChangeFeed(numbers, "feed").create(if_exists="keep").pending(), [(4,)]
    )
    assert_rows_equal(other_feed.pending(), [(2,), (3,), (4,)])


@pytest.mark.parametrize("few_gamers", [True, False])
def test_sessions_and_hourly_activity_match_batch_results_after_each_load(
    spark, warehouse, ranges, monkeypatch, few_gamers
):
    monkeypatch.setattr(logs, "is_small", lambda df: few_gamers)
    raw_table = warehouse.table("raw.logs").create(SCHEMAS["game_logs"])
    sessions_table = warehouse.table("curated.sessions")
    hourly_table = warehouse.table("curated.hours")
    for rows in make_event_batches():
        previous_folders = (
            set(sessions_table.state().folders) if sessions_table.exists() else set()
        )
        raw_table.append(create_df(spark, rows, SCHEMAS["game_logs"]))
        logs.session_job(raw_table, ranges, sessions_table).catch_up()
        logs.hourly_activity_job(raw_table, hourly_table).catch_up()
        assert_rows_equal(
            sessions_table.read(), sessions(enrich(raw_table.read(), ranges))
        )
        assert_rows_equal(hourly_table.read(), logs.hourly_activity(raw_table.read()))
    assert previous_folders & set(
        sessions_table.state().folders
    ), "days before the last load were rewritten"


@pytest.mark.parametrize("few_gamers", [True, False])
def test_late_event_rewrites_only_affected_partition(
    spark, warehouse, ranges, monkeypatch, few_gamers
):
    def ingest_events(*times):
        rows = [
            ("f", 1, utc("2024-04-01"), at(t), "login", "ann", "0.0.0.1") for t in times
        ]
        raw_table.append(create_df(spark, rows, SCHEMAS["game_logs"]))
        logs.session_job(raw_table, ranges, sessions_table).catch_up()
        return set(sessions_table.read().inputFiles())

    monkeypatch.setattr(logs, "is_small", lambda df: few_gamers)
    raw_table = warehouse.table("raw.logs").create(SCHEMAS["game_logs"])
    sessions_table = warehouse.table("curated.sessions")
    files_before = ingest_events(
        *(f"2024-03-{day:02} {hour}:00" for day in range(1, 15) for hour in (12, 18))
    )
    files_after = ingest_events("2024-03-03 15:00")
    assert len(files_before ^ files_after) == 2 and all(
        "2024-03-03" in path for path in files_before ^ files_after
    )
    assert_rows_equal(sessions_table.read(), sessions(enrich(raw_table.read(), ranges)))


def test_ingestion_tracks_status_of_every_file(land, warehouse):
    files = {
        "a b/1.json": make_log_json("ann", "bo"),
        "12:30": "[",
        "empty": "",
        "_odd": make_log_json("cy"),
    }
    folder = land({f"logs/feed/{name}": content for name, content in files.items()})
    FileIngest(TYPED_LOGS, folder, warehouse).catch_up()
    land(
        {
            "logs/feed/2.json": make_log_json("di"),
            "logs/first/1.json": make_log_json("ed"),
        }
    )

    ingest = FileIngest(TYPED_LOGS, folder, warehouse)
    expected = [
        ("a b/1.json", "loaded", 2),
        ("12:30", "rejected", 0),
        ("empty", "rejected", 0),
    ]
    expected += [("_odd", "loaded", 1), ("2.json", "waiting", 0)]
    backlog = ingest.backlog().select("relative_path", "status", "rows_loaded")
    assert_rows_equal(
        backlog, [(f"logs/feed/{name}", *rest) for name, *rest in expected]
    )
    ingest.catch_up()
    assert_rows_equal(
        ingest.target.read().select("user_login"), [("ann",), ("bo",), ("cy",), ("di",)]
    )


def test_health_reports_paused_alive_and_stalled_states(land, warehouse):
    ingest = FileIngest(
        TYPED_LOGS, land({"logs/feed/1.json": make_log_json("ann")}), warehouse
    )
    one_hour_later = datetime.now(UTC) + timedelta(hours=1)
    assert ingest.health().first().state == "paused"
    ingest.start("1000 days")
    try:
        wait_until(lambda: ingest.query.lastProgress)
        health = ingest.health(one_hour_later).first()
        assert (health.state, health.last_loaded_file) == ("alive", "logs/feed/1.json")
        land({"logs/feed/_missed.json": make_log_json("bo")})
        assert ingest.health().first().state == "alive"
        assert ingest.health(one_hour_later).first().state == "stalled"
        ingest.catch_up()
        assert ingest.target.state().row_count == 2
        assert ingest.health(one_hour_later).first().state == "alive"
    finally:
        ingest.stop()


def test_pipeline_processes_files_exactly_once_across_restarts(land, warehouse, ranges):
    job = logs.LogEnrichmentPipeline(land({}), ranges, warehouse)
    job.catch_up()
    land({"logs/feed/1.json": make_log_json("ann", "ann", None)})
    job.start("50 milliseconds")
    try:
        wait_until(lambda: job.ingest.target.state().row_count)
    finally:
        job.stop()
    assert job.enrichment.target.read().count() == 3 and not job.enrichment.is_running

    folder = land(
        {"logs/feed/2.json": make_log_json("ann", "bo", None, address="0.0.0.15")}
    )
    logs.LogEnrichmentPipeline(folder, ranges, warehouse).catch_up()
    expected = [(name, "Denver") for name in ("ann", "ann", None)]
    expected += [(name, "Auckland") for name in ("bo", None)]
    assert_rows_equal(
        job.enrichment.target.read().select("gamer_name", "city"), expected
    )


@pytest.mark.parametrize("started", [False, True])
def test_deduplication_prefers_earliest_file_even_if_hidden(
    land, warehouse, ranges, started
):
    earlier = make_log_json("ann")
    later = make_log_json("ann", address="0.0.0.15")
    folder = land({"logs/feed/_a.json": earlier, "logs/feed/b.json": later})
    os.utime(f"{folder.location.removeprefix('file:')}/logs/feed/_a.json", (1, 1))
    job = logs.LogEnrichmentPipeline(folder, ranges, warehouse)
    try:
        if started:
            job.start("50 milliseconds")
            wait_until(lambda: job.enrichment.target.state().row_count)
        job.catch_up()
    finally:
        job.stop()
    assert_rows_equal(job.enrichment.target.read().select("city"), [("Denver",)])


def test_pipeline_runs_until_any_stage_terminates(land, warehouse, ranges):
    job = logs.LogEnrichmentPipeline(land({}), ranges, warehouse)
    job.catch_up()
    land(
        {
            "logs/feed/1.json": make_log_json("ann"),
            "logs/feed/_2.json": make_log_json("bo"),
        }
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.run, "50 milliseconds")
        try:
            wait_until(lambda: job.enrichment.target.state().row_count == 2)
        finally:
            job.ingest.stop()
    assert future.result() is None and not job.enrichment.is_running


def test_change_feed_writes_to_target_exactly_once(spark, warehouse, numbers):
    feed = ChangeFeed(numbers, "copy").create()
    target = warehouse.table("a.b").create("id bigint")

    def append_then_crash(batch_df, table):
        table.append(batch_df)
        raise RuntimeError("lost before the feed moved on")

    numbers.append(spark.range(3))
    with pytest.raises(RuntimeError):
        feed.consume_into(target, append_then_crash)
    numbers.append(spark.range(3, 5))
    assert feed.consume_into(target, lambda df, table: table.append(df))
    assert_rows_equal(target.read(), spark.range(5))
    assert not feed.has_data()
