"""End-to-end job tests on small synthetic datasets and files, some deliberately malformed."""

import gzip
import json
import math
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import to_json

from lakeprep.functions.sphere import EARTH_RADIUS_M
from lakeprep.plans import (
    concurrency,
    countries,
    enrichment,
    garden,
    landing,
    library,
    log_files,
    log_merges,
    log_quality,
    smoothies,
    trail_maps,
    trails,
    tweets,
)
from lakeprep.plans.maps import distance_between_ways
from lakeprep.sources.datasets import SCHEMAS
from lakeprep.sources.folders import Inbox
from lakeprep.sources.loads import drop_lineage
from lakeprep.tables.changes import insert
from lakeprep.tables.stored import StoredTable
from tests.brute_force import graphs
from tests.helpers import (
    assert_rows_equal,
    at,
    create_df,
    to_tuples,
    read_source_rows,
    utc,
)

METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
NOON = utc("2024-04-15 12:00")

IP_RANGES = [
    ("", "", 0, 70_000, 0, "Wide", None, "US", "America/Denver"),
    ("", "", 5, 5, 0, "Narrow", None, "NP", "Asia/Kathmandu"),
    ("", "", 70_001, 70_002, 1, "Lost", None, None, "Nowhere/Unknown"),
    ("", "", 9, 1, 0, "Backwards", None, None, "UTC"),
]


def log_row(row, address, login="ann", time=at("2024-03-10 09:30")):
    return "file", row, NOON, time, "login", login, address


def make_log_json(*logins):
    event = {"user_event": "login", "datetime_iso8601": "2024-03-10T09:30:00Z"}
    return json.dumps(
        [{**event, "user_login": login, "ip_address": "0.0.0.1"} for login in logins]
    )


@pytest.fixture
def ranges(spark):
    return create_df(spark, IP_RANGES, SCHEMAS["ip_ranges"])


def test_enriches_logs_and_reports_failure_reasons(spark, datasets):
    addresses = ["0.0.0.5", "0.1.0.0", "0.1.17.113", "0.0.0.x", None]
    logs = [*map(log_row, range(5), addresses), log_row(5, "0.0.0.1", time=None)]
    data_dir = datasets(game_logs=logs, ip_ranges=IP_RANGES)

    enriched_df = enrichment.enrich_logs(spark, data_dir).select(
        "game_event_ltz", "dow_name", "tod_name"
    )
    denver = at("2024-03-10 03:30")
    kathmandu = at("2024-03-10 15:15")
    assert_rows_equal(
        enriched_df,
        [(denver, "Sun", "Toward morning"), (kathmandu, "Sun", "Mid-afternoon")],
    )
    assert enrichment.locate_logs_by_range(spark, data_dir).count() == 5

    outcomes = [
        "enriched",
        "no_range",
        "bad_zone",
        "bad_address",
        "no_address",
        "no_time",
    ]
    losses_df = log_quality.enrichment_losses(spark, data_dir)
    assert_rows_equal(
        losses_df, [(date(2024, 4, 15), outcome, 1) for outcome in outcomes]
    )
    expected_audit = [(0, 70_000, 1, 1, 1), (5, 5, 1, 0, 1), (70_001, 70_002, 1, 0, 0)]
    assert_rows_equal(log_quality.ip_range_audit(spark, data_dir), expected_audit)


@pytest.mark.parametrize("hours", [range(23), [*range(24), 0]])
def test_time_of_day_lookup_requires_one_label_per_hour(spark, hours):
    with pytest.raises(ValueError, match="exactly one label"):
        enrichment.time_of_day_lookup(spark, {"Any time": hours})


def test_upsert_quarantines_null_keys_and_is_idempotent(spark, warehouse, ranges):
    rows = [
        log_row(1, "0.0.0.1"),
        log_row(2, "0.0.0.5"),
        log_row(3, "0.0.0.1", login=None),
    ]
    logs_df = create_df(spark, rows, SCHEMAS["game_logs"])
    first, second = (
        log_merges.upsert_logs(warehouse, logs_df, ranges) for _ in range(2)
    )
    assert (first.inserted, first.updated, second.inserted, second.updated) == (
        1,
        0,
        0,
        1,
    )
    assert_rows_equal(
        warehouse.table(enrichment.ENRICHED_TABLE).read().select("city"), [("Narrow",)]
    )
    quarantined_df = warehouse.table(log_merges.QUARANTINE_TABLE).read()
    assert_rows_equal(quarantined_df.select("log_file_row_id"), [(3,)])


def test_recovers_from_failure_between_load_and_merge(land, warehouse, ranges):
    folder = land(
        {"logs/feed/1.json": make_log_json("ann", 7), "logs/feed/cut.json": "["}
    )
    log_files.RAW_FEED.run(folder, warehouse)
    land({"logs/feed/2.json": '[{"agent": "old"}, null]'})
    assert log_files.load_and_merge(folder, ranges, warehouse).inserted == 2
    assert log_files.load_and_merge(folder, ranges, warehouse).inserted == 0
    expected_counts = {"files": 3, "expected": 30, "raw": 4, "parsed": 2, "enriched": 2}
    assert_rows_equal(
        log_files.reconcile_counts(folder, warehouse), expected_counts.items()
    )


def test_loads_both_feed_versions_and_archived_logs(spark, land, warehouse):
    folder = land(
        {
            "logs/first/1": '[{"agent": "old", "a.b": null}, {"agent": 2}, "text"]',
            "logs/feed/1": '[{"ip_address": ""}]',
            "archive/1.gz": gzip.compress(make_log_json("ann", "bo").encode()),
        }
    )
    parsed_df = log_files.load_log_feeds(folder, warehouse).select(
        "agent", "has_address"
    )
    assert_rows_equal(
        parsed_df, [("old", False), ("2", False), (None, False), (None, True)]
    )
    assert_rows_equal(
        spark.table("logs").select(to_json("raw_log")), [('{"ip_address":""}',)]
    )

    expected_keys = [
        ("first", "agent", "string"),
        ("first", "agent", "number"),
        ("first", "a.b", "null"),
    ]
    expected_keys.append(("feed", "ip_address", "string"))
    assert_rows_equal(
        log_files.profile_schema_drift(folder), [(*key, 1, 1) for key in expected_keys]
    )

    archive_table = log_files.ARCHIVED_LOGS.run(folder, warehouse).table
    event_time = at("2024-03-10 09:30")
    expected_summary = ("archive/1.gz", "loaded", None, 1, 2, event_time, event_time)
    assert_rows_equal(log_files.summarize_files(archive_table), [expected_summary])


def test_nested_documents_are_loaded_and_flattened(spark, land, warehouse):
    folder = land(
        {
            "tweets/1": '[{"id": "9", "entities": {"hashtags": [{"text": "a"}, null]}}]',
            "library/authors/1": '[{"AUTHOR_UID": 1, "FIRST_NAME": "", "last_name": "x"}]',
            "library/books/1": '[{}, {"year_published": "1999", "authors": [{"last_name": "Li"}]}]',
        }
    )
    assert_rows_equal(
        tweets.load_tweets(folder, warehouse), [("tweets/1", 1, 9, None, 2, 0)]
    )
    assert_rows_equal(
        spark.table("hashtags_normalized"), [(None, 9, "a"), (None, 9, None)]
    )
    expected_author = ("library/authors/1", 1, 1, "", None, None)
    assert_rows_equal(library.load_authors(folder, warehouse), [expected_author])
    expected_book_author = ("library/books/1", 2, 0, 1999, None, "Li")
    assert_rows_equal(
        library.load_book_authors(folder, warehouse), [expected_book_author]
    )


def test_plants_are_profiled_cleaned_and_audited(land, warehouse):
    folder = land(
        {
            "garden/heights/1": 'h\n"Pea, tall",F,1,2\nKale,I,,3\n,I,4,5',
            "garden/soil/1": "h\nPea, tall|1\nPea, tall|7\n|1",
            "garden/soil/2": "h\nKale|1\nKale|12",
            "garden/details/1": "h\nSpinach,D\nSpinach,\nspinach,D",
            "soil_types.tsv": "h\r\n1\tLoam\tRich\r\n100\tRock\t\r\n",
        }
    )
    pea = ("Pea, tall", "F", 1, 2)
    null_soil = (None, None, None)
    expected_profiles = [
        (*pea, Decimal(1), "Loam", "Rich"),
        (*pea, Decimal(7), None, None),
    ]
    expected_profiles += [
        ("Kale", "I", None, 3, *null_soil),
        (None, "I", 4, 5, *null_soil),
    ]
    assert_rows_equal(
        garden.load_plant_profiles(folder, folder, warehouse), expected_profiles
    )

    reason = "record 2: soil_type does not fit decimal(1,0)"
    expected_error = (
        "garden.plant_soil",
        "garden/soil/2",
        "value_does_not_fit",
        reason,
    )
    assert_rows_equal(landing.load_landing_area(folder, warehouse), [expected_error])
    assert [garden.remove_plant(warehouse, "Spinach", "D") for _ in range(2)] == [1, 0]

    audit_rows = to_tuples(landing.load_and_audit(folder, folder, warehouse))
    audit = {name: rest for name, *rest in audit_rows}
    assert audit["plant_heights"] == [True, 3, 3, True]
    assert audit["plant_soil"] == [True, 3, 5, False]
    assert audit["countries"] == [True, 0, 249, False]
    assert audit["flowers"] == [False, None, 0, False]


def test_files_can_be_listed_and_previewed_without_loading(land):
    folder = land({"top": "", "a/b/c": "x|y\n1|2,3||4"})
    assert_rows_equal(
        landing.inventory(folder), [("top", "", "top", 0), ("a/b/c", "a/b", "c", 12)]
    )
    expected = [
        ("default", 1, "x|y", None, None, 1),
        ("default", 2, "1|2", "3||4", None, 2),
    ]
    expected += [
        ("pipe", 1, "1", "2,3", None, 4),
        ("tab", 1, "1|2,3||4", None, None, 1),
    ]
    assert_rows_equal(
        landing.preview_fields(folder, "").drop("relative_path"), expected
    )


def test_country_region_join_is_case_insensitive(spark, land, warehouse, caplog):
    folder = land(
        {
            "countries.csv": 'h\rPeru|"A | B"|""|PE||004||\r|Nameless||||||\r',
            "country_currency.csv": "h\nPER,4,Peru,Sol,PEN,604\n",
        }
    )
    countries_df = countries.load_country_list(folder, warehouse)
    assert "found 2 countries, expected 249" in caplog.text
    nations_df = create_df(spark, [(1, "PERU", 2)], SCHEMAS["nation"])
    regions_df = create_df(spark, [(2, "AMERICA")], SCHEMAS["region"])
    expected = [("Peru", "A | B", "PE", "AMERICA"), (None, "Nameless", None, None)]
    assert_rows_equal(
        countries.with_regions(countries_df, nations_df, regions_df), expected
    )
    assert_rows_equal(
        countries.load_currency_codes(folder, warehouse), [("PER", "PEN")]
    )


def test_loads_fruit_purges_loaded_files_and_sets_search_terms(spark, land, warehouse):
    inbox = Inbox(spark)
    inbox.copy_from(
        land({"fruit/1": "h\nh\n Apples % 1\napples%2\n % ", "fruit/2": "h\nh\nFig"})
    )
    fruit_table = smoothies.load_fruit(inbox, warehouse)
    assert_rows_equal(inbox.files().select("relative_path"), [("fruit/2",)])
    smoothies.set_search_terms(fruit_table)
    version = fruit_table.version()
    smoothies.set_search_terms(fruit_table)
    expected = [(1, "Apples", "Apple"), (2, "apples", "apples"), (None, None, None)]
    assert_rows_equal(drop_lineage(fruit_table), expected)
    assert fruit_table.version() == version


def test_new_orders_are_validated_against_existing_orders(spark, warehouse):
    def submit(*orders):
        rows = [(key, None, name, None, None) for key, name in orders]
        smoothies.submit_orders(
            warehouse, create_df(spark, rows, SCHEMAS["smoothie_orders"]), NOON
        )

    submit((5, "given"), (None, "é" * 100), (None, "é" * 101))
    submit((6, "clash"), (None, "next"))
    submit((8, "ahead"), (None, "beyond"))
    accepted = [(5, "given"), (6, "é" * 100), (7, "next"), (8, "ahead"), (9, "beyond")]
    expected = [(key, False, name, None, NOON) for key, name in accepted]
    assert_rows_equal(warehouse.table(smoothies.ORDERS_TABLE).read(), expected)
    rejected_df = (
        warehouse.table(smoothies.REFUSED_TABLE).read().select("order_uid", "status")
    )
    assert_rows_equal(rejected_df, [(None, "too_long"), (6, "duplicate_key")])


@pytest.mark.parametrize("commits_before_the_stop", [0, 1])
def test_order_submission_retry_is_idempotent(
    spark, warehouse, monkeypatch, commits_before_the_stop
):
    orders = [(5, "a"), (None, "b"), (None, "c" * 101)]
    rows = [(key, None, name, None, None) for key, name in orders]
    submitted_df = create_df(spark, rows, SCHEMAS["smoothie_orders"])
    appends = [StoredTable.append] * commits_before_the_stop
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            StoredTable,
            "append",
            lambda *args, **kwargs: appends.pop()(*args, **kwargs),
        )
        smoothies.submit_orders(warehouse, submitted_df, NOON)
    smoothies.submit_orders(warehouse, submitted_df, NOON)
    smoothies.submit_orders(warehouse, submitted_df, NOON, batch_id=0)

    orders_table, rejected_table = map(
        warehouse.table, (smoothies.ORDERS_TABLE, smoothies.REFUSED_TABLE)
    )
    assert_rows_equal(
        orders_table.read().select("order_uid", "name_on_order"), [(5, "a"), (6, "b")]
    )
    assert_rows_equal(rejected_table.read().select("status"), [("too_long",)])


@pytest.mark.parametrize("inserts_before_the_stop", [1, 2])
def test_normalize_books_assigns_same_keys_after_partial_failure(
    land, warehouse, monkeypatch, inserts_before_the_stop
):
    def make_book(title, year, *last_names):
        authors = [{"last_name": name} for name in last_names]
        return {"book_title": title, "year_published": year, "authors": authors}

    first_batch = [
        make_book("One", 1999, "Zed", "Abe", "Zed", None),
        make_book("Two", 10_000),
    ]
    folder = land({"library/books/z": json.dumps(first_batch)})
    inserts = [insert] * inserts_before_the_stop
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            library, "insert", lambda *args, **kwargs: inserts.pop()(*args, **kwargs)
        )
        library.normalize_books(folder, warehouse)
    land({"library/books/a": json.dumps([make_book("Three", "7", "Aa", "Zed")])})

    expected = [(1, 1, "One", 1999, None, "Abe"), (1, 2, "One", 1999, None, "Zed")]
    expected += [(2, None, "Two", None, None, None)]
    expected += [(3, 2, "Three", 7, None, "Zed"), (3, 3, "Three", 7, None, "Aa")]
    for _ in range(2):
        assert_rows_equal(library.normalize_books(folder, warehouse), expected)


def test_sessions_count_in_every_hour_they_overlap(spark):
    events = [
        ("ann", "01:30", "login"),
        ("ann", "01:30", "login"),
        ("ann", "04:00", "logout"),
    ]
    events += [("", "03:10", "login"), ("", "03:20", "logout"), ("", "03:20", "login")]
    events += [
        ("", "03:20:00.5", "logout"),
        ("bo", "07:00", "login"),
        (None, "01:00", "login"),
    ]
    rows = [(login, at(f"2024-03-10 {time}"), event) for login, time, event in events]
    schema = "user_login string, datetime_iso8601 timestamp_ntz, user_event string"
    logs_df = create_df(spark, rows, schema)
    hourly_stats = [("01:00", 1, "01:30", 1800.0), ("02:00", 1, "02:00", 3600.0)]
    hourly_stats += [("03:00", 2, "03:10", 4200.5)]
    expected = [
        (at(f"2024-03-10 {h}"), n, at(f"2024-03-10 {t}"), s)
        for h, n, t, s in hourly_stats
    ]
    assert_rows_equal(
        concurrency.hourly_concurrency(concurrency.build_play_sessions(logs_df)),
        expected,
    )
    assert concurrency.hourly_concurrency(
        concurrency.build_play_sessions(logs_df.limit(0))
    ).isEmpty()


@pytest.mark.parametrize("block_bytes", [64, 1 << 20])
def test_schema_drift_ignores_malformed_file_at_any_block_size(land, block_bytes):
    payload = json.dumps([{"agent": n} for n in range(100)])
    folder = land(
        {"logs/first/good": payload, "logs/first/cut": payload[:-9]},
        block_bytes=block_bytes,
    )
    assert_rows_equal(
        log_files.profile_schema_drift(folder), [("first", "agent", "number", 100, 1)]
    )


@pytest.mark.parametrize(
    ("new_key", "violations", "stored"), [(1, [(1, 1, 1)], 1), (2, [], 3)]
)
def test_batch_is_written_only_without_key_violations(
    spark, datasets, warehouse, new_key, violations, stored
):
    orders = [(1, utc("2024-03-01")), (new_key, NOON), (None, None)]
    data_dir = datasets(
        smoothie_orders=[(key, None, None, None, time) for key, time in orders]
    )
    assert_rows_equal(
        smoothies.order_key_violations(spark, data_dir, warehouse), violations
    )
    assert warehouse.table(smoothies.ORDERS_TABLE).read().count() == stored


def test_orders_schema_evolution_preserves_rows_and_defaults(
    spark, data_dir, warehouse
):
    orders = read_source_rows(data_dir, "smoothie_orders")
    evolved_rows = to_tuples(smoothies.evolve_orders_table(spark, data_dir, warehouse))
    expected = [
        (o["ingredients"], o["name_on_order"], o["name_on_order"] is None)
        for o in orders
    ]
    assert_rows_equal([row[:3] for row in evolved_rows], expected)
    assert sorted(row[3] for row in evolved_rows) == list(range(1, len(orders) + 1))

    table = warehouse.table(smoothies.ORDERS_TABLE)
    insert(table, spark.sql("SELECT 'Figs ' AS ingredients"))
    assert_rows_equal(
        table.read(), [*evolved_rows, ("Figs ", None, False, len(orders) + 1)]
    )


def test_author_sequence_persists_start_and_increment(spark, warehouse):
    def add(*authors, **kwargs):
        df = create_df(
            spark,
            [(key, None, None, name) for key, name in authors],
            SCHEMAS["authors"],
        )
        return library.add_authors(warehouse, df, **kwargs)

    add((None, None), (None, "b"), (1, "given"), (None, ""), start=10, increment=2)
    keys_df = add((None, "a")).read().select("author_uid", "last_name")
    assert_rows_equal(
        keys_df, [(1, "given"), (10, ""), (12, "b"), (14, None), (16, "a")]
    )


def test_coauthor_groups(spark, data_dir):
    rows = read_source_rows(data_dir, "book_to_author")
    edges = {(row["author_uid"], row["book_uid"]) for row in rows}
    edges = [edge for edge in edges if None not in edge]
    components = graphs.find_connected_components(edges)
    author_counts = Counter(components.values())
    book_counts = Counter({book: components[author] for author, book in edges}.values())
    expected = [
        (author, root, author_counts[root], book_counts[root])
        for author, root in components.items()
    ]
    assert_rows_equal(library.coauthor_groups(spark, data_dir), expected)


def test_builds_trails_from_geojson_and_recorded_points(spark, land):
    line = {"geometry": {"type": "LineString", "coordinates": [[0, 0, 9], [0, -1, 9]]}}
    collection = {"features": [{**line, "properties": {"Name": "South"}}, line]}
    folder = land(
        {"trails/1": json.dumps(collection), "trails/2": "{}", "trails/cut": "{"}
    )
    # The point IDs are far apart, so the trail is assembled from three sections.
    points = [(90_000, None, 2.0), (-5, None, 0.0), (5_000, None, 1.0), (1, "Dot", 9.0)]
    points += [(None, None, 50.0), (7, None, math.nan)]
    points_df = create_df(
        spark, [(*point, 0.0, 1, 0.0) for point in points], SCHEMAS["trail_points"]
    )

    expected_lengths = [
        ("trails/1", 2, 2 * METRES_PER_DEGREE, METRES_PER_DEGREE),
        ("trails/2", 0, None, None),
    ]
    assert_rows_equal(trail_maps.collection_lengths(folder), expected_lengths)
    boundaries_df = trail_maps.build_trail_boundaries(folder, points_df)
    expected = [("geojson", "South", METRES_PER_DEGREE), ("geojson", None, None)]
    expected += [("points", None, 2 * METRES_PER_DEGREE), ("points", "Dot", None)]
    assert_rows_equal(
        boundaries_df.select("origin", "feature_name", "trail_length"), expected
    )
    bbox_wkt = "POLYGON((0.# 0.#,2.# 0.#,2.# -1.#,0.# -1.#,0.# 0.#))".replace(
        "#", "0" * 8
    )
    assert_rows_equal(trail_maps.extent(boundaries_df), [(2, bbox_wkt)])
    assert_rows_equal(
        trail_maps.extent(boundaries_df.filter("feature_name = 'Dot'")), [(0, None)]
    )


def test_export_excludes_and_reports_out_of_range_rows(spark, datasets, tmp_path):
    points = [(key, "t", 0.0, 0.0, 1, 0.0) for key in (1, 10**10 - 1, 10**10, None)]
    location = str(tmp_path / "export")
    exported_df = trails.export_trail_table(
        spark, datasets(trail_points=points), "out", location
    )
    expected = [(Decimal(1), trails.TRAILHEAD_NOTE)]
    expected += [(Decimal(10**10 - 1), "loader"), (None, "loader")]
    assert_rows_equal(exported_df.select("point_id", "user_name"), expected)
    assert all(location in path for path in exported_df.inputFiles())
    assert_rows_equal(spark.table("out_left_out").select("point_id"), [(10**10,)])


def test_distance_between_distant_ways(spark, datasets):
    lines = [
        "LINESTRING(0 -5,0 5)",
        "LINESTRING(60 0,70 0)",
        "LINESTRING(175 0,-175 0)",
    ]
    ways = [
        (key, "way", None, None, None, None, None, line)
        for key, line in enumerate(lines)
    ]
    data_dir = datasets(map_features=ways)
    assert_rows_equal(
        distance_between_ways(spark, data_dir, 1, 0), [(0, 1, 60 * METRES_PER_DEGREE)]
    )
    assert (
        distance_between_ways(spark, data_dir, 0, 2).first().distance_m
        > 170 * METRES_PER_DEGREE
    )
