"""Compare each report with its DuckDB reference query on the sample tables."""

import pytest

from lakeprep.plans import (
    audience,
    concurrency,
    countries,
    enrichment,
    library,
    log_merges,
    log_quality,
    sessions,
    smoothies,
    trails,
)
from lakeprep.sources.datasets import read_dataset
from tests.helpers import assert_rows_equal, to_tuples

CASES = {
    audience.audience_by_time_of_day: audience.AUDIENCE_BY_TIME_OF_DAY_SQL,
    concurrency.concurrent_gamers: concurrency.CONCURRENT_GAMERS_SQL,
    countries.customers_per_segment: countries.CUSTOMERS_PER_SEGMENT_SQL,
    countries.nation_counts_per_region: countries.NATION_COUNTS_SQL,
    countries.nations_by_region: countries.NATIONS_BY_REGION_SQL,
    enrichment.enrich_logs: enrichment.ENRICHED_LOGS_SQL,
    enrichment.locate_logs_by_range: enrichment.LOGS_BY_RANGE_SQL,
    enrichment.parse_log_addresses: enrichment.LOG_ADDRESSES_SQL,
    enrichment.trace_gamer_addresses: enrichment.GAMER_ADDRESSES_SQL,
    library.author_sequence_keys: library.KEYED_AUTHORS_SQL,
    library.book_identity_keys: library.RENUMBERED_BOOKS_SQL,
    library.books_with_authors: library.BOOKS_WITH_AUTHORS_SQL,
    log_merges.merge_insert_logs: log_merges.INSERT_MERGED_LOGS_SQL,
    log_merges.merge_update_logs: log_merges.UPDATE_MERGED_LOGS_SQL,
    log_merges.upsert_enriched_logs: log_merges.UPSERTED_LOGS_SQL,
    log_quality.enrichment_losses: log_quality.ENRICHMENT_LOSSES_SQL,
    log_quality.ip_range_audit: log_quality.IP_RANGE_AUDIT_SQL,
    log_quality.load_times_in_zones: log_quality.LOAD_TIMES_IN_ZONES_SQL,
    log_quality.rows_per_log_file: log_quality.ROWS_PER_LOG_FILE_SQL,
    sessions.daily_login_logout_lists: sessions.DAILY_LOGIN_LOGOUT_LISTS_SQL,
    sessions.login_logout_lists: sessions.LOGIN_LOGOUT_LISTS_SQL,
    sessions.session_lengths: sessions.SESSION_LENGTHS_SQL,
    smoothies.insert_orders: smoothies.INSERTED_ORDERS_SQL,
    smoothies.order_key_violations: smoothies.ORDER_KEY_VIOLATIONS_SQL,
    trails.export_trail_table: trails.EXPORTED_POINTS_SQL,
    trails.trail_first_points: trails.FIRST_POINTS_SQL,
    trails.trail_lines_geojson: trails.GEOJSON_TRAILS_SQL,
    trails.trail_lines_wkt: trails.WKT_TRAILS_SQL,
    trails.trail_point_view: trails.TYPED_POINTS_SQL,
}


@pytest.mark.parametrize("report", CASES, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, data_dir, duck, report):
    assert_rows_equal(report(spark, data_dir), duck(CASES[report]))


def test_point_distances_match_reference_sql(spark, data_dir, duck):
    points = trails.points_with_distance(read_dataset(spark, data_dir, "trail_points"))
    assert_rows_equal(points, duck(trails.POINT_DISTANCES_SQL))


@pytest.mark.parametrize(
    ("report", "sort_columns"),
    [
        (countries.customers_per_segment, ["customers"]),
        (countries.nations_by_region, ["region", "nation"]),
        (sessions.session_lengths, ["game_session_length"]),
    ],
)
def test_report_sort_order_matches_reference_sql(
    spark, data_dir, duck, report, sort_columns
):
    actual = report(spark, data_dir).toArrow().select(sort_columns)
    assert to_tuples(actual) == to_tuples(duck(CASES[report]).select(sort_columns))
