import zoneinfo
from datetime import UTC

import pytest
from pyspark.sql.functions import expr, lit, to_json

from lakeprep.functions import documents, network, temporal
from tests.helpers import at, evaluate_expression, create_df, to_tuples, utc


def assert_expression_results(
    spark, expression, cases: dict, input_type: str = "string"
):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, input_type)))
        == cases
    )


def test_ipv4_parsing_and_join_key(spark):
    valid = {"0.0.0.0": 0, "255.255.255.255": 2**32 - 1}
    valid |= {"1.2.3.4": 0x01020304, "001.02.3.010": 0x0102030A}
    invalid = [
        None,
        "",
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.256",
        "1.2.3.0004",
        " 1.2.3.4",
        "1.2.3.4\n",
    ]
    invalid += ["1.2.3.4:80", "::1", "1.2.3.-4", "1.2.3.+4", "1..3.4", "١.2.3.4"]
    assert_expression_results(
        spark, network.ip_to_int("v"), valid | dict.fromkeys(invalid)
    )
    assert_expression_results(
        spark, network.ip_join_key("v"), {65535: 0, 65536: 1, None: None}, "bigint"
    )


def test_iso_timestamp_parsing_drops_utc_offset(spark):
    valid = {
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        "2024-03-10T02:30:00.5Z": at("2024-03-10 02:30:00.500"),
        "2024-02-29T23:59:59.999999-07:00": at("2024-02-29 23:59:59.999999"),
    }
    invalid = [
        None,
        "",
        "2024-03-10",
        "2023-02-29 00:00:00",
        "2024-03-10 24:00:00",
        "2024-3-1 1:2:3",
    ]
    invalid += [
        "2024-03-10 02:30:00.1234567",
        "2024-03-10 02:30:00 UTC",
        "0000-01-01 00:00:00",
    ]
    assert_expression_results(
        spark, temporal.parse_iso_timestamp("v"), valid | dict.fromkeys(invalid)
    )


def test_parses_post_timestamps_as_naive_or_zoned(spark):
    cases = {
        "Mon Mar 10 02:30:00 -0330 2024": (
            at("2024-03-10 02:30"),
            "2024-03-10 06:00",
            -210,
        ),
        "2024-12-01T01:00:00.25+05:45": (
            at("2024-12-01 01:00"),
            "2024-11-30 19:15",
            345,
        ),
        "1969-12-01 01:00:00": (at("1969-12-01 01:00"), "1969-12-01 01:00", 0),
    }
    invalid = dict.fromkeys(
        [None, "Fri Feb 30 10:00:00 +0000 2024", "Fri Mrz 01 10:00:00 +0000 2024"]
    )
    naive_cases = {key: case[0] for key, case in cases.items()}
    zoned_cases = {
        key: {"ts": utc(ts), "offset_minutes": offset}
        for key, (_, ts, offset) in cases.items()
    }
    assert_expression_results(
        spark, temporal.parse_post_timestamp("v"), naive_cases | invalid
    )
    assert_expression_results(
        spark, temporal.parse_zoned_timestamp("v"), zoned_cases | invalid
    )


def test_wall_clock_arithmetic_ignores_session_time_zone(spark):
    start = expr("TIMESTAMP_NTZ '2024-03-10 01:00:59'")
    minute_cases = {
        at("2024-03-10 01:01:01"): 1,
        at("2024-03-10 02:30"): 90,
        None: None,
    }
    assert_expression_results(
        spark, temporal.minutes_between(start, "v"), minute_cases, "timestamp_ntz"
    )

    dst_gap_ts = at("2024-03-10 02:30:07.120999")
    pre_epoch_ts = at("1969-12-31 23:59:59.5")
    hour_cases = {
        dst_gap_ts: at("2024-03-10 02:00"),
        pre_epoch_ts: at("1969-12-31 23:00"),
    }
    assert_expression_results(
        spark, temporal.floor_to_hour("v"), hour_cases, "timestamp_ntz"
    )
    format_cases = {
        dst_gap_ts: "2024-03-10 02:30:07.120",
        at("2024-01-01"): "2024-01-01 00:00:00.000",
    }
    assert_expression_results(
        spark, temporal.format_millis("v"), format_cases, "timestamp_ntz"
    )
    assert_expression_results(
        spark,
        temporal.to_utc_ntz("v"),
        {dst_gap_ts.replace(tzinfo=UTC): dst_gap_ts},
        "timestamp",
    )


def test_time_zones_include_only_exact_iana_names(spark):
    zones = set(temporal.get_iana_zones(spark))
    assert zones >= {"UTC", "Asia/Kathmandu", "US/Mountain", "EST", "ROC"}
    assert not zones & {
        "",
        "utc",
        "+02:00",
        "GMT+2",
        "PST",
        "SystemV/EST5",
        " UTC",
        "Z",
    }


def test_local_time_matches_zoneinfo_in_every_time_zone(spark):
    instant = utc("2024-03-31 01:30")
    available_zones = zoneinfo.available_timezones()
    zones = [
        pair
        for pair in temporal.get_iana_zones(spark).items()
        if pair[0] in available_zones
    ]
    local_time_expr = temporal.to_local_time(temporal.to_utc_ntz(lit(instant)), "clock")
    actual = to_tuples(
        create_df(spark, zones, "zone string, clock string").select(
            "zone", local_time_expr
        )
    )
    assert len(actual) > 500
    for zone, local_time in actual:
        assert local_time == instant.astimezone(zoneinfo.ZoneInfo(zone)).replace(
            tzinfo=None
        )


def test_strict_parsing_requires_single_valid_json_value(spark):
    valid = {" [1]\r\n": "[1]", "null": "null", '"a"': '"a"'}
    valid |= {'{"a":{"a":1},"A":2}': '{"A":2,"a":{"a":1}}'}
    # Synthetic, intentionally malformed test data.
    invalid = [
        None,
        "",
        " ",
        "[1] x",
        "[1][2]",
        "[1]]",
        "1,2",
        "[1,]",
        "[01]",
        "[NaN]",
        "{'a':1}",
    ]
    invalid += [
        '[{"a":1,"a":1}]',
        '"open',
        '"a\tb"',
        "\ufeff[]",
        "[1] // note",
        "[[1]",
        '1,"x"]',
    ]
    assert_expression_results(
        spark, to_json(documents.parse_json_strict("v")), valid | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize(
    ("accessor", "expected"),
    [
        (documents.string_at, {'"12"': "12", '"-12"': "-12", '""': ""}),
        (documents.integer_at, {'"12"': 12, "-12": -12, str(2**63 - 1): 2**63 - 1}),
        (
            documents.scalar_text_at,
            {'"12"': "12", '"-12"': "-12", '""': ""}
            | {
                n: n for n in ("-12", "12.0", "1.5", "true", str(2**63 - 1), str(2**63))
            },
        ),
    ],
)
def test_accessors_return_null_for_mismatched_json_types(spark, accessor, expected):
    values = [
        '"12"',
        '"-12"',
        '""',
        "-12",
        "12.0",
        "1.5",
        str(2**63 - 1),
        str(2**63),
        "true",
    ]
    values += ["null", "[1]", '{"k":1}']
    cases = {f'{{"k":{value}}}': expected.get(value) for value in values}
    cases |= dict.fromkeys(['{"K":"12"}', "[1]", "null", None])
    assert_expression_results(
        spark, accessor(documents.parse_json_strict("v"), "$.k"), cases
    )


def test_json_types(spark):
    cases = {
        "null": "null",
        '""': "string",
        "1": "number",
        "1.5": "number",
        "1e9": "number",
    }
    cases |= {"false": "boolean", "[]": "array", "{}": "object", None: None}
    assert_expression_results(
        spark, documents.json_type(documents.parse_json_strict("v")), cases
    )


def test_preserves_text_of_numbers_exceeding_variant_limits(spark):
    numbers = [
        "1234567890" * 4 + "1",
        "-0." + "3" * 45,
        "1e999",
        "-2.5E-400",
        "9" * 19 + "e2",
    ]
    texts = [f'{{"s":"\\" 1e999,","n":[7,{number}]}}' for number in numbers]
    document = documents.parse_json_strict("v")
    assert (
        evaluate_expression(spark, documents.scalar_text_at(document, "$.n[1]"), texts)
        == numbers
    )
    assert evaluate_expression(
        spark, documents.extract_json_text(document, "$"), texts[:1]
    ) == ['{"n":[7,12345678901234567890123456789012345678901],"s":"\\" 1e999,"}']
    assert_expression_results(
        spark, documents.json_type(document), {"1e999": "number", '"1e999"': "string"}
    )
    assert_expression_results(
        spark, documents.string_at(document, "$"), {"1e999": None, '"1e999"': "1e999"}
    )
    assert_expression_results(
        spark,
        documents.extract_number(document),
        {"0.5" + "0" * 45: 0.5, '"0.5"': None},
    )
    assert_expression_results(
        spark,
        document.isNull(),
        dict.fromkeys(["{1e999:1}", "[01e999]", "[+1e999]"], True),
    )
