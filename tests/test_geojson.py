"""Tests for parsing GeoJSON documents, reading files of any size, and exporting GeoJSON."""

import json
import math

import pytest
from pyspark.sql.functions import lit, parse_json, to_json

from lakeprep.functions import geography as geo
from lakeprep.functions.sites import Site, SiteDistance
from lakeprep.functions.sphere import EARTH_RADIUS_M
from lakeprep.plans import map_exports, maps, trail_maps
from tests.brute_force import shapes
from tests.helpers import (
    assert_rows_equal,
    evaluate_expression,
    to_tuples,
    read_source_rows,
)

METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)

RINGS = [[[-r, -r], [r, -r], [r, r], [-r, r], [-r, -r]] for r in (4, 1)]
POINT = {"type": "Point", "coordinates": [9, 9, 100]}
LINE = {"type": "LineString", "coordinates": [[10, 0], [11, 0]]}
LINES = {
    "type": "MultiLineString",
    "coordinates": [[[20, 0], [21, 0]], [[30, 0], [30, 2]]],
}
DOUGHNUT = {"type": "Polygon", "coordinates": RINGS}


def feature(geometry, name=None):
    return {"type": "Feature", "geometry": geometry, "properties": {"Name": name}}


def feature_collection(*features):
    return {"features": list(features), "type": "FeatureCollection"}


MIXED_COLLECTION = feature_collection(
    *map(feature, [DOUGHNUT, POINT, LINES, LINES, LINE, DOUGHNUT])
)
VALID_GEOJSON = [
    POINT,
    LINE,
    LINES,
    DOUGHNUT,
    feature(LINES),
    feature_collection(feature(POINT)),
    MIXED_COLLECTION,
]
INVALID_GEOJSON = [
    *(
        feature_collection(),
        feature_collection(POINT),
        feature_collection(feature(POINT), None),
        feature_collection(MIXED_COLLECTION),
    ),
    *(
        feature(None),
        feature(feature(POINT)),
        feature(MIXED_COLLECTION),
        {"features": [feature(POINT)]},
    ),
    {"type": "Polygon", "coordinates": [RINGS[0][:-1]]},
]


def test_parsed_geojson_round_trips_through_wkt(spark):
    json_strings = [
        json.dumps(document) for document in VALID_GEOJSON + INVALID_GEOJSON
    ]
    parsed = geo.from_geojson(parse_json("v"))
    wkt_strings = evaluate_expression(spark, geo.to_wkt(parsed), json_strings)
    expected = [
        shapes.write_wkt(shapes.read_document(document)) for document in VALID_GEOJSON
    ]
    assert wkt_strings == expected + [None] * len(INVALID_GEOJSON)
    assert evaluate_expression(
        spark, geo.from_wkt("v"), wkt_strings
    ) == evaluate_expression(spark, parsed, json_strings)


def test_wkt_collection_requires_all_members_to_be_valid(spark):
    member_lists = [
        "",
        "POINT(1 2),",
        "POINT(1 2),ARC(1 2)",
        "POINT(1 2),POINT(200 0)",
        " point (1 2)",
    ]
    wkt_strings = [f"GeometryCollection({members})" for members in member_lists]
    assert evaluate_expression(
        spark, geo.vertex_count(geo.from_wkt("v")), wkt_strings
    ) == [None] * 4 + [1]


def test_site_distance_to_collection_is_zero_only_inside_a_member(spark):
    document = parse_json(lit(json.dumps(MIXED_COLLECTION)))
    shape_df = spark.range(1).select(geo.from_geojson(document).alias("v"))
    distances = (SiteDistance(spark, Site(lng, 0))("v") for lng in (2, 0, 12))
    assert_rows_equal(
        shape_df.select(*distances), [(0.0, METRES_PER_DEGREE, METRES_PER_DEGREE)]
    )


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_read_results_are_independent_of_block_size(spark, land, block_bytes):
    large_collection = feature_collection(
        *(feature(LINE, f"trail {n}") for n in range(30))
    )
    readable_docs = {
        "long": large_collection | {"crs": {"properties": {"name": "last"}}},
        "mixed": MIXED_COLLECTION,
        "bare": LINE,
    }
    readable_docs["flawed"] = feature_collection(
        *large_collection["features"], POINT, None
    )
    contents = {name: json.dumps(document) for name, document in readable_docs.items()}
    # Intentionally malformed: truncated JSON and a duplicate key.
    contents |= {
        "cut": contents["long"][:-200],
        "twice": '{"crs":1,' + contents["long"][1:],
    }
    folder = land(
        {f"trails/{name}": text for name, text in contents.items()},
        block_bytes=block_bytes,
    )

    trails_df = trail_maps.read_geojson_trails(folder).select(
        "feature_name", "trail_length", "specs"
    )
    expected_trails = [
        ("trail 0", METRES_PER_DEGREE, "last"),
        ("trail 0", METRES_PER_DEGREE, None),
        *[(None, None, None)] * 2,
    ]
    assert_rows_equal(trails_df, expected_trails)
    view_df = spark.table("geojson_trails")
    document_rows = to_tuples(view_df.select("relative_path", to_json("whole_object")))
    assert {
        path.removeprefix("trails/"): json.loads(text) for path, text in document_rows
    } == readable_docs
    unreadable_df = spark.table("unreadable_trail_files").select("relative_path")
    assert_rows_equal(unreadable_df, [("trails/cut",), ("trails/twice",)])

    expected_lengths = [
        (30, 30 * METRES_PER_DEGREE, METRES_PER_DEGREE),
        (32, None, METRES_PER_DEGREE),
        (6, None, None),
        (0, None, None),
    ]
    assert_rows_equal(
        trail_maps.collection_lengths(folder).drop("relative_path"), expected_lengths
    )
    expected_shapes = [
        (f"trails/{name}", index, *shapes.summarize_shape(shapes.read_document(value)))
        for name, document in readable_docs.items()
        for index, value in enumerate([document, *document.get("features", [])])
    ]
    assert_rows_equal(trail_maps.document_shapes(folder), expected_shapes)


@pytest.mark.parametrize(
    "job", [trail_maps.collection_lengths, trail_maps.document_shapes]
)
def test_collects_partial_aggregates_per_file_instead_of_features(
    land, monkeypatch, job
):
    def count_leaf_values(value):
        return (
            sum(map(count_leaf_values, value)) if isinstance(value, list | tuple) else 1
        )

    def collections_spy(*args, **kwargs):
        captured_dfs.append(original_collections(*args, **kwargs))
        return captured_dfs[-1]

    original_collections = trail_maps._collections
    captured_dfs = []
    monkeypatch.setattr(trail_maps, "_collections", collections_spy)
    job(
        land(
            {"trails/long": json.dumps(feature_collection(*[feature(LINE)] * 1000))},
            block_bytes=30_000,
        )
    )
    assert 0 < count_leaf_values([df.collect() for df in captured_dfs]) < 200


def test_export_writes_size_limited_single_layer_collections(spark, data_dir, tmp_path):
    map_exports.write_geojson(
        maps.features(spark, data_dir), str(tmp_path / "map"), 50_000
    )
    exported_ids = []
    for file in tmp_path.glob("map/*/part-*"):
        document = json.loads(file.read_text())
        assert document["type"] == "FeatureCollection" and file.stat().st_size < 120_000
        assert len({feat["properties"]["layer"] for feat in document["features"]}) == 1
        exported_ids += [feat["properties"]["id"] for feat in document["features"]]
    assert sorted(exported_ids) == sorted(
        row["id"] for row in read_source_rows(data_dir, "map_features")
    )


def test_export_round_trips_map_features(spark, data_dir):
    exported_df = map_exports.export_map_geojson(spark, data_dir)
    exported_by_id = {row.id: row.asDict() for row in exported_df.collect()}
    for row in read_source_rows(data_dir, "map_features"):
        source_shape, exported_row = shapes.read_wkt(
            row.pop("coordinates")
        ), exported_by_id.pop(row["id"])
        assert row.items() <= exported_row.items() and exported_row["file_name"]
        exported_shape = exported_row["geometry"] and shapes.read_document(
            json.loads(exported_row["geometry"])
        )
        assert [
            shape and shapes.write_wkt(shape)
            for shape in (source_shape, exported_shape)
        ] == [exported_row["wkt"]] * 2
    assert not exported_by_id
