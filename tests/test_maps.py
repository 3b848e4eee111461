from collections import defaultdict

import pytest

from lakeprep.plans import maps, trails
from lakeprep.plans.maps import CAFE
from tests.brute_force import graphs, shapes
from tests.helpers import assert_rows_equal, read_source_rows


def features(data_dir, layer=None):
    rows = [
        row
        for row in read_source_rows(data_dir, "map_features")
        if layer in (None, row["layer"])
    ]
    return [{**row, "shape": shapes.read_wkt(row["coordinates"])} for row in rows]


def filter_by_geometry_type(rows, geom_type):
    return [row for row in rows if row["shape"] and row["shape"][0] == geom_type]


def read_way_lines(data_dir):
    ways = filter_by_geometry_type(features(data_dir, "way"), "LINESTRING")
    return {way["id"]: way["shape"][1][0] for way in ways}


def distance_to_cafe(row):
    return shapes.site_distance(CAFE, row["shape"])


def read_named_trails(data_dir):
    points_by_trail = defaultdict(list)
    for row in read_source_rows(data_dir, "trail_points"):
        lng, lat = row["latitude"], row["longitude"]
        if (
            None not in (row["trail_name"], lng, lat)
            and abs(lng) <= 180
            and abs(lat) <= 90
        ):
            points_by_trail[row["trail_name"]].append(
                (row["sequence_1"], *map(shapes.fixed, (lng, lat)))
            )
    return points_by_trail


def test_parse_map_shapes(spark, data_dir):
    def describe_shape(shape):
        if shape is None:
            return (None,) * 7
        return (
            shape[0],
            sum(map(len, shape[1])),
            *shapes.bounds(shape[1]),
            shapes.write_wkt(shape),
        )

    expected = [
        (row["id"], *describe_shape(row["shape"])) for row in features(data_dir)
    ]
    assert_rows_equal(maps.parse_map_shapes(spark, data_dir), expected)


def test_way_measures(spark, data_dir):
    lines = read_way_lines(data_dir)
    measures = {
        way_id: (shapes.length([line]), len(line)) for way_id, line in lines.items()
    }
    ways = features(data_dir, "way")
    expected = [(way["id"], *measures.get(way["id"], (None, None))) for way in ways]
    assert_rows_equal(maps.way_measures(spark, data_dir), expected)


def test_way_pair_distances(spark, data_dir):
    expected = shapes.find_line_pairs_within(read_way_lines(data_dir), 50)
    actual_df = maps.way_pair_distances(spark, data_dir)
    assert_rows_equal(actual_df, expected)
    assert_rows_equal(
        actual_df.filter("distance_m = 0"), [pair for pair in expected if pair[2] == 0]
    )


def test_way_networks(spark, data_dir):
    lines = read_way_lines(data_dir)
    network_by_way = graphs.find_connected_components(
        (way_id, point) for way_id in lines for point in lines[way_id]
    )
    lengths_by_network = defaultdict(list)
    for way_id, line in lines.items():
        lengths_by_network[network_by_way[way_id]].append(shapes.length([line]))
    totals = {
        network_id: (len(lengths), sum(lengths))
        for network_id, lengths in lengths_by_network.items()
    }
    expected = [
        (way_id, network_id, *totals[network_id])
        for way_id, network_id in network_by_way.items()
    ]
    assert_rows_equal(maps.way_networks(spark, data_dir), expected)


def test_site_distances(spark, data_dir):
    expected = [
        (
            row["id"],
            distance_to_cafe(row),
            distance_to_cafe(row) if filter_by_geometry_type([row], "POINT") else None,
        )
        for row in features(data_dir)
    ]
    actual_df = maps.site_distances(spark, data_dir)
    assert_rows_equal(actual_df, expected)
    assert actual_df.filter("distance_to_site != distance_by_coordinates").isEmpty()


def test_places_within_radius(spark, data_dir):
    candidates = [
        (row["id"], layer, row["name"], shapes.site_distance(centre, row["shape"]))
        for layer, centre in maps.RADIUS_SEARCHES.items()
        for row in features(data_dir, layer)
        if row["shape"]
    ]
    expected = [row for row in candidates if row[3] <= 2000]
    assert_rows_equal(maps.places_within_radius(spark, data_dir), expected)


def test_competitors_by_distance(spark, data_dir):
    def is_competitor(row):
        name = (row["name"] or "").lower()
        cuisine = row["cuisine"] or ""
        amenity_matches = row["amenity"] in (
            "fast_food",
            "cafe",
            "restaurant",
            "juice_bar",
        )
        name_matches = "jamba" in name or "juice" in name or "superfruit" in name
        return (
            amenity_matches
            and name_matches
            or "smoothie" in cuisine
            or "juice" in cuisine
        )

    competitors = [
        (row["id"], row["name"], row["amenity"], row["cuisine"], distance_to_cafe(row))
        for row in features(data_dir, "amenity_sustenance")
        if is_competitor(row)
    ]
    expected = sorted(
        competitors, key=lambda row: (row[4] is None, row[4] or 0, row[0])
    )
    assert_rows_equal(
        maps.competitors_by_distance(spark, data_dir), expected, ordered=True
    )
    assert spark.table("competition").count() == len(expected)


def test_bike_shop_distances(spark, data_dir):
    expected = [
        (row["id"], row["name"], distance_to_cafe(row), row["coordinates"])
        for row in features(data_dir, "shop_outdoors")
        if row["shop"] == "bicycle"
    ]
    assert_rows_equal(maps.bike_shop_distances(spark, data_dir), expected)
    assert_rows_equal(spark.table("bike_shops"), expected)


def test_bookshop_search(spark, data_dir):
    expected = [
        (
            row["id"],
            row["name"],
            distance_to_cafe(row),
            row["shape"] and shapes.write_wkt(row["shape"]),
        )
        for row in features(data_dir)
        if row["shop"] == "books"
        and "Tattered Cover" in (row["name"] or "")
        and "Wazee" in (row["addr_street"] or "")
    ]
    assert_rows_equal(maps.find_bookshops(spark, data_dir), expected)


def test_search_terms_are_treated_as_literals(spark, datasets):
    names = ["100% O'Neil", "100 and O'Neil"]
    rows = [
        (n, "shop_other", names[n], None, None, "books", "High", None) for n in (0, 1)
    ]
    data_dir = datasets(map_features=rows)
    assert_rows_equal(
        maps.find_bookshops(spark, data_dir, "0% O'", "Hi"), [(0, names[0], None, None)]
    )
    assert maps.find_bookshops(spark, data_dir, "') OR ('1' = '1", "").isEmpty()


def test_places_near_trails(spark, data_dir):
    places = filter_by_geometry_type(features(data_dir, "amenity_sustenance"), "POINT")
    place_vectors = shapes.vectors([place["shape"][1][0][0] for place in places])
    expected = []
    for name, points in read_named_trails(data_dir).items():
        trail_vectors = shapes.vectors([point[1:] for point in points])
        bounding_radius_m = shapes.metres(trail_vectors[0], trail_vectors).max()
        for index in (
            shapes.metres(trail_vectors[0], place_vectors) <= bounding_radius_m + 201
        ).nonzero()[0]:
            if (
                distance_m := float(
                    shapes.metres(place_vectors[index], trail_vectors).min()
                )
            ) <= 200:
                expected.append(
                    (name, places[index]["id"], places[index]["name"], distance_m)
                )
    assert_rows_equal(trails.places_near_trails(spark, data_dir), expected)


@pytest.mark.parametrize("count", [1, 3])
def test_nearest_bike_shops(spark, data_dir, count):
    outdoor_shops = filter_by_geometry_type(
        features(data_dir, "shop_outdoors"), "POINT"
    )
    bike_shops = [shop for shop in outdoor_shops if shop["shop"] == "bicycle"]
    shop_vectors = shapes.vectors([shop["shape"][1][0][0] for shop in bike_shops])
    expected = []
    for name, points in read_named_trails(data_dir).items():
        if sequenced_points := [point for point in points if point[0] is not None]:
            distances = shapes.metres(
                shapes.vectors([min(sequenced_points)[1:]]), shop_vectors
            )
            ranked = sorted(
                zip(map(float, distances), bike_shops), key=lambda p: (p[0], p[1]["id"])
            )
            expected += [
                (name, rank, shop["id"], shop["name"], distance_m)
                for rank, (distance_m, shop) in enumerate(ranked[:count], 1)
            ]
    assert_rows_equal(trails.nearest_bike_shops(spark, data_dir, count), expected)


def test_way_distances_for_pairs(spark, data_dir):
    way_ids = {way["id"] for way in features(data_dir, "way")}
    lines = {
        way_id: shapes.vectors(line)
        for way_id, line in read_way_lines(data_dir).items()
    }
    actual_df = maps.way_distances_for_pairs(spark, data_dir)
    distance_by_pair = {row[:3]: row.distance_m for row in actual_df.collect()}
    for pair_id, a, b in map(dict.values, read_source_rows(data_dir, "way_pairs")):
        if a in lines and b in lines:
            distance_m = distance_by_pair.pop((pair_id, a, b))
            if len(lines[a]) * len(lines[b]) < 50_000:
                assert distance_m == pytest.approx(
                    shapes.line_distance(lines[a], lines[b]), 1e-8, 1e-6
                )
        elif a in way_ids and b in way_ids:
            assert distance_by_pair.pop((pair_id, a, b)) is None
    assert not distance_by_pair
