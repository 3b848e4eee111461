import json
import math

import pytest
from pyspark.sql.functions import lit, parse_json

from lakeprep.functions import geography as geo
from lakeprep.functions.sites import Site, SiteDistance
from lakeprep.functions.sphere import EARTH_RADIUS_M
from tests.brute_force import shapes
from tests.helpers import evaluate_expression

METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
POLYGON_WITH_HOLE = "POLYGON((-4 -4,4 -4,4 4,-4 4,-4 -4),(-1 -1,-1 1,1 1,1 -1,-1 -1))"

VALID_WKT = [
    "POINT(180 -90)",
    " point\t( -0.000000001\n1.000000005 ) ",
    "Point(+1. -.5e1)",
    "LINESTRING(1 1,1 1)",
    "LINESTRING (179.5 0 , -179.5 0)",
    POLYGON_WITH_HOLE,
    "POLYGON ( (0 0,1 0,1 1,-0.0 0.00) )",
    "LINESTRING(" + ",".join(f"{n / 1000} {n % 7}" for n in range(30_000)) + ")",
]
INVALID_WKT = [
    *(
        None,
        "",
        "POINT EMPTY",
        "POINT()",
        "POINT(1)",
        "POINT(1 2",
        "POINT(1 2 3)",
        "POINT(1 2) x",
    ),
    *(
        "POINT(1 2,3 4)",
        "POINT((1 2))",
        "POINT(181 0)",
        "POINT(0 90.1)",
        "POINT(NaN 0)",
    ),
    *(
        "POINT(1e999 0)",
        "POINT(1d 2)",
        "LINESTRING(1 2)",
        "LINESTRING(1 2,3 4,)",
        "CIRCLE(1 2)",
    ),
    *(
        "POLYGON((0 0,1 0,0 0))",
        "POLYGON((0 0,1 0,1 1,0 1))",
        "POLYGON(0 0,1 0,1 1,0 0)",
    ),
    "POLYGON((0 0,1 0,1 1,0 0),(5 5,6 6))",
]


def test_wkt_validation_and_round_trip(spark):
    round_trip = geo.to_wkt(geo.from_wkt("v"))
    expected = [shapes.write_wkt(shapes.read_wkt(text)) for text in VALID_WKT]
    assert expected[1] == "POINT(0.00000000 1.00000001)"
    assert evaluate_expression(
        spark, round_trip, VALID_WKT + INVALID_WKT
    ) == expected + [None] * len(INVALID_WKT)
    assert evaluate_expression(spark, round_trip, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_format_coordinate_uses_fixed_point_notation(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    formatted = evaluate_expression(
        session, geo.format_coordinate("v"), [-4e-9, -5e-9, 2e-7, -104.5], "double"
    )
    assert formatted == ["0.00000000", "-0.00000001", "0.00000020", "-104.50000000"]


def test_geojson_geometries(spark):
    geometries = [
        ("Point", [1, 2, "high"]),
        ("LineString", [[0, 0, 5], [1.5, 0]]),
        ("MultiLineString", [[[0, 0], [1, 0]], [[5, 5], [5, 6]]]),
        *(
            ("Point", pair)
            for pair in ([1], ["1", 2], [True, 2], [1, None], [[1, 2]], None)
        ),
        *(("LineString", line) for line in ([], [0, 0], [[0, 0]])),
        *(("LineString", [[0, 0], endpoint]) for endpoint in ([0, 91], None)),
        *(
            ("MultiLineString", lines)
            for lines in ([], [[]], [[[0, 0], [1, 0]], None], "[]")
        ),
        ("point", [1, 2]),
        ("Polygon", [[[0, 0], [1, 0], [1, 1], [0, 0]]]),
    ]
    documents = [
        {"type": geom_type, "coordinates": coords} for geom_type, coords in geometries
    ] + [None, []]
    expected = [
        shape and shapes.write_wkt(shape)
        for shape in map(shapes.read_document, documents)
    ]
    assert sum(map(bool, expected)) == 4
    as_wkt = geo.to_wkt(geo.from_geojson(parse_json("v")))
    assert evaluate_expression(spark, as_wkt, map(json.dumps, documents)) == expected


def test_make_point_from_strings(spark):
    points = evaluate_expression(
        spark, geo.to_wkt(geo.make_point("v", lit(2))), ["-1.5", "181", "x", None]
    )
    assert points == ["POINT(-1.50000000 2.00000000)", None, None, None]


def test_known_lengths(spark):
    cases = {
        "LINESTRING(0 0,1 0,1 0,1 1)": 2 * METRES_PER_DEGREE,
        "LINESTRING(179.5 0,-179.5 0)": METRES_PER_DEGREE,
        "LINESTRING(10 20,-170 -20)": 180 * METRES_PER_DEGREE,
        "POINT(3 4)": 0,
        POLYGON_WITH_HOLE: 0,
        None: None,
    }
    assert evaluate_expression(
        spark, geo.length(geo.from_wkt("v")), cases
    ) == pytest.approx([*cases.values()])


@pytest.mark.parametrize(
    ("site", "shape", "degrees"),
    [
        (Site(0, 1), "LINESTRING(-5 0,5 0)", 1),
        (Site(7, 0), "LINESTRING(-5 0,5 0,5 0)", 2),
        (Site(180, 0), "LINESTRING(-5 0,5 0)", 175),
        (Site(-180, -2), "LINESTRING(179 0,-179 0)", 2),
        (Site(0, 90), "LINESTRING(10 80,-170 80)", 0),
        (Site(2, 2), POLYGON_WITH_HOLE, 0),
        (Site(0.25, 0), POLYGON_WITH_HOLE, 0.75),
        (Site(6, 0), POLYGON_WITH_HOLE, 2),
        (Site(-178, 0), "POLYGON((0 0,2 1,4 0,2 -1,0 0))", 178),
        (Site(33, 89), "POLYGON((0 80,120 80,-120 80,0 80))", 0),
        (Site(33, 89), "POLYGON((0 80,-120 80,120 80,0 80))", 0),
        (Site(0, -90), "POLYGON((0 80,120 80,-120 80,0 80))", 170),
        (Site(180, 0), "POLYGON((179 -1,-179 -1,-179 1,179 1,179 -1))", 0),
        (Site(0, 0), "LINESTRING(-1 -1,-1 1,1 1,1 -1,-1 -1)", 1),
    ],
)
def test_known_site_distances(spark, site, shape, degrees):
    distance = SiteDistance(spark, site)(geo.from_wkt("v"))
    assert evaluate_expression(spark, distance, [shape]) == pytest.approx(
        [degrees * METRES_PER_DEGREE], abs=1e-6
    )


def test_site_distance_functions_are_callable_from_sql(spark):
    SiteDistance(spark, Site(0, 0), "from_origin")
    point = geo.make_point(lit(0), lit(1))
    spark.range(1).select(point.alias("p")).createOrReplaceTempView("t")
    sql = (
        "SELECT from_origin(p), from_origin_at('0', '1'), from_origin_at(0, 91) FROM t"
    )
    assert list(spark.sql(sql).first()) == pytest.approx(
        [METRES_PER_DEGREE, METRES_PER_DEGREE, None]
    )


def test_site_distance_instances_are_independent(spark):
    distance_to_near = SiteDistance(spark, Site(-1, 0))
    distance_to_far = SiteDistance(spark, Site(-2, 0))
    distances_df = spark.range(1).select(
        distance_to_near("id", "id"), distance_to_far("id", "id")
    )
    assert list(distances_df.first()) == pytest.approx(
        [METRES_PER_DEGREE, 2 * METRES_PER_DEGREE]
    )


def test_site_rejects_out_of_range_coordinates():
    with pytest.raises(ValueError, match="no such place"):
        Site(39.7, -104.9)
