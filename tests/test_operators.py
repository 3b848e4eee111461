"""Compare operators with naive reference implementations on skewed and edge-case data."""

import random
from datetime import timedelta
from itertools import accumulate, product, zip_longest

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    rand,
    spark_partition_id,
    when,
)

from lakeprep.functions import geography
from lakeprep.operators import ordering, proximity, skew
from lakeprep.operators.components import connected_components, group_by_shared_values
from lakeprep.operators.joins import range_join, cross_join_values
from lakeprep.operators.skew import find_hot_keys, salted_join
from tests.brute_force import graphs, shapes
from tests.helpers import assert_rows_equal, at, create_df, get_executed_plan, to_tuples

# Edge-case locations: a pole, the antimeridian, and where the 3D grid axes intersect the sphere.
CENTRES = [(0, 89.999), (180, -50), (0, 0), (-104.96, 39.74)]


def max_partition_row_count(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, many_tasks, how):
    keys = [1] * 300 + [None] * 100 + [2] * 100 + list(range(3, 30))
    left = create_df(spark, list(enumerate(keys)), "n int, k int")
    right = create_df(spark, zip([1, 1, None, 5, 99], "abcde"), "k bigint, v string")
    salted = salted_join(left, right, ["k"], how, rows_per_share=20)
    assert "_salt" in get_executed_plan(salted)
    assert_rows_equal(salted, left.join(right, "k", how))


def test_salted_join_distributes_duplicate_rows(spark, many_tasks):
    left = spark.range(64_000, numPartitions=64).select((col("id") * 0).alias("k"))
    joined = salted_join(left, spark.range(5).toDF("k"), ["k"], rows_per_share=1_000)
    assert max_partition_row_count(joined) < 64_000 / 3


NEAR_BIN_EDGES = st.builds(
    lambda sign, bits, offset: sign * 2**bits + offset,
    st.sampled_from([1, -1]),
    st.sampled_from([0, 8, 9, 10, 11, 16, 18, 19, 20, 21, 28, 30, 32, 62]),
    st.integers(-1, 1),
)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30])
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.none() | NEAR_BIN_EDGES, min_size=30, max_size=60),
    st.lists(st.tuples(NEAR_BIN_EDGES, st.none() | NEAR_BIN_EDGES), max_size=60),
)
def test_range_join_matches_brute_force(spark, broadcast_bytes, values, ranges):
    points = create_df(spark, [(value,) for value in values], "v bigint")
    ranges_df = create_df(spark, ranges, "lo bigint, hi bigint")
    joined = range_join(points, "v", ranges_df, "lo", "hi", broadcast_bytes)
    pairs = [(v, lo, hi) for v in values for lo, hi in ranges if None not in (v, hi)]
    expected = [(v, lo, hi) for v, lo, hi in pairs if lo <= v <= hi]
    assert_rows_equal(joined, expected)


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_salted_join_salts_keys_beyond_hot_key_limit(
    spark, many_tasks, monkeypatch, how
):
    monkeypatch.setattr(skew, "_MOST_HOT_KEYS", 2)
    keys = [0, 1, 2, 3, 4, None] * 200 + list(range(5, 30))
    left = create_df(spark, list(enumerate(keys)), "n int, k int")
    right = create_df(
        spark, [(k, v) for k in range(2, 9) for v in "ab"], "k int, v string"
    )
    joined = salted_join(left, right, ["k"], how, rows_per_share=20)
    assert_rows_equal(joined, left.join(right, "k", how))
    hot_rows_df = joined.withColumn("task", spark_partition_id()).filter("k < 5")
    assert all(
        num_partitions > 1
        for _, num_partitions in to_tuples(
            hot_rows_df.groupBy("k").agg(count_distinct("task"))
        )
    )


def test_range_join_broadcasts_only_below_threshold(spark):
    points = spark.range(10)
    ranges = create_df(spark, [(0, 5000)], "lo bigint, hi bigint")
    assert "BroadcastHashJoin" in get_executed_plan(
        range_join(points, "id", ranges, "lo", "hi")
    )
    assert "Broadcast" not in get_executed_plan(
        range_join(points, "id", ranges, "lo", "hi", 40)
    )
    wide_bins_df = range_join(points, "id", ranges, "lo", "hi", 100)
    assert "Broadcast" in get_executed_plan(
        wide_bins_df
    ) and "explode([13])" in get_executed_plan(wide_bins_df)
    assert_rows_equal(wide_bins_df, range_join(points, "id", ranges, "lo", "hi"))


def test_shuffled_range_join_splits_hot_key_across_partitions(spark, many_tasks):
    points = spark.range(2_000_000).withColumn("v", least("id", lit(7)))
    joined = range_join(
        points, "v", create_df(spark, [(5, 9)], "lo bigint, hi bigint"), "lo", "hi", 0
    )
    assert joined.count() == 2_000_000 - 5 and max_partition_row_count(joined) < 700_000


@pytest.mark.parametrize("inline_bytes", [-1, 1 << 20])
@pytest.mark.parametrize("options", [[], ["S", "S", None, "L"]])
def test_cross_join_values_returns_cartesian_product(spark, options, inline_bytes):
    options_df = create_df(spark, [(option,) for option in options], "size string")
    expected = [(n, option) for n in range(20) for option in options]
    assert_rows_equal(
        cross_join_values(spark.range(20), options_df, inline_bytes), expected
    )


def test_sort_splits_ties_across_partitions(spark, many_tasks):
    df = spark.range(8_000, numPartitions=16).select(
        greatest("id", lit(6_000)).alias("v")
    )
    sorted_df = ordering.sort_with_ties(df, desc("v"))
    assert_rows_equal(sorted_df, df.orderBy(desc("v")), ordered=True)
    assert max_partition_row_count(sorted_df) < 2_000


def test_row_numbers_follow_sort_order_across_partitions(spark, many_tasks):
    values = [7] * 500 + [None] * 3 + random.Random(1).choices(range(200), k=1000)
    df = create_df(spark, [(value,) for value in values], "v int")
    numbered = ordering.with_row_numbers(
        df, "n", [asc_nulls_last("v")], start=10, step=-3
    )
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    assert_rows_equal(
        numbered, [(value, 10 - 3 * index) for index, value in enumerate(sorted_values)]
    )


def test_unordered_row_numbers_are_consecutive_and_stable(spark):
    numbered = ordering.with_row_numbers(
        spark.range(100).repartition(7).select(rand()), "n"
    )
    assert sorted(n for _, n in to_tuples(numbered)) == list(range(1, 101))
    assert_rows_equal(numbered, numbered.select("*"))
    assert ordering.with_row_numbers(spark.range(0), "n", ["id"]).isEmpty()


def test_running_totals_accumulate_across_partitions(spark, many_tasks):
    amounts = {"total": when(col("id") % 3 > 0, col("id"))}
    totals = ordering.with_running_totals(
        spark.range(500).repartition(5), ["id"], amounts
    )
    assert_rows_equal(
        totals, enumerate(accumulate(n if n % 3 else 0 for n in range(500)))
    )


def test_next_event_time_matches_lead_for_hot_keys(spark, many_tasks):
    rng = random.Random(2)
    start = at("2024-03-10 01:58")
    key_specs = {"hot": (900, 900), None: (200, 10**6), "same": (300, 1), "x": (5, 9)}
    times_by_key = {
        key: [start + timedelta(seconds=rng.randrange(span) / 2) for _ in range(count)]
        for key, (count, span) in key_specs.items()
    }
    events = [
        (key, time) for key in times_by_key for time in [*times_by_key[key], None]
    ]
    rng.shuffle(events)
    df = create_df(spark, events, "k string, t timestamp_ntz")
    hot_keys = find_hot_keys(df, ["k"], above=100)
    assert len(hot_keys.rows) == 3
    expected = [
        (key, time, next_time)
        for key, times in times_by_key.items()
        for time, next_time in zip_longest([*sorted(times), None], sorted(times)[1:])
    ]
    assert_rows_equal(
        ordering.with_next_event_time(df, ["k"], "t", "next", hot_keys), expected
    )


def test_next_event_time_splits_hot_key_across_partitions(spark, many_tasks):
    time = expr("timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-03-01 00:00:00')")
    df = spark.range(300_000).select((col("id") * 0).alias("k"), time.alias("t"))
    result_df = ordering.with_next_event_time(df, ["k"], "t", "next").filter("next > t")
    assert result_df.count() == 299_999 and max_partition_row_count(result_df) < 60_000


def test_concat_ordered_by_key_preserves_order_across_buckets(spark, many_tasks):
    df = spark.range(200).repartition(4).withColumn("k", when(col("id") < 199, "many"))
    text = col("id").cast("string")
    bucket = floor(col("id") / 7)
    expected = [("many", 199, "-".join(map(str, range(199)))), (None, 1, "199")]
    assert_rows_equal(
        ordering.concat_ordered_by_key(df, ["k"], text, ["id"], "-", bucket), expected
    )


@pytest.mark.parametrize("links_per_chunk", [20, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, many_tasks, links_per_chunk
):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(-150, 150)] + [
        (1000, n) for n in range(1001, 1200)
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    rng.shuffle(edges)
    actual = connected_components(
        create_df(spark, edges, "a bigint, b bigint"), links_per_chunk
    )
    expected = graphs.find_connected_components(
        (node, edge) for edge in edges for node in edge
    )
    assert (
        actual.count() == len(expected)
        and graphs.find_connected_components(to_tuples(actual)) == expected
    )


@pytest.mark.parametrize("pairs", [[], [(5, "a")], list(zip([3, 2, 2, 9, 7], "aabbc"))])
def test_group_by_shared_values_matches_brute_force(spark, pairs):
    groups = group_by_shared_values(
        create_df(spark, pairs * 2, "m bigint, v string"), "m", ["v"]
    )
    assert_rows_equal(groups, graphs.find_connected_components(pairs).items())


def random_point_near(rng, centre, max_offset):
    lat = centre[1] + rng.uniform(-max_offset, max_offset)
    lng = centre[0] + rng.uniform(-1, 1) * (180 if centre[1] > 89 else max_offset)
    return (lng + 180) % 360 - 180, min(lat, 180 - lat)


def create_points_df(spark, points, id_column):
    rows = [(index, *point) for index, point in enumerate(points)]
    return create_df(spark, rows, f"{id_column} bigint, lng double, lat double")


@pytest.mark.parametrize("limit", [0, 150, 25_000_000])
@pytest.mark.parametrize("crowd", [0, 400])
def test_groups_within_distance_match_brute_force(spark, many_tasks, limit, crowd):
    rng = random.Random(4)
    points = [
        random_point_near(rng, centre, 0.004) for centre in CENTRES for _ in range(25)
    ]
    group_points = [
        random_point_near(rng, centre, 0.004) for centre in CENTRES for _ in range(25)
    ]
    groups = {key: group_points[key : key + 5] for key in range(0, 100, 5)} | {
        100: points[:3]
    }
    groups[101] = [
        points[-1],
        *(random_point_near(rng, points[-1], 2e-4) for _ in range(crowd)),
    ]
    expected = []
    for key, members in groups.items():
        distances = shapes.metres(
            shapes.vectors(points)[:, None], shapes.vectors(members)
        )
        nearest = enumerate(map(float, distances.min(axis=1)))
        expected += [
            (index, key, metres) for index, metres in nearest if metres <= limit
        ]
    rows = [(key, *member) for key, members in groups.items() for member in members]
    input_dfs = create_points_df(spark, points, "p"), create_df(
        spark, rows, "g bigint, lng double, lat double"
    )
    assert_rows_equal(
        proximity.find_groups_within_distance(*input_dfs, "g", limit, crowded_above=50),
        expected,
    )


@pytest.mark.parametrize(("limit", "copies"), [(0, 0), (50, 0), (700, 0), (700, 30)])
def test_line_pairs_within_distance_match_brute_force(spark, many_tasks, limit, copies):
    rng = random.Random(5)
    lines = [
        [random_point_near(rng, centre, 0.01) for _ in range(rng.randint(2, 3))]
        for centre in CENTRES
        for _ in range(15)
    ]
    lines += [[(-1.0, 0.0), (1.0, 0.0)], [(179.0, -50.0), (-179.0, -50.0)], lines[0]]
    lines += [[(20.0, 10.0), (20.0, 10.001)], [(20.0, 10.0012), (20.0, 10.002)]]
    lines += [[(20.0001, 10.0), (20.0001, 10.0)]]
    lines += [[(180.0, 5.0), (179.999, 5.0)], [(-180.0, 5.0), (-179.999, 5.0)]]
    lines += lines[5:7] * copies
    rows = [
        (key, [{"x": x, "y": y} for x, y in line]) for key, line in enumerate(lines)
    ]
    lines_df = create_df(
        spark, rows, "id bigint, vertices array<struct<x: double, y: double>>"
    )
    expected = shapes.find_line_pairs_within(dict(enumerate(lines)), limit)
    assert len(expected) > 50
    assert_rows_equal(
        proximity.find_line_pairs_within_distance(lines_df, limit), expected
    )


@pytest.mark.parametrize("crowd", [0, 1, 150])
def test_nearest_targets_at_any_distance_or_density(spark, many_tasks, crowd):
    rng = random.Random(6)
    targets = [
        random_point_near(rng, centre, 0.01)
        for centre in CENTRES[:2]
        for _ in range(crowd)
    ]
    targets += targets[:1] * (crowd // 3)
    points = [
        random_point_near(rng, centre, 0.02) for centre in CENTRES for _ in range(10)
    ]
    points += targets[:1]
    expected = []
    for index, point in enumerate(points):
        distances = map(
            float, shapes.metres(shapes.vectors([point]), shapes.vectors(targets))
        )
        nearest = sorted((metres, key) for key, metres in enumerate(distances))[:3]
        expected += [
            (index, key, metres, rank) for rank, (metres, key) in enumerate(nearest, 1)
        ]
    input_dfs = create_points_df(spark, points, "p"), create_points_df(
        spark, targets, "t"
    )
    assert_rows_equal(
        proximity.find_nearest_targets(*input_dfs, 3, ["t"], targets_per_leaf=8),
        expected,
    )
    no_broadcast_df = proximity.find_nearest_targets(
        *input_dfs, 3, ["t"], broadcast_bytes=0
    )
    assert_rows_equal(no_broadcast_df, expected)


def test_cell_join_splits_hot_cell_across_partitions(spark, many_tasks):
    cell = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("cell")
    points = spark.range(90_000).select("id", cell)
    cells = spark.range(90_000).toDF("cell")
    joined = proximity._join_on_cells(points, cells, ["cell"], cells_are_small=False)
    assert joined.count() == 90_000 and max_partition_row_count(joined) < 20_000


def test_min_line_distances_match_brute_force(spark):
    rng = random.Random(12)
    lines = [
        [(-1, 0), (1, 0)],
        [(0, -1), (0, 1)],
        [(0, 1), (0, 1), (5, 5)],
        [(-90, 10), (80, 10)],
    ]
    lines += [
        [(179, 0), (-179, 0)],
        [(180, 0.5), (180, 3)],
        [(-179.5, -1), (-179.5, 1)],
    ]
    for centre in CENTRES:
        lines += [
            sorted(random_point_near(rng, centre, 0.05) for _ in range(n))
            for n in (2, 17, 60)
        ]
    wkts = [shapes.write_wkt(("LINESTRING", [line])) for line in lines]
    vectors = [shapes.vectors(shapes.read_wkt(wkt)[1][0]) for wkt in wkts]

    pairs = list(product(range(len(lines)), repeat=2))
    rows = [(i, j, wkts[i], wkts[j]) for i, j in pairs]
    rows += [
        (-1, 0, None, wkts[0]),
        (-1, 1, wkts[0], None),
        (-1, 2, "POINT(0.5 0)", wkts[0]),
    ]
    wkt_df = create_df(spark, rows, "i int, j int, a string, b string")
    parsed_df = wkt_df.withColumns(
        {column: geography.from_wkt(column) for column in "ab"}
    )
    expected = [(i, j, shapes.line_distance(vectors[i], vectors[j])) for i, j in pairs]
    expected += [(-1, 0, None), (-1, 1, None), (-1, 2, 0.0)]
    assert_rows_equal(proximity.compute_min_distances(parsed_df, "a", "b"), expected)


def test_equidistant_targets_are_ranked_by_id(spark):
    pole = create_points_df(spark, [(0.0, 90.0)], "p")
    ring = create_points_df(spark, [(lng * 17.3, 39.75) for lng in range(-10, 10)], "t")
    nearest = proximity.find_nearest_targets(pole, ring, 3, ["t"])
    assert_rows_equal(nearest.select("rank", "t"), [(1, 0), (2, 1), (3, 2)])
