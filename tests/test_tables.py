from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import col, desc, length, lit, raise_error, upper

from lakeprep.tables import changes, merges
from lakeprep.tables.schema import build_schema
from lakeprep.tables.warehouse import audit_namespaces, audit_tables
from tests.helpers import assert_rows_equal, create_df, utc

SCHEMA = "k int, day date, v varchar(3)"
MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
INITIAL_ROWS = [
    (1, MARCH, "a"),
    (1, MARCH, "a"),
    (2, APRIL, "b"),
    (None, APRIL, "c"),
    (3, None, None),
]
KEY_COLUMNS = ["k", "day"]


@pytest.fixture
def batch(spark):
    return lambda *rows: create_df(spark, rows, "k int, day date, v string")


@pytest.fixture
def table(warehouse, batch):
    return warehouse.table("shop.stock").create(
        SCHEMA, batch(*INITIAL_ROWS), time_column="day"
    )


def list_march_files(table):
    return sorted(path for path in table.read().inputFiles() if "2024-02-26" in path)


def test_create_respects_if_exists_mode(table, batch):
    with pytest.raises(FileExistsError):
        table.create("other int")
    assert_rows_equal(table.create("other int", if_exists="keep").read(), INITIAL_ROWS)
    assert table.create("other int", if_exists="replace").read().columns == ["other"]
    assert table.read().isEmpty()


def test_snapshot_and_copy_are_isolated_from_later_writes(warehouse, table):
    snapshot_df = table.read()
    copy = table.copy_to(warehouse.table("shop.backup"))
    assert all("/shop/backup/" in path for path in copy.read().inputFiles())
    changes.update_where(table, {"v": lit("new")})
    table.truncate()
    assert_rows_equal(snapshot_df, INITIAL_ROWS)
    assert_rows_equal(copy.read(), INITIAL_ROWS)
    assert changes.delete_where(copy, col("k") == 1) == 2
    assert_rows_equal(copy.read(), INITIAL_ROWS[2:])
    with pytest.raises(FileExistsError):
        table.copy_to(copy)


def test_updates_and_merges_enforce_unique_constraint(warehouse, batch):
    existing_rows = [(1, MARCH, "a"), (2, APRIL, "b")]
    conflicting_df = batch((3, APRIL, "a"))
    schema = build_schema(SCHEMA, unique=["v"])
    table = warehouse.table("shop.codes").create(
        schema, batch(*existing_rows), time_column="day"
    )
    for change in (
        lambda: changes.update_where(table, {"v": lit("x")}),
        lambda: changes.update_where(table, {"v": lit("a")}, col("k") == 2),
        lambda: merges.merge_update(
            table, batch(existing_rows[1]), KEY_COLUMNS, {"v": lit("a")}
        ),
        lambda: merges.merge_insert(table, conflicting_df, KEY_COLUMNS),
        lambda: merges.merge_first_arrivals(table, conflicting_df, ["k"], "day"),
        lambda: merges.upsert(table, conflicting_df, KEY_COLUMNS, ["v"]),
    ):
        with pytest.raises(changes.DuplicateKeyError):
            change()
    assert table.version() == 1

    merges.upsert(table, batch((1, MARCH, "b"), (2, APRIL, "a")), KEY_COLUMNS, ["v"])
    changes.update_where(table, {"v": upper("v")})
    assert_rows_equal(table.read(), [(1, MARCH, "B"), (2, APRIL, "A")])


def test_merge_prunes_partitions_not_in_batch(warehouse, batch):
    df = batch((1, MARCH, "a"), (2, date(2024, 3, 2), "b"))
    table = warehouse.table("shop.daily").create(
        SCHEMA, df, time_column="day", period="day"
    )
    (pruned_file,) = [
        path for path in table.read().inputFiles() if "2024-03-02" in path
    ]
    # Corrupt the file so the merge fails if it reads this partition.
    Path(unquote(urlparse(pruned_file).path)).write_bytes(b"no Parquet")
    assert (
        merges.merge_insert(
            table, batch((1, MARCH, "x"), (5, MARCH, "y")), KEY_COLUMNS
        ).inserted
        == 1
    )


def test_compacts_only_fragmented_partitions(table, batch):
    march_files = list_march_files(table)
    new_rows = [(n, APRIL, "new") for n in range(3)]
    for row in new_rows:
        table.append(batch(row))
    table.compact_crowded(most_folders=3)
    assert list_march_files(table) == march_files and len(table.state().folders) == 3
    assert_rows_equal(table.read(), INITIAL_ROWS + new_rows)


def test_update_and_delete_skip_null_conditions_and_unaffected_partitions(table):
    march_files = list_march_files(table)
    assignments = {"v": col("k").cast("string"), "k": length("v")}
    assert changes.update_where(table, assignments, col("k") == 2) == 1
    assert changes.delete_where(table, col("k") > 2) == 1
    version = table.version()
    assert changes.delete_where(table, col("k") > 2) == 0 and table.version() == version
    assert_rows_equal(
        table.read(), [*INITIAL_ROWS[:2], (1, APRIL, "2"), INITIAL_ROWS[3]]
    )
    assert (
        march_files
        and list_march_files(table) == march_files
        and table.state().row_count == 4
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda table, df: changes.insert(table, df),
        lambda table, df: changes.update_where(table, {"v": lit("long")}),
        lambda table, df: changes.delete_where(
            table, raise_error("does not fit").isNull()
        ),
        lambda table, df: changes.add_column(table, "w varchar(1)", default="'long'"),
        lambda table, df: merges.merge_insert(table, df, KEY_COLUMNS),
        lambda table, df: merges.merge_update(table, df, KEY_COLUMNS, {"v": col("v")}),
        lambda table, df: merges.upsert(table, df, KEY_COLUMNS, ["v"]),
    ],
    ids=[
        "insert",
        "update",
        "delete",
        "add column",
        "merge insert",
        "merge update",
        "upsert",
    ],
)
def test_failed_write_leaves_table_unchanged(table, batch, change):
    state = table.state()
    with pytest.raises(Exception, match="does not fit"):
        change(table, batch((8, MARCH, "ok"), (9, MARCH, "long"), (2, APRIL, "long")))
    assert table.state() == state
    assert_rows_equal(table.read(), INITIAL_ROWS)


def test_rewrite_fails_on_concurrent_modification(table):
    folders = table.state().folders
    table.compact()
    with pytest.raises(RuntimeError, match="another writer"):
        table.rewrite(table.read(folders), folders)
    assert_rows_equal(table.read(), INITIAL_ROWS)


def test_declared_types_are_enforced(spark, warehouse):
    schema = build_schema(
        "price decimal(3,1), vector array<int>", vector_sizes={"vector": 2}
    )
    table = warehouse.table("shop.typed").create(schema)
    changes.insert_by_position(table, spark.sql("SELECT '12.25', array(1L, 2L)"))
    for values in (
        "100, array(1, 2)",
        "'x', array(1, 2)",
        "1, array(1)",
        "1, array(1, NULL)",
    ):
        with pytest.raises(Exception, match="does not fit"):
            changes.insert_by_position(table, spark.sql(f"SELECT {values}"))
    with pytest.raises(ValueError, match="no columns"):
        changes.insert(table, spark.range(1))
    assert_rows_equal(table.read(), [(Decimal("12.3"), [1, 2])])


def test_defaults_fill_omitted_columns_but_not_nulls(spark, warehouse):
    schema = build_schema(
        "n int, done boolean, at timestamp",
        {"done": "false", "at": changes.CURRENT_TIMESTAMP_SQL},
    )
    table = warehouse.table("shop.jobs").create(schema)
    noon = utc("2024-04-15 12:00")
    changes.insert(table, spark.sql("SELECT 1 AS n"), clock=noon)
    changes.insert(table, spark.sql("SELECT 2 AS n, NULL AS done, NULL AS at"))
    assert_rows_equal(table.read(), [(1, False, noon), (2, None, None)])


def test_sequence_persists_across_restarts_deletes_and_truncation(spark, warehouse):
    def insert(*names):
        df = create_df(spark, [(name,) for name in names], "name string")
        changes.insert(warehouse.table("shop.people"), df, order=["name"])

    sequence = changes.key_sequence("id", start=10, step=5)
    table = warehouse.table("shop.people").create(
        "id bigint, name string", properties=sequence
    )
    insert("b", "a")
    changes.delete_where(table, col("id") == 15)
    insert()
    insert("c")
    assert_rows_equal(table.read(), [(10, "a"), (20, "c")])
    table.truncate()
    insert("d")
    assert_rows_equal(table.read(), [(25, "d")])


def test_added_columns_are_populated_for_existing_and_new_rows(spark, table, batch):
    files = table.read().inputFiles()
    changes.add_column(table, "note string")
    changes.add_column(table, "done boolean", default="false")
    assert sorted(table.read().inputFiles()) == sorted(files)
    changes.add_column(table, "id bigint", sequence=(1, 1), unique=True)
    changes.insert(table, batch((7, MARCH, "z")))
    assert_rows_equal(
        table.read().select("note", "done", "id"),
        [(None, False, n) for n in range(1, 7)],
    )

    with pytest.raises(changes.DuplicateKeyError) as exc_info:
        changes.insert(
            table,
            create_df(spark, [(6,), (9,), (9,), (None,), (None,), (8,)], "id bigint"),
        )
    assert_rows_equal(exc_info.value.violations, [(6, 1, 1), (9, 0, 2)])
    assert table.read().count() == 6
    with pytest.raises(ValueError, match="already has"):
        changes.add_column(table, "NOTE int")


def test_filters_match_default_values_of_added_columns(spark, table):
    changes.add_column(table, "since date", default="'2024-03-01'")
    changes.add_column(table, "grade int", default="7")
    changes.insert(table, spark.sql("SELECT NULL AS grade"))
    assert table.read().filter(col("since") == MARCH).count() == 6
    assert table.read().filter("grade = 7").count() == 5
    assert changes.delete_where(table, col("grade").isNull()) == 1


def test_merge_insert_keeps_source_duplicates_and_never_matches_null_keys(
    table, batch, many_tasks
):
    new_rows = [(1, APRIL, "n")] * 2
    null_key_rows = INITIAL_ROWS[3:]
    source = batch((1, MARCH, "old"), *new_rows, *null_key_rows)
    assert merges.merge_insert(table, source, KEY_COLUMNS) == merges.MergeReport(5, 9)
    assert merges.merge_insert(table, source, KEY_COLUMNS).inserted == 2
    assert_rows_equal(table.read(), INITIAL_ROWS + new_rows + null_key_rows * 2)


def test_daily_partitioned_table_supports_pruning_and_upsert(warehouse, batch):
    rows = [(1, MARCH, "a"), (1, date(2024, 3, 2), "b"), (1, None, "c")]
    table = warehouse.table("a.b").create(
        SCHEMA, batch(*rows), time_column="day", period="day"
    )
    assert_rows_equal(table.read(table.folders_for(batch(rows[0]))), rows[:1])
    assert_rows_equal(table.read(table.folders_from(date(2024, 3, 2))), rows[1:])
    assert merges.upsert(table, batch((1, MARCH, "z")), KEY_COLUMNS, ["v"]).updated == 1
    assert_rows_equal(table.read(), [(1, MARCH, "z"), *rows[1:]])


def test_merge_update_rejects_only_conflicting_source_matches(table, batch):
    march_files = list_march_files(table)
    source = batch(
        *[(2, APRIL, None)] * 2, (None, APRIL, "x"), (9, MARCH, "y"), (9, MARCH, "z")
    )
    assert merges.merge_update(table, source, KEY_COLUMNS, {"v": col("v")}).updated == 1
    assert_rows_equal(
        table.read(), [*INITIAL_ROWS[:2], (2, APRIL, None), *INITIAL_ROWS[3:]]
    )
    assert list_march_files(table) == march_files
    with pytest.raises(merges.AmbiguousMergeError):
        merges.merge_update(
            table,
            batch((2, APRIL, "y"), (2, APRIL, None)),
            KEY_COLUMNS,
            {"v": col("v")},
        )


def test_merge_scans_all_partitions_when_key_omits_time_column(table, batch):
    assert merges.merge_insert(table, batch((2, MARCH, "x")), ["k"]).inserted == 0
    assert merges.upsert(
        table, batch((2, MARCH, "x")), ["k"], ["v"]
    ) == merges.MergeReport(5, 5, 1)


def test_upsert_deduplicates_by_sort_order_and_is_idempotent(table, batch):
    march_files = list_march_files(table)
    source = batch((2, APRIL, "x"), (2, APRIL, "y"), (4, APRIL, "z"))
    assert merges.upsert(table, source, KEY_COLUMNS, [desc("v")]) == merges.MergeReport(
        5, 6, 1
    )
    assert merges.upsert(table, source, KEY_COLUMNS, [desc("v")]) == merges.MergeReport(
        6, 6, 2
    )
    assert_rows_equal(
        table.read(),
        [*INITIAL_ROWS[:2], *INITIAL_ROWS[3:], (2, APRIL, "y"), (4, APRIL, "z")],
    )
    assert list_march_files(table) == march_files


@pytest.mark.parametrize("batch_size", [2, 3, 7])
def test_merge_first_arrivals_is_independent_of_batch_boundaries(
    warehouse, batch, batch_size
):
    arrivals = [(1, "t1"), (None, "t1"), (1, "t1"), (2, "t2"), (None, "t2")]
    expected = [(key, MARCH, arrival) for key, arrival in arrivals]
    rows = [*expected, (1, MARCH, "t3"), (2, MARCH, "t3")]
    table = warehouse.table("shop.first").create(SCHEMA, time_column="day")
    for start in range(0, len(rows), batch_size):
        merges.merge_first_arrivals(
            table, batch(*rows[start : start + batch_size]), KEY_COLUMNS, "v"
        )
    assert_rows_equal(table.read(), expected)


def test_table_and_namespace_audits(warehouse, table):
    assert (
        warehouse.table_names() == ["shop.stock"]
        and warehouse.table("SHOP.Stock").exists()
    )
    assert_rows_equal(
        audit_tables(warehouse, {"shop.stock": 5}), [("shop.stock", True, 5, 5, True)]
    )
    audit = audit_tables(warehouse, {"shop.stock": 4, "farm.hens": 0})
    assert_rows_equal(
        audit, [("shop.stock", True, 5, 4, False), ("farm.hens", False, None, 0, False)]
    )
    namespaces = [("farm", True, False), ("shop", False, True)]
    assert_rows_equal(audit_namespaces(warehouse, {"farm"}), namespaces)
    with pytest.raises(ValueError, match="namespace.table"):
        warehouse.table("../outside")
