"""Load and maintain a smoothie shop's fruit options and orders tables."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, when, zeroifnull

from lakeprep.operators.frames import register_view
from lakeprep.operators.skew import salted_join
from lakeprep.scratch import materialize
from lakeprep.sources.datasets import SCHEMAS, read_dataset
from lakeprep.sources.folders import Inbox
from lakeprep.sources.formats import Delimited
from lakeprep.sources.loads import LoadAbortedError, delimited_load
from lakeprep.tables.changes import (
    CURRENT_TIMESTAMP_SQL,
    DuplicateKeyError,
    add_column,
    insert,
    key_sequence,
    find_duplicate_keys,
    update_where,
)
from lakeprep.tables.schema import build_schema, first_validation_error
from lakeprep.tables.stored import StoredTable
from lakeprep.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

ORDERS_TABLE = "smoothies.orders"
REFUSED_TABLE = "smoothies.refused_orders"

CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)
CLOSING_TIME = datetime(2024, 4, 15, 12, tzinfo=UTC)

FRUIT_OPTIONS = delimited_load(
    "smoothies.fruit_options",
    "fruit/",
    Delimited("%", header_records=2, trim_spaces=True),
    "fruit_id bigint, fruit_name varchar(50)",
    file_order=["fruit_name", "fruit_id"],
)

# Search term overrides, keyed by menu name.
SEARCH_TERMS = {
    "Apples": "Apple",
    "Blueberries": "Blueberry",
    "Jack Fruit": "Jackfruit",
    "Raspberries": "Raspberry",
    "Strawberries": "Strawberry",
}

_ORDER_COLUMNS = """order_uid bigint, order_filled boolean, name_on_order varchar(100),
    ingredients varchar(200), order_ts timestamp"""
_ORDER_DEFAULTS = {"order_filled": "false", "order_ts": CURRENT_TIMESTAMP_SQL}


def load_fruit(uploads: Inbox, warehouse: Warehouse) -> StoredTable:
    """Load uploaded fruit files and purge those that loaded, keeping rejected ones for inspection."""
    return FRUIT_OPTIONS.run(uploads, warehouse, purge=True).table


def load_all_fruit(uploads: Inbox, warehouse: Warehouse) -> DataFrame | None:
    """Load all uploads atomically and purge them, or change nothing and return the rejected files."""
    try:
        FRUIT_OPTIONS.run(uploads, warehouse, abort_on_error=True, purge=True)
    except LoadAbortedError as exc:
        log.warning("no fruit was loaded because of %s", exc)
        return exc.rejected
    return None


def load_fruit_in_two_attempts(
    uploads: Inbox, quarantine: Inbox, warehouse: Warehouse
) -> DataFrame:
    """Run ``load_all_fruit``, move any rejected files to ``quarantine``, and retry.

    Returns one row per attempt and file, with the attempt's outcome, the file's location afterwards
    and its stored row count. Rejected files and reasons are registered as the ``aborting_files`` view.
    """
    files_df = uploads.files_at(FRUIT_OPTIONS.path).select("relative_path")

    def list_files(folder: Inbox, label: str) -> DataFrame:
        listing_df = folder.files_at(FRUIT_OPTIONS.path)
        return listing_df.select("relative_path", lit(label).alias(label))

    def build_report(attempt: int, rejected_df: DataFrame | None) -> DataFrame:
        row_counts_df = (
            FRUIT_OPTIONS.table(warehouse).read().groupBy("relative_path").count()
        )
        report_df = files_df
        for details_df in (
            list_files(uploads, "inbox"),
            list_files(quarantine, "set_aside"),
            row_counts_df,
        ):
            report_df = report_df.join(details_df, "relative_path", "left")
        return report_df.select(
            lit(attempt).alias("attempt"),
            "relative_path",
            lit("committed" if rejected_df is None else "aborted").alias("outcome"),
            coalesce("inbox", "set_aside", lit("purged")).alias("file_state"),
            zeroifnull("count").alias("rows_stored"),
        )

    rejected_df = load_all_fruit(uploads, warehouse)
    first_report_df = build_report(1, rejected_df)
    if rejected_df is not None:
        register_view(rejected_df.select("relative_path", "reason"), "aborting_files")
        quarantine.copy_from(uploads, rejected_df)
        uploads.purge(rejected_df)
    return first_report_df.union(build_report(2, load_all_fruit(uploads, warehouse)))


def set_search_terms(
    fruit_table: StoredTable, overrides: Mapping[str, str] = SEARCH_TERMS
) -> None:
    """Set each fruit's ``search_on`` to its entry in ``overrides``, defaulting to its name."""
    if "search_on" not in fruit_table.state().schema.names:
        add_column(fruit_table, "search_on varchar(100)")
    search_term = fruit_name = col("fruit_name")
    for menu_name, override in overrides.items():
        search_term = when(fruit_name == menu_name, override).otherwise(search_term)
    update_where(
        fruit_table,
        {"search_on": search_term},
        ~col("search_on").eqNullSafe(search_term),
    )


def submit_orders(
    warehouse: Warehouse,
    batch_df: DataFrame,
    clock: datetime | None = None,
    batch_id: int | None = None,
) -> None:
    """Insert valid orders and append rejected ones, unchanged, to ``REFUSED_TABLE``.

    An order is rejected as ``too_long``, or as ``duplicate_key`` if it shares its key with another
    submitted or stored order. A null key, filled flag or timestamp is treated as omitted and gets
    the column default.

    Both tables commit the increasing ``batch_id`` with their rows, so replaying a batch is
    idempotent. It defaults to the last completed ID plus one, so a call after a failure retries
    the failed batch.
    """
    orders_table = warehouse.table(ORDERS_TABLE)
    if not orders_table.exists():
        sequence_start = batch_df.agg(coalesce(F.max("order_uid") + 1, lit(1))).first()[
            0
        ]
        schema = build_schema(_ORDER_COLUMNS, _ORDER_DEFAULTS, unique=["order_uid"])
        orders_table.create(
            schema, properties=key_sequence("order_uid", sequence_start)
        )
    rejects_table = warehouse.table(REFUSED_TABLE)
    rejects_table.create(
        f"{SCHEMAS['smoothie_orders']}, status string", if_exists="keep"
    )

    last_orders_batch, last_rejects_batch = (
        t.state().properties.get("batch_id", -1) for t in (orders_table, rejects_table)
    )
    batch_id = last_orders_batch + 1 if batch_id is None else batch_id
    if batch_id <= last_orders_batch:
        return

    duplicate_keys_df = find_duplicate_keys(orders_table.read(), batch_df, "order_uid")
    is_too_long = first_validation_error(
        batch_df, orders_table.state().schema
    ).isNotNull()
    status = when(is_too_long, "too_long").when(
        col("new_rows").isNotNull(), "duplicate_key"
    )
    validated_df = salted_join(batch_df, duplicate_keys_df, ["order_uid"], "left")
    validated_df = materialize(
        validated_df.select(*batch_df.columns, status.alias("status"))
    )

    # Write rejected rows first: until the orders table changes, a retry validates identically.
    if batch_id > last_rejects_batch:
        rejects_table.marked({"batch_id": batch_id}).append(
            validated_df.filter(col("status").isNotNull())
        )
    sequence_order_cols = ("order_ts", "name_on_order", "ingredients", "order_filled")
    insert(
        orders_table.marked({"batch_id": batch_id}),
        validated_df.filter(col("status").isNull()).drop("status"),
        order=[asc_nulls_last(name) for name in sequence_order_cols],
        null_means_omitted=True,
        clock=clock,
    )


def insert_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: datetime = CLOSING_TIME,
) -> DataFrame:
    """Submit all orders and return the inserted and rejected rows with their ``status``."""
    warehouse = warehouse or Warehouse.temporary(spark)
    submit_orders(warehouse, read_dataset(spark, data_dir, "smoothie_orders"), clock)
    inserted_df = (
        warehouse.table(ORDERS_TABLE).read().withColumn("status", lit("inserted"))
    )
    return inserted_df.union(warehouse.table(REFUSED_TABLE).read())


def upgrade_orders(orders_table: StoredTable) -> None:
    """Migrate a table of ingredients and names by adding a filled flag and a unique key.

    Orders that predate name collection have already been served, so they are backfilled as filled.
    """
    add_column(orders_table, "order_filled boolean", default="false")
    update_where(
        orders_table, {"order_filled": lit(True)}, col("name_on_order").isNull()
    )
    add_column(orders_table, "order_uid bigint", sequence=(1, 1), unique=True)


def evolve_orders_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the orders table with only ingredients and names, then migrate its schema."""
    orders_df = read_dataset(spark, data_dir, "smoothie_orders").select(
        "ingredients", "name_on_order"
    )
    orders_table = (
        (warehouse or Warehouse.temporary(spark))
        .table(ORDERS_TABLE)
        .create(orders_df.schema, orders_df)
    )
    upgrade_orders(orders_table)
    return orders_table.read()


def order_key_violations(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Store orders before ``cutoff``, try to insert the rest, and return unique key violations."""
    orders_df = read_dataset(spark, data_dir, "smoothie_orders")
    is_before_cutoff = (col("order_ts") < cutoff).eqNullSafe(True)
    orders_table = (warehouse or Warehouse.temporary(spark)).table(ORDERS_TABLE)
    orders_table.create(
        build_schema(orders_df.schema, unique=["order_uid"]),
        orders_df.filter(is_before_cutoff),
    )
    try:
        insert(orders_table, orders_df.filter(~is_before_cutoff))
    except DuplicateKeyError as exc:
        return exc.violations
    empty_df = orders_df.filter(lit(False))
    return find_duplicate_keys(empty_df, empty_df, "order_uid")


# Equivalent DuckDB queries, used to cross-check the results.

INSERTED_ORDERS_SQL = """
    WITH judged AS (
        SELECT *, CASE WHEN length(name_on_order) > 100 OR length(ingredients) > 200 THEN 'too_long'
            WHEN count(order_uid) OVER (PARTITION BY order_uid) > 1 THEN 'duplicate_key'
            ELSE 'inserted' END AS status
        FROM smoothie_orders),
    filled AS (
        SELECT * REPLACE (coalesce(order_filled, false) AS order_filled,
            coalesce(order_ts, TIMESTAMPTZ '2024-04-15 12:00:00+00') AS order_ts)
        FROM judged WHERE status = 'inserted')
    SELECT * FROM judged WHERE status <> 'inserted'
    UNION ALL
    SELECT * REPLACE (coalesce(order_uid, (SELECT coalesce(max(order_uid), 0) FROM smoothie_orders)
        + row_number() OVER (PARTITION BY order_uid
            ORDER BY order_ts, name_on_order, ingredients, order_filled)) AS order_uid)
    FROM filled"""

ORDER_KEY_VIOLATIONS_SQL = """
    SELECT order_uid,
        count(*) FILTER (order_ts < TIMESTAMPTZ '2024-04-01 00:00:00+00') AS stored_rows,
        count(*) - stored_rows AS new_rows
    FROM smoothie_orders WHERE order_uid IS NOT NULL GROUP BY order_uid HAVING count(*) > 1"""
