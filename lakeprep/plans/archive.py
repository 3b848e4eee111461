"""An archive table of map features and tweets that uses every column type the library supports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    conv,
    lit,
    md5,
    regexp_extract_all,
    struct,
    to_json,
    to_variant_object,
    transform,
)

from lakeprep.functions import geography as geo
from lakeprep.functions.documents import extract_array, extract_object, string_at
from lakeprep.functions.temporal import parse_post_timestamp, parse_zoned_timestamp
from lakeprep.plans.maps import features, with_shapes
from lakeprep.plans.tweets import parse_deliveries
from lakeprep.tables.changes import insert
from lakeprep.tables.schema import build_schema
from lakeprep.tables.warehouse import Warehouse

ARCHIVE_TABLE = "archive.items"
ARCHIVE_COLUMNS = f"""
    item_id decimal(38,0), origin varchar(10), is_valid boolean, length_m double, written_on date,
    written_at struct<ts: timestamp, offset_minutes: int>, document variant,
    hashtags array<variant>, attributes map<string, variant>, shape {geo.GEOGRAPHY_TYPE},
    envelope {geo.GEOGRAPHY_TYPE}, fingerprint array<int>"""

_FINGERPRINT_BYTES = 16


def _fingerprint(text_col: str) -> Column:
    """Return the MD5 digest of a string column as a vector of byte values."""
    hex_bytes = regexp_extract_all(md5(text_col), lit("(..)"))
    return transform(hex_bytes, lambda hex_byte: conv(hex_byte, 16, 10).cast("int"))


def _features_to_items(df: DataFrame) -> DataFrame:
    tags = struct("layer", "name", "amenity", "cuisine", "shop", "addr_street")
    return with_shapes(df).select(
        col("id").alias("item_id"),
        lit("map").alias("origin"),
        col("shape").isNotNull().alias("is_valid"),
        geo.length("shape").alias("length_m"),
        extract_object(to_variant_object(tags)).alias("attributes"),
        "shape",
        geo.make_rectangle(*geo.bounds("shape")).alias("envelope"),
        _fingerprint("coordinates").alias("fingerprint"),
    )


def _tweets_to_items(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn(
        "created_at", string_at("tweet", "$.created_at")
    ).select(
        col("ingest_id").alias("item_id"),
        lit("tweet").alias("origin"),
        col("tweet").isNotNull().alias("is_valid"),
        parse_post_timestamp("created_at").cast("date").alias("written_on"),
        parse_zoned_timestamp("created_at").alias("written_at"),
        col("tweet").alias("document"),
        extract_array("tweet", "$.entities.hashtags").alias("hashtags"),
        extract_object("tweet", "$.user").alias("attributes"),
        _fingerprint("raw_status").alias("fingerprint"),
    )


def build_archive_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Archive all features and tweets, and read them back with nested columns as JSON or WKT."""
    table = (warehouse or Warehouse.temporary(spark)).table(ARCHIVE_TABLE)
    schema = build_schema(
        ARCHIVE_COLUMNS, vector_sizes={"fingerprint": _FINGERPRINT_BYTES}
    )
    table.create(schema, if_exists="replace")
    feature_items = _features_to_items(features(spark, data_dir))
    tweet_items = _tweets_to_items(parse_deliveries(spark, data_dir))
    insert(table, feature_items.unionByName(tweet_items, allowMissingColumns=True))

    nested_cols = ("written_at", "document", "hashtags", "attributes", "fingerprint")
    json_cols = {name: to_json(name, {"timeZone": "UTC"}) for name in nested_cols}
    wkt_cols = {name: geo.to_wkt(name) for name in ("shape", "envelope")}
    return table.read().withColumns(json_cols | wkt_cols)
