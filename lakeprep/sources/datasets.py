"""Source tables for the jobs, each a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from lakeprep import paths

SCHEMAS = {
    "game_logs": """
        log_file_name string, log_file_row_id bigint, load_ltz timestamp,
        datetime_iso8601 timestamp_ntz, user_event string, user_login string, ip_address string""",
    "ip_ranges": """
        start_ip string, end_ip string, start_ip_int bigint, end_ip_int bigint, join_key bigint,
        city string, region string, country string, timezone string""",
    "tweet_ingest": "ingest_id bigint, raw_status string",
    "trail_points": """
        sequence_1 bigint, trail_name string, latitude double, longitude double,
        sequence_2 bigint, elevation double""",
    "map_features": """
        id bigint, layer string, name string, amenity string, cuisine string, shop string,
        addr_street string, coordinates string""",
    "way_pairs": "pair_id bigint, id_1 bigint, id_2 bigint",
    "sweatsuits": "color_or_style string, file_name string, price decimal(5,2)",
    "smoothie_orders": """
        order_uid bigint, order_filled boolean, name_on_order string, ingredients string,
        order_ts timestamp""",
    "books": "book_uid bigint, title string, year_published decimal(4,0)",
    "authors": "author_uid bigint, first_name string, middle_name string, last_name string",
    "book_to_author": "book_uid bigint, author_uid bigint",
    "customer": "c_custkey bigint, c_mktsegment string",
    "nation": "n_nationkey bigint, n_name string, n_regionkey bigint",
    "region": "r_regionkey bigint, r_name string",
}


def read_parquet(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read Parquet from ``location`` with the declared schema for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(paths.escape_glob(location))


def read_dataset(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table from the data folder."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", table_name)
