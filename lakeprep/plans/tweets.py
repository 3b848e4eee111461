"""Flatten nested tweet JSON into hashtag, URL and date tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    lit,
    when,
)

from lakeprep.functions.documents import (
    extract_array,
    integer_at,
    to_json_text,
    json_type,
    parse_json_strict,
    string_at,
    extract_value,
)
from lakeprep.functions.temporal import parse_post_timestamp
from lakeprep.operators.frames import (
    register_view,
    repartition_for_parallelism,
    with_computed_column,
)
from lakeprep.operators.ordering import sort_computed, top_per_group
from lakeprep.sources.datasets import read_dataset
from lakeprep.sources.folders import Folder
from lakeprep.sources.loads import document_load
from lakeprep.tables.warehouse import Warehouse

TWEET_FILES = document_load("social.tweets", "tweets/", "tweet")

_HASHTAGS = "$.entities.hashtags"
_URLS = "$.entities.urls"


def parse_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ingested record's JSON into a ``tweet`` column, which is null if parsing fails."""
    raw_df = repartition_for_parallelism(
        read_dataset(spark, data_dir, "tweet_ingest"), "ingest_id"
    )
    return with_computed_column(raw_df, "tweet", parse_json_strict("raw_status"))


def read_valid_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successfully parsed tweets and register the rest as the view ``unreadable_tweets``."""
    parsed_df = parse_deliveries(spark, data_dir)
    is_valid = col("tweet").isNotNull()
    invalid_df = (
        parsed_df.filter(~is_valid).withColumn("status", _parse_status()).drop("tweet")
    )
    register_view(invalid_df, "unreadable_tweets")
    return parsed_df.filter(is_valid)


def _parse_status() -> Column:
    is_missing = col("raw_status").isNull()
    is_invalid = col("tweet").isNull()
    return when(is_missing, "missing").when(is_invalid, "invalid").otherwise("valid")


def _identity_columns() -> dict[str, Column]:
    return {
        "tweet_id": integer_at("tweet", "$.id"),
        "user_name": string_at("tweet", "$.user.name"),
    }


def _with_created_date(tweets_df: DataFrame) -> DataFrame:
    created_at_df = tweets_df.withColumn(
        "created_at", string_at("tweet", "$.created_at")
    )
    return created_at_df.withColumn(
        "created_date", parse_post_timestamp("created_at").cast("date")
    )


def _explode_entities(
    tweets_df: DataFrame, json_path: str, field: str, output_col: str
) -> DataFrame:
    return (
        tweets_df.withColumns(_identity_columns())
        .withColumn("entity", explode(extract_array("tweet", json_path)))
        .withColumn(output_col, string_at("entity", f"$.{field}"))
    )


def explode_hashtags(tweets_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each tweet's hashtag array into one row per element."""
    hashtags_df = _explode_entities(tweets_df, _HASHTAGS, "text", "hashtag_used")
    return hashtags_df.select("user_name", "tweet_id", "hashtag_used", *extra_cols)


def explode_urls(tweets_df: DataFrame) -> DataFrame:
    """Explode each tweet's URL array into one row per element."""
    urls_df = _explode_entities(tweets_df, _URLS, "display_url", "url_used")
    return urls_df.select("user_name", "tweet_id", "url_used")


def load_tweets(folder: Folder, warehouse: Warehouse) -> DataFrame:
    """Load tweet files, register the hashtag and URL views, and return per-tweet counts of both."""
    tweets_df = TWEET_FILES.run(folder, warehouse).table.read()
    register_view(explode_hashtags(tweets_df), "hashtags_normalized")
    register_view(explode_urls(tweets_df), "urls_normalized")
    entity_counts = {
        name: coalesce(array_size(extract_array("tweet", json_path)), lit(0)).cast(
            "bigint"
        )
        for name, json_path in (("hashtags", _HASHTAGS), ("urls", _URLS))
    }
    return tweets_df.withColumns({**_identity_columns(), **entity_counts}).drop("tweet")


def normalize_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``hashtags_normalized``, with one row per ingested tweet and hashtag."""
    return register_view(
        explode_hashtags(read_valid_tweets(spark, data_dir)), "hashtags_normalized"
    )


def normalize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``urls_normalized``, with one row per ingested tweet and URL."""
    return register_view(
        explode_urls(read_valid_tweets(spark, data_dir)), "urls_normalized"
    )


def first_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each tweet's first hashtag, dropping tweets without one."""
    first_hashtag = string_at("tweet", f"{_HASHTAGS}[0].text").alias("first_hashtag")
    return (
        read_valid_tweets(spark, data_dir).select("ingest_id", first_hashtag).dropna()
    )


def tweet_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's date as written, in ascending order with unparseable dates last."""
    dates_df = _with_created_date(read_valid_tweets(spark, data_dir)).select(
        "ingest_id", "created_date"
    )
    return sort_computed(dates_df, asc_nulls_last("created_date"), "ingest_id")


def tweet_entity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingested record's parse status, with its entities and hashtags as JSON text."""
    hashtags = extract_value("tweet", _HASHTAGS)
    hashtags_type = coalesce(json_type(hashtags), lit("absent"))
    return parse_deliveries(spark, data_dir).select(
        "ingest_id",
        _parse_status().alias("status"),
        to_json_text(extract_value("tweet", "$.entities")).alias("entities_json"),
        to_json_text(hashtags).alias("hashtags_json"),
        when(col("tweet").isNotNull(), hashtags_type).alias("hashtags_type"),
        array_size(extract_array("tweet", _HASHTAGS)).alias("hashtag_count"),
    )


def daily_top_hashtags(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each day's top hashtags by distinct tweet count, breaking ties lexicographically."""
    hashtags_df = explode_hashtags(
        _with_created_date(read_valid_tweets(spark, data_dir)), "created_date"
    )
    counts_df = (
        hashtags_df.filter(col("hashtag_used") != "")
        .groupBy("created_date", "hashtag_used")
        .agg(count_distinct("tweet_id").alias("tweets"))
        .filter(col("created_date").isNotNull() & (col("tweets") > 0))
    )
    sort_keys = [desc("tweets"), "hashtag_used"]
    ranked_df = top_per_group(
        counts_df, ["created_date"], sort_keys, top_n, "hashtag_rank"
    )
    return ranked_df.select("created_date", "hashtag_rank", "hashtag_used", "tweets")
