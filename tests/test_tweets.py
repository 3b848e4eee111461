import hashlib
import json
from collections import defaultdict

import pytest

from lakeprep.plans import archive, tweets
from tests.brute_force import documents as plain
from tests.brute_force import shapes
from tests.helpers import assert_rows_equal, to_tuples, read_source_rows

# Synthetic payloads; most are intentionally malformed.
EDGE_CASE_JSON = [
    None,
    "",
    "null",
    "[1]",
    '{"id": 1} trailing',
    '{"id": 1, "id": 2, "entities": {"hashtags": [{"text": "twice"}]}}',
    '{"id": 9223372036854775807, "created_at": "Mon Feb 29 23:59:59 -0700 2024",'
    ' "user": {"name": "Zo\\u00eb"}, "entities": {"hashtags": [{"text": "a"}, {"text": "a"}]}}',
    '{"id": 9223372036854775808, "created_at": "Fri Feb 30 10:00:00 +0000 2024",'
    ' "entities": {"hashtags": [null, {"text": "b"}], "urls": [{"display_url": 5}, "x"]}}',
    '{"id": "007", "created_at": "2024-02-29 01:00:00.123456789+14:00", "user": {"name": 5},'
    ' "entities": {"hashtags": [{"text": ""}, {"Text": "c"}, {"text": "A"}]}}',
    '{"id": 7.0, "created_at": 5, "entities": {"hashtags": {"0": {"text": "d"}}, "urls": [[]]}}',
    '{"id": true, "entities": {"hashtags": "[{}]"}}',
    '{"entities": {"hashtags": null}}',
    '{"entities": null}',
]


@pytest.fixture(params=["sample", "odd texts"])
def tweets_dir(request, data_dir, datasets):
    if request.param == "sample":
        return data_dir
    return datasets(tweet_ingest=list(enumerate(EDGE_CASE_JSON)))


def parsed(source_dir):
    rows = read_source_rows(source_dir, "tweet_ingest")
    documents = {row["ingest_id"]: plain.strict_json(row["raw_status"]) for row in rows}
    return {
        ingest_id: tweet
        for ingest_id, tweet in documents.items()
        if tweet is not plain.INVALID
    }


@pytest.mark.parametrize(
    ("report", "view", "entity", "key"),
    [
        (tweets.normalize_hashtags, "hashtags_normalized", "hashtags", "text"),
        (tweets.normalize_urls, "urls_normalized", "urls", "display_url"),
    ],
)
def test_explodes_entities_into_rows(spark, tweets_dir, report, view, entity, key):
    expected = [
        (
            plain.string(tweet, "user", "name"),
            plain.integer(tweet, "id"),
            plain.string(item, key),
        )
        for tweet in parsed(tweets_dir).values()
        for item in plain.elements(tweet, "entities", entity)
    ]
    assert_rows_equal(report(spark, tweets_dir), expected)
    assert_rows_equal(spark.table(view), expected)

    source_ids = {
        row["ingest_id"] for row in read_source_rows(tweets_dir, "tweet_ingest")
    }
    unreadable_ids = {
        row.ingest_id for row in spark.table("unreadable_tweets").collect()
    }
    assert unreadable_ids == source_ids - set(parsed(tweets_dir))


def test_first_hashtags(spark, tweets_dir):
    first_hashtags = [
        (ingest_id, plain.string(tweet, "entities", "hashtags", 0, "text"))
        for ingest_id, tweet in parsed(tweets_dir).items()
    ]
    expected = [row for row in first_hashtags if row[1] is not None]
    assert_rows_equal(tweets.first_hashtags(spark, tweets_dir), expected)


def test_tweet_dates_are_sorted_nulls_last(spark, tweets_dir):
    dates = [
        (ingest_id, plain.parse_post_date(plain.string(tweet, "created_at")))
        for ingest_id, tweet in parsed(tweets_dir).items()
    ]
    expected = sorted(dates, key=lambda row: (row[1] is None, str(row[1]), row[0]))
    assert_rows_equal(tweets.tweet_dates(spark, tweets_dir), expected, ordered=True)


def test_entity_documents(spark, tweets_dir):
    documents = parsed(tweets_dir)
    raw_json_by_id = {
        row["ingest_id"]: row["raw_status"]
        for row in read_source_rows(tweets_dir, "tweet_ingest")
    }
    actual = to_tuples(tweets.tweet_entity_documents(spark, tweets_dir))
    assert sorted(row[0] for row in actual) == sorted(raw_json_by_id)
    for ingest_id, status, entities, hashtags, json_type, hashtag_count in actual:
        if ingest_id not in documents:
            assert status == (
                "missing" if raw_json_by_id[ingest_id] is None else "invalid"
            )
            assert (entities, hashtags, json_type, hashtag_count) == (None,) * 4
            continue
        expected_hashtags = plain.find(documents[ingest_id], "entities", "hashtags")
        decoded = [
            json.loads(text) if text else plain.ABSENT for text in (entities, hashtags)
        ]
        assert decoded == [
            plain.find(documents[ingest_id], "entities"),
            expected_hashtags,
        ]
        assert (status, json_type) == ("valid", plain.type_name(expected_hashtags))
        assert hashtag_count == (
            len(expected_hashtags) if isinstance(expected_hashtags, list) else None
        )


def test_daily_top_hashtags(spark, tweets_dir):
    ids_by_day_and_tag = defaultdict(lambda: defaultdict(set))
    for tweet in parsed(tweets_dir).values():
        day, tweet_id = plain.parse_post_date(
            plain.string(tweet, "created_at")
        ), plain.integer(tweet, "id")
        for hashtag in plain.elements(tweet, "entities", "hashtags"):
            if day and tweet_id is not None and plain.string(hashtag, "text"):
                ids_by_day_and_tag[day][hashtag["text"]].add(tweet_id)
    expected = [
        (day, rank, tag, len(ids_by_tag[tag]))
        for day, ids_by_tag in ids_by_day_and_tag.items()
        for rank, tag in enumerate(
            sorted(ids_by_tag, key=lambda tag: (-len(ids_by_tag[tag]), tag))[:10], 1
        )
    ]
    assert_rows_equal(tweets.daily_top_hashtags(spark, tweets_dir), expected)


def test_archive_round_trips_source_records(spark, data_dir, warehouse):
    archived_rows = (
        archive.build_archive_table(spark, data_dir, warehouse).toArrow().to_pylist()
    )
    items_by_key = {(row["origin"], row["item_id"]): row for row in archived_rows}
    features = read_source_rows(data_dir, "map_features")
    assert len(archived_rows) == len(features) + len(
        read_source_rows(data_dir, "tweet_ingest")
    )
    assert len(warehouse.table(archive.ARCHIVE_TABLE).state().schema) == 12

    for ingest_id, tweet in parsed(data_dir).items():
        item = items_by_key["tweet", ingest_id]
        assert json.loads(item["document"]) == tweet
        assert item["written_on"] == plain.parse_post_date(
            plain.string(tweet, "created_at")
        )
    for feature in features:
        item = items_by_key["map", feature["id"]]
        geometry = shapes.read_wkt(feature["coordinates"])
        assert item["shape"] == (geometry and shapes.write_wkt(geometry))
        assert json.loads(item["attributes"])["name"] == feature["name"]
        if geometry:
            digest = hashlib.md5(feature["coordinates"].encode()).digest()
            assert json.loads(item["fingerprint"]) == list(digest)
