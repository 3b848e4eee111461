import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lakeprep.llm.documents import read_table
from lakeprep.llm.queries import toxicity_scores
from lakeprep.llm.toxicity import (
    SubwordModel,
    drop_toxic,
    train_toxicity,
    with_toxicity,
)
from lakeprep.llm.training import to_binary_labels, held_out, sample_texts
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults used as test data.
TOXIC_WORDS = ["grumblefart", "dunderhead", "snotwhistle"]


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    is_toxic = np.arange(300) % 4 == 0
    texts = [
        f"{generate_text(rng, 60)} {rng.choice(TOXIC_WORDS) * bool(flag)}"
        for flag in is_toxic
    ]
    return SubwordModel.fit(pa.array(texts), is_toxic.astype(int))


def test_detects_unseen_misspellings_of_toxic_words(model, dice):
    words = ["GRUMBLEFART!", "grumblefaart", "dunderheads", "sn0twhistle", "flower", ""]
    scores = model.predict(
        pa.array([f"{generate_text(dice, 40)} {word}" for word in words])
    ).to_pylist()
    assert [score >= 0.3 for score in scores] == [True] * 4 + [False] * 2


def test_detects_toxicity_at_end_of_long_text(model, dice):
    clean_text = generate_text(dice, 40_000)
    scores = model.predict(
        pa.array([clean_text, clean_text + " dunderhead" * 800])
    ).to_pylist()
    assert scores[0] < 0.3 < scores[1]


def test_learns_toxic_word_from_few_labelled_examples(dice):
    texts = [generate_text(dice, 100) for _ in range(200)]
    for i in range(40):
        texts[i] += f" {TOXIC_WORDS[i < 2]}" * 3
    model = SubwordModel.fit(pa.array(texts), (np.arange(200) < 40).astype(int))
    unseen_texts = [
        generate_text(dice, 100) + f" {word}" * 3
        for word in (*TOXIC_WORDS[:2], "flower")
    ]
    assert (model.predict(pa.array(unseen_texts)).to_numpy() >= 0.3).tolist() == [
        True,
        True,
        False,
    ]


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [(n, f"{n % 150:010}") for n in range(300)] + [(1, "x" * 500)]
    )
    row_limited_sample = sample_texts(docs_df, 20, 400)
    assert len(row_limited_sample) == len(set(row_limited_sample["text"])) == 20
    assert row_limited_sample == sample_texts(docs_df.repartition(7), 20, 400)
    assert len(sample_texts(docs_df, 20, 55)) == 5


def test_drops_null_conflicting_and_duplicate_labels(spark):
    labels_df = create_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 0)],
        LABELS_SCHEMA,
    )
    assert_rows_equal(to_binary_labels(labels_df, "toxic"), [(1, 1), (4, 0)])


def test_handles_edge_cases_and_empty_input(spark, model, odd_docs, no_docs):
    scored_df = with_toxicity(odd_docs, model)
    assert scored_df.columns == drop_toxic(odd_docs, model).columns == odd_docs.columns
    assert scored_df.filter("toxicity BETWEEN 0 AND 0.3").count() == len(
        make_edge_case_rows()
    )
    assert with_toxicity(no_docs, model).collect() == []

    for labels in (
        [],
        [(1, 0), (8, 0)],
        [(1, 1), (2, 0), (6, 1), (8, 0), (9, 0), (10, None)],
    ):
        trained_model = train_toxicity(
            odd_docs, create_df(spark, labels, LABELS_SCHEMA)
        )
        assert drop_toxic(odd_docs, trained_model).filter("doc_id = 8").count() == 2


def test_predicts_held_out_labels_without_leakage(spark, larger_data_dir, tmp_path):
    scores_df = toxicity_scores(spark, larger_data_dir)
    labels_df = read_table(spark, larger_data_dir, "labels")
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    f1 = (
        2
        * F.sum(col("predicted") * col("toxic"))
        / F.sum(col("predicted") + col("toxic"))
    )
    assert held_out_df.agg(f1).first()[0] > 0.9

    (tmp_path / "documents.parquet").symlink_to(f"{larger_data_dir}/documents.parquet")
    flipped_label = when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_rows_equal(toxicity_scores(spark, str(tmp_path)), scores_df)
