import pytest
from pyspark.sql.functions import array, avg, col, lit, when

from lakeprep.llm.documents import read_table
from lakeprep.llm.quality import score_quality, extract_host_and_path
from lakeprep.llm.queries import quality_scores
from tests.helpers import assert_rows_equal, evaluate_expression, create_df
from tests.llm.corpus import make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_extracts_host_and_first_path_segment(spark):
    urls = [
        "https://Blog.Example.org/en/7?x=1",
        "http://example.org",
        "not a url",
        None,
    ]
    actual = evaluate_expression(spark, array(*extract_host_and_path("v")), urls)
    assert actual == [
        ["blog.example.org", "en"],
        ["example.org", None],
        [None, None],
        [None, None],
    ]


def test_site_score_adjustment_scales_with_evidence(spark, dice, many_tasks):
    label_counts = {
        "good/a": (80, 0),
        "good/b": (80, 0),
        "bad/a": (0, 80),
        "bad/b": (0, 80),
    }
    label_counts |= {
        "mixed/a": (40, 0),
        "mixed/b": (0, 40),
        "sparse/a": (0, 1),
        "good/new": (0, 0),
    }
    label_counts |= {"unknown/a": (0, 0)}
    rows = []
    labels = []
    probe_ids = {}
    probe_text = generate_text(dice, 50) + "!!" * 20
    for site, (num_positive, num_negative) in label_counts.items():
        for label in [1] * num_positive + [0] * num_negative:
            text = (
                generate_text(dice, 50)
                if label
                else generate_text(dice, 50).upper().replace(" ", "!! ")
            )
            labels.append((len(rows), label))
            rows.append((len(rows), text, f"http://{site}"))
        probe_ids[site] = len(rows)
        rows.append((len(rows), probe_text, f"http://{site}"))

    docs_df = create_df(spark, rows, "doc_id bigint, text string, url string")
    scored_df = score_quality(
        docs_df,
        create_df(spark, labels, LABELS_SCHEMA),
        *extract_host_and_path("url"),
        max_rows=200,
    )
    by_id = {row.doc_id: row for row in scored_df.collect()}
    by_site = {site: by_id[doc_id] for site, doc_id in probe_ids.items()}
    assert len({row.classifier_score for row in by_site.values()}) == 1
    expected_order = ["bad/a", "sparse/a", "unknown/a", "good/new", "good/a"]
    assert (
        sorted(expected_order, key=lambda site: by_site[site].score) == expected_order
    )
    assert (
        by_site["mixed/b"].path_posterior < 0.1
        and by_site["mixed/a"].path_posterior > 0.9
    )
    assert by_site["unknown/a"].path_posterior == pytest.approx(0.5, abs=0.03)
    assert by_site["sparse/a"].path_posterior > 0.25


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    labels_df = create_df(
        spark,
        [(1, 0), (2, 0), (6, 1), (8, 1), (9, 1), (10, 0), (11, None)],
        LABELS_SCHEMA,
    )
    host = when(col("doc_id") > 6, "host")
    path = lit(None)
    scored_df = score_quality(odd_docs, labels_df, host, path)
    assert_rows_equal(
        scored_df.filter("score BETWEEN 0 AND 1").select("doc_id"),
        [r[:1] for r in make_edge_case_rows()],
    )
    assert_rows_equal(
        scored_df.filter("doc_id IN (2, 9) AND score > 0.5").select("doc_id"), [(9,)]
    )

    unlabelled_df = score_quality(odd_docs, labels_df.limit(0), host, path)
    assert_rows_equal(
        unlabelled_df.select("score"), [(0.5,)] * len(make_edge_case_rows())
    )
    assert score_quality(no_docs, labels_df, host, path).collect() == []


def test_predicts_held_out_labels(spark, larger_data_dir):
    labels_df = read_table(spark, larger_data_dir, "labels")
    held_out_df = (
        quality_scores(spark, larger_data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.99
