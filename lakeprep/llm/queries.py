"""Queries that run each operator with production settings on the corpus in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    length,
    octet_length,
    sha2,
    transform,
)

from lakeprep.llm.decontamination import build_contamination_report, find_leaks
from lakeprep.llm.documents import read_documents, read_table, text_or_empty
from lakeprep.llm.exact_dedup import find_exact_duplicates
from lakeprep.llm.jaccard_join import find_jaccard_components
from lakeprep.llm.line_dedup import remove_repeated_chunks
from lakeprep.llm.packing import plan_batches
from lakeprep.llm.pii import bootstrap_tagger, with_pii_spans
from lakeprep.llm.pii_patterns import PII_KINDS
from lakeprep.llm.quality import score_quality
from lakeprep.llm.substring_dedup import remove_repeated_substrings
from lakeprep.llm.token_counts import ByteBpe, with_token_counts
from lakeprep.llm.toxicity import THRESHOLD, train_toxicity, with_toxicity
from lakeprep.llm.training import held_out, read_training_labels

TOKEN_LIMIT = 512


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and flag the one to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and links in the near-duplicate graph.

    Uses a Jaccard similarity threshold of 0.85 on 4-word shingles.
    """
    return find_jaccard_components(
        read_documents(spark, data_dir), words=4, similarity=0.85
    )


def repeated_substring_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each text is in repeated 200-byte substrings, and hash the remainder."""
    deduplicated_df = remove_repeated_substrings(
        read_documents(spark, data_dir), length=200
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        array_size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, verbatim or with changed values."""
    docs = read_documents(spark, data_dir)
    return build_contamination_report(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    scored_df = with_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, data_dir))
    )
    predicted = (col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out(), col("toxicity").alias("score"), predicted
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, using source as host and language as path since there are no URLs."""
    docs = read_documents(spark, data_dir)
    labels = read_training_labels(spark, data_dir)
    scored_df = score_quality(docs, labels, host="source", path="lang")
    return scored_df.select("*", (col("score") >= 0.5).alias("kept"), held_out())


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pattern match counts by kind, a hash of the matches, and all spans."""
    docs = read_documents(spark, data_dir)
    pattern_spans = F.filter("pii", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return array_size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return with_pii_spans(docs, bootstrap_tagger(docs)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(col("pii")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    return with_token_counts(read_documents(spark, data_dir), ByteBpe.load()).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every token sequence to a bucket, batch and slot."""
    return plan_batches(
        with_token_counts(read_documents(spark, data_dir), ByteBpe.load())
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""
