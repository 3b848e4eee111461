"""Pipeline that turns raw documents into training batches.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last preserve their input columns.
Every stage treats null text as empty, accepts nulls in any other column, and returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeprep.llm.decontamination import drop_contaminated, find_leaks
from lakeprep.llm.documents import read_documents, read_table
from lakeprep.llm.jaccard_join import drop_near_duplicates
from lakeprep.llm.line_dedup import drop_repeated_chunks
from lakeprep.llm.packing import plan_batches
from lakeprep.llm.token_counts import ByteBpe, with_token_counts
from lakeprep.llm.toxicity import drop_toxic, train_toxicity
from lakeprep.llm.training import read_training_labels
from lakeprep.scratch import release, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop flagged documents. Duplicates get the same result."""
    return drop_toxic(docs, train_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents emptied by this."""
    return drop_repeated_chunks(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of near-duplicate documents."""
    return drop_near_duplicates(docs, words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Duplicates get the same result."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count tokens per row and assign each sequence a bucket, batch and slot."""
    return plan_batches(with_token_counts(docs, ByteBpe.load()))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage."""
    docs = source_docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope() as materialize:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
        if previous_docs is not source_docs:
            release(previous_docs)
    return docs
