"""Corpus table schemas and readers, plus the column and join helpers shared by all operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeprep import paths
from lakeprep.llm.arrays import iter_batch_slices
from lakeprep.operators.frames import repartition_for_parallelism

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
}

KEY_TYPE = "struct<id: bigint, variant: bigint>"

_MAX_ID = (1 << 63) - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        paths.escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "documents"), "doc_id"
    )


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, for character-level operators."""
    return make_valid_utf8(text_or_empty())


def row_key() -> Column:
    """Build a key that identifies documents even when ids are null or duplicated.

    Keys sort by id, nulls last. Rows share a key only if both id and text are equal.
    """
    non_null_id = coalesce(doc_id(), lit(_MAX_ID))
    row_hash = xxhash64(doc_id(), text_or_empty())
    return struct(non_null_id.alias("id"), row_hash.alias("variant")).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, nesting its columns in ``row`` to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))


def map_text_batches(
    batch_fn: Callable[[pa.Array], pa.Array], result_type: str, batch_bytes: int
) -> Column:
    """Apply ``batch_fn`` to the text as an Arrow UDF, in batches of about ``batch_bytes``."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = [
            batch_fn(texts[row_slice]).cast(arrow_type)
            for row_slice in iter_batch_slices(texts, batch_bytes)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return arrow_udf(apply_in_batches, spark_type)(valid_utf8_text())
