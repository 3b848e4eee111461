"""DataFrame utilities shared by the jobs."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DatetimeType, NumericType, StructType

from lakeprep import paths

BROADCAST_BYTES = 64 << 20

_MIN_REPARTITION_BYTES = 2 << 20
_MAX_ROW_GROUP_BYTES = 128 << 20


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def register_view(rows: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view of the DataFrame and return the DataFrame."""
    rows.createOrReplaceTempView(name)
    return rows


def with_computed_column(rows: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter on it, including the null checks it
    infers from joins. Wrapping the expression in a generator prevents this.
    """
    return rows.select("*", explode(array(expr)).alias(output_col))


def with_non_null_column(rows: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column, evaluated once per row, and drop the rows where it is null."""
    return with_computed_column(rows, output_col, expr).where(
        col(output_col).isNotNull()
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source files. Spark reports a huge value if it is unknown."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in a broadcast table."""
    size = lit(32 + 8 * len(rows.columns)).cast("long")
    for field in rows.schema:
        if not isinstance(field.dataType, NumericType | DatetimeType):
            size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size


def is_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Scan the rows to check that they fit in ``max_bytes``, by default the broadcast threshold."""
    return (rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0) <= max_bytes


def repartition_for_parallelism(rows: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a Parquet input across all cores if it has too few row groups to use half.

    Row groups are not splittable, so expensive per-row work would leave cores idle. Large inputs
    have enough row groups and tiny ones are not worth a shuffle; both are returned unchanged.
    ``partition_col`` should have high cardinality.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if (
        not _MIN_REPARTITION_BYTES
        < estimate_input_bytes(rows)
        < num_cores * _MAX_ROW_GROUP_BYTES
    ):
        return rows
    num_tasks = 0
    for file in rows.inputFiles():
        num_tasks += (
            paths.count_row_groups(spark, unquote(file))
            if file.endswith(".parquet")
            else num_cores
        )
        if num_tasks >= num_cores / 2:
            return rows
    return rows.repartition(num_cores, partition_col) if num_tasks else rows
