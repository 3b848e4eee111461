"""External tables that query Parquet files in place."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    struct,
    to_variant_object,
    url_decode,
)

from lakeprep import paths


def relative_path(folder_uri: str) -> Column:
    """Return each row's file path relative to ``folder_uri``. Requires a Spark file source."""
    depth = len(folder_uri.partition(":")[2].strip("/").split("/"))
    encoded_path = regexp_replace(
        "_metadata.file_path", rf"^[^:]*:/+(?:[^/]*/){{{depth}}}", ""
    )
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


class ExternalTable:
    """A view over a Parquet folder that adds ``file_name`` and ``file_row_number`` to each row.

    ``computed_columns`` adds columns derived from the stored ones. ``read`` picks up files added
    since the table was defined; in SQL, run ``REFRESH TABLE`` first.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: str,
        computed_columns: Mapping[str, Column] | None = None,
    ):
        self.spark, self.name = spark, name
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        df = reader.parquet(paths.escape_glob(location)).select(
            relative_path(paths.as_uri(spark, location)).alias("file_name"),
            (col("_metadata.row_index") + 1).alias("file_row_number"),
            "*",
        )
        df.withColumns(dict(computed_columns or {})).createOrReplaceTempView(name)

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_documents(self) -> DataFrame:
        """Return each row as a VARIANT ``value``, for code that expects semi-structured data."""
        df = self.read()
        value = to_variant_object(struct(*df.columns[2:]))
        return df.select("file_name", "file_row_number", value.alias("value"))
