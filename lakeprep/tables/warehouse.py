"""A folder of stored tables, named ``namespace.table``."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakeprep import paths
from lakeprep.operators.frames import literal_table, register_view
from lakeprep.scratch import create_scratch_folder
from lakeprep.tables.stored import StoredTable

log = logging.getLogger(__name__)


class Warehouse:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = paths.qualify_path(spark, location)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage, kept until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def table(self, name: str) -> StoredTable:
        """Return a handle to a table, which may not exist yet."""
        if not re.fullmatch(r"[A-Za-z]\w*\.[A-Za-z]\w*", name):
            raise ValueError(f"a table is named namespace.table, not {name!r}")
        return StoredTable(
            self.spark, f"{self.location}/{name.lower().replace('.', '/')}"
        )

    def namespaces(self) -> list[str]:
        return [
            name
            for name in paths.list_subfolders(self.spark, self.location)
            if name[0].isalpha()
        ]

    def table_names(self) -> list[str]:
        names = [
            f"{namespace}.{folder}"
            for namespace in self.namespaces()
            for folder in paths.list_subfolders(
                self.spark, f"{self.location}/{namespace}"
            )
        ]
        return [name for name in names if self.table(name).exists()]

    def publish_views(self) -> None:
        """Register each table's current snapshot as a SQL view named ``namespace_table``."""
        for name in self.table_names():
            register_view(self.table(name).read(), name.replace(".", "_"))


def audit_namespaces(warehouse: Warehouse, expected: set[str]) -> DataFrame:
    """Return one row per expected or existing namespace, with ``expected`` and ``found`` flags."""
    found = set(warehouse.namespaces())
    log.info("found %d of %d expected namespaces", len(found & expected), len(expected))
    rows = [
        (name, name in expected, name in found) for name in sorted(found | expected)
    ]
    return literal_table(
        warehouse.spark, rows, "namespace string, expected boolean, found boolean"
    )


def audit_tables(warehouse: Warehouse, expected_counts: Mapping[str, int]) -> DataFrame:
    """Check that each table exists and that its files contain the expected number of rows."""

    def audit_table(name: str, expected_count: int) -> DataFrame:
        table = warehouse.table(name)
        if table_exists := table.exists():
            count_df = table.read().agg(F.count("*").alias("found_rows"))
        else:
            count_df = literal_table(warehouse.spark, [(None,)], "found_rows bigint")
        return count_df.select(
            lit(name).alias("table_name"),
            lit(table_exists).alias("table_found"),
            "found_rows",
            lit(expected_count).cast("bigint").alias("expected_rows"),
            col("found_rows").eqNullSafe(expected_count).alias("passed"),
        )

    return reduce(
        DataFrame.union,
        (audit_table(name, count) for name, count in expected_counts.items()),
    )
