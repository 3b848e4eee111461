"""Idempotent, atomic loading of files into stored tables.

A load parses the files missing from the table's load history, validates each file and all of its
records, and commits the rows from valid files together with the new history. An interrupted load
is therefore either fully committed or not at all, and is safe to rerun.
"""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from lakeprep.operators.frames import BROADCAST_BYTES
from lakeprep.scratch import materialize, scratch_scope
from lakeprep.sources.folders import FILE_COLUMNS, FILE_SCHEMA, Folder, Inbox
from lakeprep.sources.formats import Delimited, FileFormat, JsonArray
from lakeprep.sources.transfer import TOO_LARGE
from lakeprep.tables.schema import (
    build_schema,
    first_validation_error,
    validation_error,
    storage_type,
)
from lakeprep.tables.stored import StoredTable
from lakeprep.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

LINEAGE_SCHEMA = "relative_path string, record_number bigint"
HISTORY_SCHEMA = f"""{FILE_SCHEMA}, status string, reason string, records bigint, rows_loaded bigint,
    load_run int, loaded_at timestamp"""

# Maps each rejection category to a regex that matches its rejection reasons.
REASON_CLASSES = {
    "damaged_archive": "damaged gzip data",
    "too_large": TOO_LARGE,
    "empty_file": "the file is empty",
    "bad_encoding": "not valid UTF-8",
    "malformed_json": "not exactly one strict JSON",
    "malformed_record": "malformed record",
    "wrong_field_count": "[0-9]+ fields, not",
    "malformed_value": " is no integer",
    "value_does_not_fit": " does not fit ",
}

# Object store paths can be up to 1 KB long.
_MAX_BROADCAST_PATHS = BROADCAST_BYTES >> 10


class LoadAbortedError(ValueError):
    """A load aborted on invalid files without writing anything. ``rejected`` lists the files."""

    def __init__(self, rejected_df: DataFrame):
        first_row = rejected_df.first()
        super().__init__(f"{first_row.relative_path}: {first_row.reason}")
        self.rejected = rejected_df


@dataclass(frozen=True)
class LoadReport:
    table: StoredTable
    files_loaded: int = 0
    files_rejected: int = 0
    rows_added: int = 0


@dataclass(frozen=True)
class Load:
    """Defines how source files are loaded into a table.

    ``path`` is a subfolder (with a trailing slash) or a single file. ``convert`` receives the
    output of ``Folder.records``, plus ``loaded_at``, and adds the table's columns. It may set
    ``error`` on a record to reject that record's file.
    """

    table_name: str
    schema: str
    path: str
    file_format: FileFormat
    convert: Callable[[DataFrame], DataFrame]

    def table(self, warehouse: Warehouse, if_exists: str = "keep") -> StoredTable:
        """Return the target table, creating it if needed."""
        return warehouse.table(self.table_name).create(self.schema, if_exists=if_exists)

    @scratch_scope()
    def run(
        self,
        folder: Folder,
        warehouse: Warehouse,
        *,
        files: DataFrame | Sequence[str] | None = None,
        run: int | None = None,
        clock: datetime | None = None,
        abort_on_error: bool = False,
        purge: bool = False,
    ) -> LoadReport:
        """Load the files not yet in the table's load history. Files are identified by path.

        Args:
            files: A file listing or relative paths to consider instead of all files at ``path``.
            run: The run number to record. Defaults to the last recorded number plus one.
            clock: The load timestamp to record. Defaults to the current time.
            abort_on_error: Load nothing if any file is invalid, instead of rejecting only that one.
            purge: Delete loaded files afterwards, including any left by an interrupted run.
                Requires an ``Inbox``.
        """
        if purge and not isinstance(folder, Inbox):
            raise ValueError(
                "files are only ever purged from an Inbox that the job made itself"
            )
        table = self.table(warehouse)
        listing_df = self._listing(folder, files)
        report = self._load(folder, table, listing_df, run, clock, abort_on_error)
        if purge:
            loaded_df = read_load_history(table).filter(col("status") == "loaded")
            # Keep files that were replaced after loading, since their rows are not in the table.
            folder.purge(listing_df.join(loaded_df, list(FILE_COLUMNS), "left_semi"))
        return report

    def _load(
        self,
        folder: Folder,
        table: StoredTable,
        files_df: DataFrame,
        run: int | None,
        clock: datetime | None,
        abort_on_error: bool,
    ) -> LoadReport:
        state = table.state()
        if state.history_folders:
            files_df = materialize(
                files_df.join(read_load_history(table), "relative_path", "left_anti")
            )
            if files_df.isEmpty():
                return LoadReport(table)

        run = state.properties.get("load_run", 0) + 1 if run is None else run
        loaded_at = (clock or datetime.now(UTC)).replace(microsecond=0)
        audit_cols = {"load_run": lit(run), "loaded_at": lit(loaded_at)}
        records_df = self.convert(
            folder.records(self.file_format, files_df).withColumns(audit_cols)
        )
        staged_df = materialize(_validate_records(records_df, state.schema))
        history_df = materialize(_build_history_rows(staged_df).withColumns(audit_cols))

        is_loaded = col("status") == "loaded"
        n_loaded, n_rejected = history_df.agg(
            count_if(is_loaded), count_if(~is_loaded)
        ).first()
        output_df = staged_df.filter(col("record_number").isNotNull())
        if n_rejected and abort_on_error:
            raise LoadAbortedError(history_df.filter(~is_loaded))
        if n_rejected:
            log.warning(
                "%s: rejected %d files, see rejected_files", self.table_name, n_rejected
            )
            rejected_df = history_df.filter(~is_loaded).select("relative_path")
            rejected_df = (
                broadcast(rejected_df)
                if n_rejected <= _MAX_BROADCAST_PATHS
                else rejected_df
            )
            output_df = output_df.join(rejected_df, "relative_path", "left_anti")

        output_df = output_df.select(*state.schema.names)
        rows_added = table.append(
            output_df, history=history_df, properties={"load_run": run}
        )
        log.info(
            "%s: loaded %d rows from %d files", self.table_name, rows_added, n_loaded
        )
        return LoadReport(table, n_loaded, n_rejected, rows_added)

    def _listing(
        self, folder: Folder, files: DataFrame | Sequence[str] | None
    ) -> DataFrame:
        if isinstance(files, DataFrame):
            return files
        listing_df = folder.files_at(self.path)
        if files is None:
            return listing_df
        requested_df = listing_df.filter(col("relative_path").isin(*files))
        if missing := set(files) - {
            file.relative_path for file in requested_df.collect()
        }:
            raise FileNotFoundError(
                f"not at {self.path!r} in {folder.location}: {sorted(missing)}"
            )
        return requested_df


def _validate_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Select the table and lineage columns, setting ``error`` where a value violates the schema."""
    required_columns = dict.fromkeys([*FILE_COLUMNS, "record_number", *schema.names])
    error = coalesce("error", first_validation_error(records_df, schema))
    return records_df.select(*required_columns, error.alias("error"))


def _build_history_rows(records_df: DataFrame) -> DataFrame:
    """Build one history row per file, using its first error as the rejection reason."""
    first_error = F.min(
        when(col("error").isNotNull(), struct("record_number", "error"))
    )
    file_stats_df = records_df.groupBy(*FILE_COLUMNS).agg(
        count("record_number").alias("records"), first_error.alias("first")
    )
    is_valid = col("first").isNull()
    error_location = concat(lit("record "), col("first.record_number"))
    return file_stats_df.select(
        *FILE_COLUMNS,
        when(is_valid, "loaded").otherwise("rejected").alias("status"),
        when(~is_valid, concat_ws(": ", error_location, "first.error")).alias("reason"),
        "records",
        when(is_valid, col("records")).otherwise(0).alias("rows_loaded"),
    )


def run_loads(
    loads: Sequence[tuple[Load, Folder]], warehouse: Warehouse
) -> list[LoadReport]:
    """Run loads into different tables concurrently so small loads do not leave the cluster idle."""

    @inheritable_thread_target(warehouse.spark)
    def run_load(load: Load, folder: Folder) -> LoadReport:
        return load.run(folder, warehouse)

    with ThreadPoolExecutor() as pool:
        return list(pool.map(run_load, *zip(*loads)))


def drop_lineage(table: StoredTable) -> DataFrame:
    """Read a loaded table without its lineage columns."""
    return table.read().drop("relative_path", "record_number")


def read_load_history(table: StoredTable) -> DataFrame:
    """Return one ``HISTORY_SCHEMA`` row for each loaded or rejected file."""
    return table.read_history(HISTORY_SCHEMA)


def rejected_files(table: StoredTable) -> DataFrame:
    """Return the rejected files, each with its reason and ``REASON_CLASSES`` category."""
    rejected_df = read_load_history(table).filter(col("status") == "rejected")
    cases = (
        when(col("reason").rlike(regex), name) for name, regex in REASON_CLASSES.items()
    )
    reason_class = coalesce(*cases, lit("other")).alias("reason_class")
    return rejected_df.select(
        "relative_path", reason_class, "reason", "load_run", "loaded_at"
    )


def field_load(table_name: str, path: str, file_format: Delimited) -> Load:
    """Build a load that stores each record's raw fields in an array column, with lineage."""

    def convert(records_df: DataFrame) -> DataFrame:
        return records_df.withColumn("fields", col("value"))

    return Load(
        table_name,
        f"{LINEAGE_SCHEMA}, fields array<string>",
        path,
        file_format,
        convert,
    )


def document_load(
    table_name: str, path: str, column: str, file_format: FileFormat | None = None
) -> Load:
    """Build a load that stores whole JSON documents in a VARIANT column, with lineage."""

    def convert(records_df: DataFrame) -> DataFrame:
        return records_df.withColumn(column, col("value"))

    schema = f"{LINEAGE_SCHEMA}, {column} variant"
    return Load(table_name, schema, path, file_format or JsonArray(), convert)


def _text_validation_error(text: Column, field: StructField) -> Column:
    error = validation_error(text, StringType(), field)
    dtype = field.dataType
    if isinstance(dtype, IntegralType) or (
        isinstance(dtype, DecimalType) and dtype.scale == 0
    ):
        # A cast alone would accept spaces, fractions and exponents.
        is_malformed = ~text.rlike(r"\A[+-]?[0-9]+\z")
        return when(is_malformed, f"{field.name} is no integer").otherwise(error)
    return error


def delimited_load(
    table_name: str,
    path: str,
    file_format: Delimited,
    schema_ddl: str,
    file_order: Sequence[str] | None = None,
) -> Load:
    """Build a load that maps fields to the ``schema_ddl`` columns by position, with lineage.

    ``file_order`` gives the column order in the files if it differs from the table's. A wrong
    field count, an overlong string, or a malformed or out-of-range value rejects the file.
    """

    def convert(records_df: DataFrame) -> DataFrame:
        schema = build_schema(schema_ddl)
        actual = array_size("value")
        expected = len(schema)
        errors = [
            when(actual != expected, concat(actual, lit(f" fields, not {expected}")))
        ]
        typed_columns = {}
        for position, name in enumerate(file_order or schema.names):
            text = get("value", position)
            typed_columns[name] = text.try_cast(storage_type(schema[name]))
            errors.append(_text_validation_error(text, schema[name]))
        return records_df.withColumns(
            {**typed_columns, "error": coalesce("error", *errors)}
        )

    return Load(
        table_name, f"{LINEAGE_SCHEMA}, {schema_ddl}", path, file_format, convert
    )
