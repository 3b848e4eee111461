"""Atomic insert, update, delete and add-column operations on stored tables."""

import logging
import re
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when
from pyspark.sql.types import StructType

from lakeprep.functions.temporal import now
from lakeprep.operators.ordering import with_row_numbers
from lakeprep.scratch import materialize, scratch_scope
from lakeprep.tables.schema import (
    enforce_schema,
    build_schema,
    storage_type,
    with_exists_default,
)
from lakeprep.tables.stored import StoredTable

log = logging.getLogger(__name__)

CURRENT_TIMESTAMP_SQL = "current_timestamp()"

_LITERAL_PATTERN = r"(?i)null|true|false|-?[0-9.]+|'[^'\\]*'"


class DuplicateKeyError(ValueError):
    """Raised when a write would violate a unique constraint.

    ``violations`` lists the duplicate keys. Nothing is written.
    """

    def __init__(self, key: str, violations: DataFrame):
        super().__init__(f"{key} would not be unique")
        self.violations = violations


def key_sequence(column: str, start: int = 1, step: int = 1) -> dict:
    """Return the table property that generates a column's omitted values from a sequence."""
    if step == 0:
        raise ValueError("a sequence needs a step other than 0")
    return {f"sequence.{column}": {"next": start, "step": step}}


def find_duplicate_keys(
    existing_df: DataFrame, new_df: DataFrame, key: str
) -> DataFrame:
    """Return the non-null keys that occur more than once in the union of both DataFrames."""
    combined_df = existing_df.select(key, lit(False).alias("is_new")).union(
        new_df.select(key, lit(True))
    )
    return (
        combined_df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count_if(~col("is_new")).alias("stored_rows"),
            count_if("is_new").alias("new_rows"),
        )
        .filter(col("stored_rows") + col("new_rows") > 1)
    )


def _require_unique(
    existing_df: DataFrame, new_df: DataFrame, schema: StructType
) -> None:
    for field in schema:
        if field.metadata.get("unique"):
            violations_df = find_duplicate_keys(existing_df, new_df, field.name)
            if not violations_df.isEmpty():
                raise DuplicateKeyError(field.name, violations_df)


def validate_unique_keys(
    table: StoredTable, rows: DataFrame, replaced_folders: Sequence[str] = ()
) -> DataFrame:
    """Validate ``rows`` against the table's unique constraints and return them.

    Existing rows in ``replaced_folders`` are excluded from the check.
    """
    state = table.state()
    if any(field.metadata.get("unique") for field in state.schema):
        rows = materialize(enforce_schema(rows, state.schema))
        retained_df = table.read(
            [folder for folder in state.folders if folder not in replaced_folders]
        )
        _require_unique(retained_df, rows, state.schema)
    return rows


def _fill_omitted(
    rows: DataFrame,
    schema: StructType,
    properties: Mapping,
    omitted_columns: set[str],
    order: Sequence[Column | str] = (),
    clock: datetime | None = None,
) -> tuple[DataFrame, dict]:
    """Fill missing or null values in ``omitted_columns`` from defaults and sequences.

    Returns the rows and the updated sequence properties.
    """
    fields = [field for field in schema if field.name in omitted_columns]
    input_columns = rows.columns
    for field in fields:
        default = field.metadata.get("default", "NULL")
        value = (
            now(clock) if default == CURRENT_TIMESTAMP_SQL else expr(default)
        ).cast(storage_type(field))
        filled_value = (
            coalesce(field.name, value) if field.name in input_columns else value
        )
        rows = rows.withColumn(field.name, filled_value)

    updated_sequences = {}
    for field in fields:
        if sequence := properties.get(f"sequence.{field.name}"):
            start, step = sequence["next"], sequence["step"]
            if field.name in input_columns:
                start = _next_sequence_value(rows, field.name, start, step)
            needs_key = col(field.name).isNull()
            numbered_df = with_row_numbers(
                rows.filter(needs_key), field.name, order, start, step
            )
            rows = rows.filter(~needs_key).unionByName(numbered_df)
            updated_sequences |= key_sequence(
                field.name, start + step * numbered_df.count(), step
            )
    return rows, updated_sequences


def _next_sequence_value(rows: DataFrame, key: str, start: int, step: int) -> int:
    """Return the first sequence value past all explicit keys in ``rows``."""
    boundary_key = rows.agg(F.max(key) if step > 0 else F.min(key)).first()[0]
    num_steps = 0 if boundary_key is None else (int(boundary_key) - start) // step + 1
    return start + step * max(num_steps, 0)


@scratch_scope()
def insert(
    table: StoredTable,
    rows: DataFrame,
    *,
    order: Sequence[Column | str] = (),
    null_means_omitted: bool = False,
    clock: datetime | None = None,
) -> int:
    """Insert rows by column name, applying defaults, sequences, size limits and unique constraints.

    Columns missing from ``rows`` take their default or the next values of their sequence, which
    are assigned in ``order`` after defaults are applied. Explicit nulls are preserved unless
    ``null_means_omitted`` is set, in which case sequences also skip past any explicit keys.
    Returns the number of rows inserted.
    """
    state = table.state()
    omitted_columns = set(state.schema.names) - set(
        () if null_means_omitted else rows.columns
    )
    rows, sequences = _fill_omitted(
        rows, state.schema, state.properties, omitted_columns, order, clock
    )
    _require_unique(table.read(), enforce_schema(rows, state.schema), state.schema)
    return table.append(rows, properties=sequences)


def insert_by_position(table: StoredTable, rows: DataFrame) -> int:
    """Insert rows, matching columns by position. Every table column must be supplied."""
    return insert(table, rows.toDF(*table.state().schema.names))


@scratch_scope()
def add_column(
    table: StoredTable,
    definition: str,
    *,
    default: str | None = None,
    sequence: tuple[int, int] | None = None,
    unique: bool = False,
) -> None:
    """Add a column from a DDL definition such as ``"note varchar(20)"``.

    Existing rows and later inserts take the ``default``, or values from a ``sequence`` given as
    ``(start, step)``.
    """
    state = table.state()
    (name,) = build_schema(definition).names
    if name.lower() in map(str.lower, state.schema.names):
        raise ValueError(f"the table already has a column {name}")
    column_schema = build_schema(
        definition, {name: default} if default else None, [name] if unique else ()
    )
    if (
        not sequence
        and not unique
        and re.fullmatch(_LITERAL_PATTERN, default or "NULL")
    ):
        # Validate the default on a single row. Spark then supplies it whenever it reads a file
        # that lacks the column, so no data files are rewritten.
        sample_df, _ = _fill_omitted(
            table.spark.range(1).select(), column_schema, {}, {name}
        )
        enforce_schema(sample_df, column_schema).collect()
        new_field = with_exists_default(column_schema[name], default or "NULL")
        table.rewrite(table.read([]), [], schema=StructType([*state.schema, new_field]))
        return
    schema = StructType([*state.schema, *column_schema])
    properties = key_sequence(name, *sequence) if sequence else {}
    backfilled_df, sequences = _fill_omitted(
        table.read(state.folders), schema, properties, {name}
    )
    _require_unique(backfilled_df.limit(0), backfilled_df, column_schema)
    table.rewrite(backfilled_df, state.folders, schema=schema, properties=sequences)


@scratch_scope()
def update_where(
    table: StoredTable,
    assignments: Mapping[str, Column],
    condition: Column | None = None,
) -> int:
    """Update the rows matching ``condition`` (all rows by default) and return their count.

    Expressions are evaluated against the original row. Only folders with a matching row are
    rewritten. Raises ``DuplicateKeyError`` if the update would violate a unique constraint.
    """
    condition = lit(True) if condition is None else condition
    folders, match_count = table.find(lambda rows: rows.filter(condition))
    if match_count:
        update_exprs = {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
        updated_df = table.read(folders).withColumns(update_exprs)
        table.rewrite(validate_unique_keys(table, updated_df, folders), folders)
    log.info("updated %d rows of %s", match_count, table.location)
    return match_count


def delete_where(table: StoredTable, condition: Column) -> int:
    """Delete the rows matching ``condition`` and return their count.

    Rows where the condition evaluates to null are retained.
    """
    folders, match_count = table.find(lambda rows: rows.filter(condition))
    if match_count:
        table.rewrite(
            table.read(folders).filter(~coalesce(condition, lit(False))), folders
        )
    log.info("deleted %d rows of %s", match_count, table.location)
    return match_count
