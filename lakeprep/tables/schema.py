"""Table schema definition, validation and enforcement.

Schemas are Spark DDL. ``varchar(n)`` limits string length. Defaults, unique constraints and
vector sizes are kept as column metadata, so they are stored with the table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    char_length,
    coalesce,
    col,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType, VarcharType

# Metadata key that Spark's readers use to fill in a column that is missing from a file.
_EXISTS_DEFAULT_KEY = "EXISTS_DEFAULT"


def build_schema(
    columns: str | StructType,
    defaults: Mapping[str, str] | None = None,
    unique: Sequence[str] = (),
    vector_sizes: Mapping[str, int] | None = None,
) -> StructType:
    """Build a schema from DDL or a StructType, with defaults and constraints as column metadata.

    ``defaults`` are SQL expressions, such as ``current_timestamp()``.
    """
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    rules = {
        "default": defaults or {},
        "unique": dict.fromkeys(unique, True),
        "vector_size": vector_sizes or {},
    }
    if unknown_columns := {
        name for by_column in rules.values() for name in by_column
    } - set(schema.names):
        raise ValueError(f"no such columns: {sorted(unknown_columns)}")

    def add_metadata(field: StructField) -> StructField:
        field_rules = {
            rule: by_column[field.name]
            for rule, by_column in rules.items()
            if field.name in by_column
        }
        return StructField(
            field.name, field.dataType, True, {**field.metadata, **field_rules}
        )

    return StructType([add_metadata(field) for field in schema])


def storage_type(field: StructField) -> DataType:
    return StringType() if isinstance(field.dataType, VarcharType) else field.dataType


def with_exists_default(field: StructField, literal: str) -> StructField:
    """Return the field with a SQL literal as its default for files written before it was added."""
    default_sql = f"CAST({literal} AS {storage_type(field).simpleString()})"
    return StructField(
        field.name,
        field.dataType,
        True,
        {**field.metadata, _EXISTS_DEFAULT_KEY: default_sql},
    )


def storage_schema(schema: StructType) -> StructType:
    """Return the Parquet read schema, without length limits or constraint metadata."""

    def to_storage_field(field: StructField) -> StructField:
        metadata = {
            name: value
            for name, value in field.metadata.items()
            if name == _EXISTS_DEFAULT_KEY
        }
        return StructField(field.name, storage_type(field), True, metadata)

    return StructType([to_storage_field(field) for field in schema])


def validation_error(value: Column, value_type: DataType, field: StructField) -> Column:
    """Return a column with the error message for ``value``, or null if it is valid for ``field``."""
    cast_value, is_invalid = value, lit(False)
    if value_type.simpleString() != storage_type(field).simpleString():
        cast_value = value.try_cast(storage_type(field))
        is_invalid = value.isNotNull() & cast_value.isNull()
    declared_type = field.dataType.simpleString()
    if isinstance(field.dataType, VarcharType):
        is_invalid |= char_length(cast_value) > field.dataType.length
    if size := field.metadata.get("vector_size"):
        is_invalid |= (array_size(cast_value) != size) | (
            array_size(array_compact(cast_value)) != size
        )
        declared_type = f"{declared_type} of {size}"
    return when(is_invalid, f"{field.name} does not fit {declared_type}")


def first_validation_error(df: DataFrame, schema: StructType) -> Column:
    """Return a column with each row's first validation error, or null if the row is valid."""
    errors = [
        validation_error(col(field.name), df.schema[field.name].dataType, field)
        for field in schema
        if field.name in df.columns
    ]
    return coalesce(*errors, lit(None).cast("string"))


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to the schema's columns and types. An invalid value fails the job."""
    if unknown_columns := set(df.columns) - set(schema.names):
        raise ValueError(f"the table has no columns {sorted(unknown_columns)}")

    def validate_and_cast(field: StructField) -> Column:
        if field.name not in df.columns:
            return lit(None).cast(storage_type(field)).alias(field.name)
        value = col(field.name)
        value_type = df.schema[field.name].dataType
        if value_type == field.dataType and "vector_size" not in field.metadata:
            return value
        error = validation_error(value, value_type, field)
        validated_value = when(error.isNull(), value).otherwise(raise_error(error))
        return validated_value.cast(storage_type(field)).alias(field.name)

    return df.select([validate_and_cast(field) for field in schema])
