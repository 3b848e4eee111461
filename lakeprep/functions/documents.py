"""Strict JSON parsing and typed access to VARIANT documents.

Spark's built-in casts are lenient: an object becomes its JSON text and ``true`` becomes 1. These
accessors check the JSON type first and return null on a type mismatch. Paths are written like
``$.user.name`` or ``$.tags[0]``, and keys are case-sensitive.

VARIANT would round numbers that exceed the precision or exponent range of a decimal or double.
To avoid this, they are stored as strings holding the sentinel U+FDD0 followed by the source text.
The accessors still treat them as numbers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    substr,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from lakeprep.functions.expressions import to_column, let

# A Unicode noncharacter, reserved for internal use by applications.
_NUMBER_SENTINEL = "\ufdd0"

_PRECISION_LOSS_PATTERN = r"[0-9](?:[0-9.]{38}|[0-9.]{16}[eE]|[eE][+-]?+[0-9]{3})"
# Fast path: rules out precision loss in a single pass for nearly all inputs.
_ONLY_SHORT_NUMBERS = r"\A(?:[^0-9]*+[0-9.]{0,38}+(?![0-9.eE]))*+\z"
_STRICT_NUMBER = (
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?=\s*+(?:[,\]}]|\z))"
)
_LONG_NUMBER = rf"(?=[-0-9.]*?{_PRECISION_LOSS_PATTERN}){_STRICT_NUMBER}"
_OTHER_TOKENS = rf'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LONG_NUMBER})[-+0-9.eE]++)*+'


def _mark_long_numbers(text: Column) -> Column:
    pattern = rf"\G({_OTHER_TOKENS})({_LONG_NUMBER})"
    marked = regexp_replace(text, pattern, f'$1"{_NUMBER_SENTINEL}$2"')
    may_lose_precision = ~text.rlike(_ONLY_SHORT_NUMBERS) & text.rlike(
        _PRECISION_LOSS_PATTERN
    )
    return when(may_lose_precision, marked).otherwise(text)


def parse_json_strict(text: Column | str) -> Column:
    """Parse exactly one JSON value as a VARIANT; null if it is malformed or has duplicate keys.

    Spark ignores trailing content, so it parses ``[1] oops`` as ``[1]``. To detect this, the input
    is parsed as ``[text, checksum]`` and accepted only if the second element equals the checksum.
    The checksum is a hash of the input, so the input cannot contain it.
    """
    checksum = xxhash64(text).cast("string")
    text = _mark_long_numbers(to_column(text))
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), checksum, lit('"]')))
    return let(
        wrapped,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == checksum,
            extract_value(pair, "$[0]"),
        ),
    )


def extract_value(document: Column | str, path: str) -> Column:
    """Return the VARIANT at a path, preserving JSON nulls; SQL null if the path is missing."""
    return (
        to_column(document)
        if path == "$"
        else try_variant_get(document, path, "variant")
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type name, or SQL null if the value is missing.

    The name is ``null``, ``string``, ``number``, ``boolean``, ``array`` or ``object``.
    """
    spark_type = schema_of_variant(value).substr(1, 3)
    has_sentinel = to_column(value).try_cast("string").startswith(_NUMBER_SENTINEL)
    return (
        when(spark_type == "STR", when(has_sentinel, "number").otherwise("string"))
        .when(spark_type == "VOI", "null")
        .when(spark_type == "BOO", "boolean")
        .when(spark_type == "ARR", "array")
        .when(spark_type == "OBJ", "object")
        .when(spark_type.isNotNull(), "number")
    )


def string_at(document: Column | str, path: str) -> Column:
    """Return the JSON string at a path, or null for any other type."""
    value = extract_value(document, path)
    text = value.try_cast("string")
    return when(
        (schema_of_variant(value) == "STRING") & ~text.startswith(_NUMBER_SENTINEL),
        text,
    )


def scalar_text_at(document: Column | str, path: str) -> Column:
    """Return the string, number or boolean at a path as unquoted text; null for any other type."""
    value = extract_value(document, path)
    spark_type = schema_of_variant(value).substr(1, 3)
    text = value.try_cast("string")
    # VARIANT formats 7.0 as 7, which would make it indistinguishable from the integer.
    needs_decimal_suffix = (spark_type == "DEC") & text.try_cast("long").isNotNull()
    return (
        when(spark_type.isin("OBJ", "ARR"), None)
        .when(needs_decimal_suffix, concat(text, lit(".0")))
        .when(text.startswith(_NUMBER_SENTINEL), substr(text, lit(2)))
        .otherwise(text)
    )


def integer_at(document: Column | str, path: str) -> Column:
    """Return the integer or digit string at a path as an exact long if it fits; otherwise null."""
    value = extract_value(document, path)
    spark_type = schema_of_variant(value)
    text = value.try_cast("string")
    return when(spark_type == "BIGINT", value.try_cast("long")).when(
        (spark_type == "STRING") & text.rlike(r"\A[0-9]+\z"), text.try_cast("long")
    )


def extract_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    spark_type = schema_of_variant(value)
    text = value.try_cast("string")
    decoded = when(
        text.startswith(_NUMBER_SENTINEL), substr(text, lit(2)).try_cast("double")
    )
    is_plain_number = ~spark_type.isin("STRING", "BOOLEAN")
    return when(is_plain_number, value.try_cast("double")).otherwise(decoded)


def extract_array(document: Column | str, path: str = "$") -> Column:
    """Return the array at a path as ``array<variant>``, keeping JSON nulls; null if not an array."""
    return try_variant_get(document, path, "array<variant>")


def extract_object(document: Column | str, path: str = "$") -> Column:
    """Return the object at a path as ``map<string, variant>``; null if not an object."""
    return try_variant_get(document, path, "map<string, variant>")


def to_json_text(value: Column | str) -> Column:
    """Serialize a VARIANT as compact JSON text."""
    return regexp_replace(to_json(value), f'"{_NUMBER_SENTINEL}([-+0-9.eE]++)"', "$1")


def extract_json_text(document: Column | str, path: str) -> Column:
    """Return the value at a path as compact JSON text; null if it is missing or a JSON null."""
    value = extract_value(document, path)
    return when(~is_variant_null(value), to_json_text(value))
