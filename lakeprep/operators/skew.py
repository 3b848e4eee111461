"""Salted joins that distribute the rows of a hot key across multiple tasks.

Adaptive query execution splits a skewed join only by input bytes, and not at all when an aggregate
feeds the join directly. These helpers handle the remaining cases.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DatetimeType, DecimalType, IntegralType, StringType

from lakeprep.operators.frames import estimate_input_bytes
from lakeprep.scratch import materialize

HOT_KEY_ROWS = 100_000

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MOST_HOT_KEYS = 1_000
# Joins that reach that limit use a broadcast lookup table of at most this many hot keys.
_MAX_LOOKUP_KEYS = 1_000_000
_MAX_SALT_BUCKETS = 2_000
_SAMPLES_PER_HOT_KEY = 200
# Skip skew detection when the input files are too small to contain a hot key even at this row size.
_MIN_BYTES_PER_ROW = 4

# Computed floats may differ in their last bit between machines, so salts do not depend on them.
_EXACT_TYPES = (DatetimeType, DecimalType, IntegralType, StringType)


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts of the most frequent keys, indexed by key hash.

    Estimates only affect partitioning, so an inaccurate one never changes a result.
    """

    rows: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.rows)

    def holds(self, key: Sequence[str]) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        columns = ", ".join(f"`{name}`" for name in key)
        # A SQL IN list takes a single JVM call, whereas isin() makes one call per value.
        return expr(
            f"xxhash64({columns}) IN ({_format_long_literals(self.rows)})"
            if self
            else "false"
        )

    def shares(self, key: Sequence[str], rows_per_share: int) -> Column:
        """Return the number of salt buckets for a row's key: 1 unless the key is hot."""
        bucket_counts = (
            min(math.ceil(row_count / rows_per_share), _MAX_SALT_BUCKETS)
            for row_count in self.rows.values()
        )
        buckets_by_hash = expr(
            f"map_from_arrays(array({_format_long_literals(self.rows)}), array({_format_long_literals(bucket_counts)}))"
        )
        return when(self.holds(key), buckets_by_hash[xxhash64(*key)]).otherwise(1)


def _format_long_literals(numbers: Iterable[int]) -> str:
    return ", ".join(f"{number}L" for number in numbers)


def _estimate_top_key_counts(
    df: DataFrame, key: Sequence[str], above: int, max_keys: int
) -> DataFrame:
    """Return the ``_key_hash`` and estimated row count (``_rows``) of the most frequent keys."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / above)
    return (
        df.select(*key)
        .sample(fraction=fraction, seed=0)
        .groupBy(xxhash64(*key).alias("_key_hash"))
        .agg(floor(count("*") / fraction).alias("_rows"))
        .filter(col("_rows") > above)
        .orderBy(desc("_rows"))
        .limit(max_keys)
    )


def find_hot_keys(
    df: DataFrame, key: Sequence[str], above: int = HOT_KEY_ROWS
) -> HotKeys:
    """Estimate which keys have more than ``above`` rows, shuffling only a sample of the keys."""
    if estimate_input_bytes(df) < above * _MIN_BYTES_PER_ROW:
        return HotKeys({})
    return HotKeys(
        dict(_estimate_top_key_counts(df, key, above, _MOST_HOT_KEYS).collect())
    )


def row_salt(df: DataFrame, num_buckets: Column | int) -> Column:
    """Return a salt below ``num_buckets`` that spreads even duplicates and is stable on retry."""
    hash_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]
    return pmod(F.hash(spark_partition_id(), *hash_cols), num_buckets)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    rows_per_share: int = HOT_KEY_ROWS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run ``left.join(right, key, how)``, splitting each hot key's left rows into salt buckets.

    The right rows of a hot key are replicated once per bucket. Other keys are joined as usual.
    Detecting hot keys requires a scan of ``left``, unless they are passed as ``hot``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    hot = find_hot_keys(left, key, rows_per_share) if hot is None else hot
    if not hot:
        return left.join(right, list(key), how)

    if left.select(*key).dtypes != right.select(*key).dtypes:
        # Cast join keys to a common type, since equal values of different types hash differently.
        common_schema = left.select(*key).union(right.select(*key)).schema
        key_casts = {
            field.name: col(field.name).cast(field.dataType) for field in common_schema
        }
        return salted_join(
            left.withColumns(key_casts),
            right.withColumns(key_casts),
            key,
            how,
            rows_per_share,
        )

    if len(hot.rows) < _MOST_HOT_KEYS:
        num_buckets = hot.shares(key, rows_per_share)
    else:
        key_counts = broadcast(
            materialize(
                _estimate_top_key_counts(left, key, rows_per_share, _MAX_LOOKUP_KEYS)
            )
        )
        left, right = (
            side.withColumn("_key_hash", xxhash64(*key)).join(
                key_counts, "_key_hash", "left"
            )
            for side in (left, right)
        )
        required_buckets = ceil(coalesce("_rows", lit(1)) / rows_per_share)
        num_buckets = least(required_buckets, lit(_MAX_SALT_BUCKETS))
    salted_left = left.withColumn("_salt", row_salt(left, num_buckets))
    replicated_right = right.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_left.join(replicated_right, [*key, "_salt"], how).drop(
        "_salt", "_key_hash", "_rows"
    )
