"""Range and cross joins that avoid Spark's nested loop and Cartesian product plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sequence,
    shiftleft,
    struct,
    zeroifnull,
)

from lakeprep.operators.frames import BROADCAST_BYTES, is_small, estimate_row_bytes
from lakeprep.operators.skew import row_salt, salted_join

# Each range uses the smallest bin width at which it spans at most about 1,024 bins. Widths grow
# by that factor per level, starting from one of these bit counts.
_MIN_BIN_BITS = (10, 13, 16)
_BITS_PER_LEVEL = 10
# Wider bins hold more ranges each, so stop widening once the replication factor is this low.
_REPLICATION_THRESHOLD = 4

_MAX_INLINE_BYTES = 64 << 10


def _bin(value_col: str, bits: Column | str = "_bin_bits") -> Column:
    return call_function("shiftright", col(value_col).cast("long"), bits)


def _bin_bits(low_col: str, high_col: str, min_bits: int) -> Column:
    *levels, max_bits = range(min_bits, 64, _BITS_PER_LEVEL)
    spans = (
        f"(bigint(`{high_col}`) >> {n}) - (bigint(`{low_col}`) >> {n})" for n in levels
    )
    cases = (
        f"WHEN {span} <= {1 << _BITS_PER_LEVEL} THEN {n}"
        for span, n in zip(spans, levels)
    )
    return expr(f"CASE {' '.join(cases)} ELSE {max_bits} END")


def range_join(
    points: DataFrame,
    value_col: str,
    ranges: DataFrame,
    low_col: str,
    high_col: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner join on ``low_col <= value_col <= high_col`` over integers, as an equi-join on bins.

    Each range is exploded into the bins it overlaps, and wide ranges use wide bins to bound
    replication. Each point is probed once per bin width in use, usually one. The binned ranges
    are broadcast if their measured size allows, using wider bins if necessary; otherwise both
    sides are shuffled, with hot bins salted.
    """
    ranges = ranges.filter(col(low_col) <= col(high_col))
    bits_options = [_bin_bits(low_col, high_col, bits) for bits in _MIN_BIN_BITS]
    row_bytes = estimate_row_bytes(ranges)

    def aggregate_bin_stats(bits: Column) -> Column:
        num_bins = _bin(high_col, bits) - _bin(low_col, bits) + 1
        return struct(collect_set(bits), zeroifnull(F.sum(num_bins * row_bytes)))

    input_bytes, *bin_stats = ranges.agg(
        F.sum(row_bytes), *map(aggregate_bin_stats, bits_options)
    ).first()
    for bin_bits, (bits_in_use, binned_bytes) in zip(bits_options, bin_stats):
        if binned_bytes <= max(
            broadcast_bytes, _REPLICATION_THRESHOLD * (input_bytes or 0)
        ):
            break

    ranges_with_bits = ranges.withColumn("_bin_bits", bin_bits)
    binned_ranges = ranges_with_bits.withColumn(
        "_bin", explode(sequence(_bin(low_col), _bin(high_col)))
    )
    probes = points.withColumn("_bin_bits", explode(lit(sorted(bits_in_use) or [0])))
    probes = probes.withColumn("_bin", _bin(value_col))
    # A single long join key lets Spark use its faster hash table; every bin width frees 8 bits.
    join_key = shiftleft("_bin", 8) + col("_bin_bits")
    binned_ranges = binned_ranges.withColumn("_bin", join_key).drop("_bin_bits")
    probes = probes.withColumn("_bin", join_key).drop("_bin_bits")

    if binned_bytes <= broadcast_bytes:
        candidates = probes.join(broadcast(binned_ranges), "_bin")
    else:
        # Force a sort-merge join, because Spark's size estimate ignores the exploded rows.
        candidates = salted_join(probes, binned_ranges.hint("merge"), ["_bin"])
    return candidates.filter(col(value_col).between(col(low_col), col(high_col))).drop(
        "_bin"
    )


def cross_join_values(
    df: DataFrame, values_df: DataFrame, max_inline_bytes: int = _MAX_INLINE_BYTES
) -> DataFrame:
    """Cross join ``df`` with a single-column table, such as a list of sizes.

    If the table's measured size is small, it is inlined as an array literal to avoid a shuffle.
    Otherwise it is replicated once per salt and joined to the salted rows.
    """
    (field,) = values_df.schema
    if is_small(values_df, max_inline_bytes):
        values = [lit(value).cast(field.dataType) for (value,) in values_df.collect()]
        values_array = array(*values).cast(f"array<{field.dataType.simpleString()}>")
        return df.withColumn(field.name, explode(values_array))

    num_salts = df.sparkSession.sparkContext.defaultParallelism
    salted = df.withColumn("_share", row_salt(df, num_salts))
    replicated = values_df.withColumn(
        "_share", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated.hint("merge"), "_share").drop("_share")
