"""Sort and window operators that avoid moving a whole table or a hot key to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    first,
    lead,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lakeprep.functions.temporal import minute_index
from lakeprep.operators.frames import literal_table
from lakeprep.operators.skew import HotKeys, find_hot_keys
from lakeprep.scratch import materialize

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def sort_with_ties(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort like ``orderBy``, but without sending all tied rows to a single task."""
    return (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order, "_source")
        .sortWithinPartitions(*order)
        .drop("_source")
    )


def sort_computed(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort narrow, distinct rows that are expensive to compute.

    A global sort reads its input twice, first to sample range boundaries. Shuffling beforehand
    lets the second pass reuse the shuffle output instead of recomputing the rows.
    """
    return df.repartition(*df.columns).orderBy(*order)


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Materialize sorted range partitions, adding ``_slice`` (partition ID) and ``_position``."""
    df = sort_with_ties(df, *order) if order else df
    position = monotonically_increasing_id() % (1 << _POSITION_BITS)
    return materialize(
        df.withColumns({"_slice": spark_partition_id(), "_position": position})
    )


def _with_partition_offsets(df: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
    """Add each amount's total over all preceding partitions. Collects one row per partition."""
    sums = [coalesce(F.sum(amount), lit(0)) for amount in amounts.values()]
    offsets, running_totals = [], [0] * len(amounts)
    for partition_id, *totals in sorted(df.groupBy("_slice").agg(*sums).collect()):
        offsets.append((partition_id, *running_totals))
        running_totals = [
            offset + total for offset, total in zip(running_totals, totals)
        ]
    schema = ", ".join(["_slice int", *(f"`{name}` bigint" for name in amounts)])
    return df.join(broadcast(literal_table(df.sparkSession, offsets, schema)), "_slice")


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str] = (),
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Set ``output_col`` to the gapless sequence ``start``, ``start + step`` and so on.

    No shuffle is needed without ``order``. Either way, the numbers are stable across reads.
    """
    with_offsets = _with_partition_offsets(
        _range_partition_and_sort(df, order), {"_earlier": lit(1)}
    )
    row_number = start + step * (col("_earlier") + col("_position"))
    return with_offsets.withColumn(output_col, row_number).drop(
        "_slice", "_position", "_earlier"
    )


def with_running_totals(
    df: DataFrame, order: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a global cumulative sum of each integer amount, including the current row."""
    partition_window = (
        Window.partitionBy("_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: col(name) + coalesce(F.sum(amount).over(partition_window), lit(0))
        for name, amount in amounts.items()
    }
    with_offsets = _with_partition_offsets(
        _range_partition_and_sort(df, order), amounts
    )
    return with_offsets.withColumns(totals).drop("_slice", "_position")


def top_per_group(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits every group to ``n`` rows before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return top_per_group(df, key_cols, order, 1, "_rank").drop("_rank")


def with_next_event_time(
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    output_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the wall-clock time of the next event with the same key, or null for the last event.

    Equivalent to ``lead`` partitioned by key, but hot keys are spread across many tasks. Pass
    ``hot_keys`` if they can be found more cheaply than by computing ``events``.
    """
    hot_keys = find_hot_keys(events, key_cols) if hot_keys is None else hot_keys
    next_time = lead(time_col).over(
        Window.partitionBy(*key_cols).orderBy(asc_nulls_last(time_col))
    )
    if not hot_keys:
        return events.withColumn(output_col, next_time)
    non_skewed = events.filter(~hot_keys.holds(key_cols)).withColumn(
        output_col, next_time
    )
    return non_skewed.unionByName(
        _with_next_event_time_tiered(
            events.filter(hot_keys.holds(key_cols)), key_cols, time_col, output_col
        )
    )


def _with_next_event_time_tiered(
    events: DataFrame, key_cols: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Compute ``lead`` per key in tiers: within a timestamp, within a minute, then across minutes.

    After each tier, only a group's last row is unresolved (``_open``), and it carries the group's
    first timestamp into the next tier. A window partition therefore holds at most one input
    partition, one minute of events, or one row per minute.
    """
    df = events.withColumns(
        {
            output_col: lit(None).cast(events.schema[time_col].dataType),
            "_open": lit(True),
            "_first": col(time_col),
            "_source": spark_partition_id(),
        }
    )
    is_unresolved = col("_open")
    resolved_salt = xxhash64(time_col, "_source")
    tiers = (
        [time_col, "_source"],
        [
            is_unresolved,
            when(is_unresolved, minute_index(time_col)).otherwise(resolved_salt),
        ],
        [when(~is_unresolved, resolved_salt)],
    )
    for tier_cols in tiers:
        window = Window.partitionBy(*key_cols, *tier_cols).orderBy(
            asc_nulls_last(time_col)
        )
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = df.withColumns(
            {
                output_col: when(is_unresolved, lead("_first").over(window)).otherwise(
                    col(output_col)
                ),
                "_open": is_unresolved & lead("_open").over(window).isNull(),
                "_first": first("_first").over(cumulative_window),
            }
        )
    return df.drop("_open", "_first", "_source")


def concat_ordered_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    text: Column,
    order: Sequence[str],
    separator: str,
    bucket: Column,
) -> DataFrame:
    """Return one row per key with ``items`` (row count) and ``list`` (texts concatenated in order).

    ``bucket`` is a coarser form of the sort key, such as the date of a timestamp. Buckets are
    sorted and concatenated in parallel, so a key's final task only combines the partial results.
    """
    sorted_items = sort_array(collect_list(struct(*order, text.alias("_text"))))
    partial_result = struct(
        "_section", array_join("_items._text", separator).alias("text")
    )
    sorted_texts = sort_array(collect_list(partial_result))["text"]
    return (
        df.withColumn("_section", bucket)
        # Map-side aggregation would save nothing, and would shuffle text instead of raw values.
        .repartition(*key_cols, "_section")
        .groupBy(*key_cols, "_section")
        .agg(sorted_items.alias("_items"))
        .groupBy(*key_cols)
        .agg(
            F.sum(array_size("_items")).alias("items"),
            array_join(sorted_texts, separator),
        )
        .toDF(*key_cols, "items", "list")
    )
