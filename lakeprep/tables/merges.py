"""Merge a batch of rows into a stored table by key. As in SQL, null keys never match.

If the key includes the table's time column, only the partitions that the batch touches are read.
Insert-only merges match on the key columns and then re-read the source for the full rows, so the
source must be deterministic. A merge that would violate a unique constraint is rejected.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    when,
)

from lakeprep.operators.frames import BROADCAST_BYTES, estimate_row_bytes
from lakeprep.operators.ordering import first_per_group
from lakeprep.operators.skew import find_hot_keys, salted_join
from lakeprep.scratch import materialize, scratch_scope
from lakeprep.tables.changes import validate_unique_keys
from lakeprep.tables.stored import StoredTable

log = logging.getLogger(__name__)


class AmbiguousMergeError(ValueError):
    """Raised when source rows that match the same target row have conflicting update values."""


@dataclass(frozen=True)
class MergeReport:
    rows_before: int
    rows_after: int
    updated: int = 0

    @property
    def inserted(self) -> int:
        return self.rows_after - self.rows_before


def _build_merge_report(
    table: StoredTable, rows_before: int, updated_count: int = 0
) -> MergeReport:
    report = MergeReport(rows_before, table.state().row_count, updated_count)
    log.info("merged into %s: %s, %d inserted", table.location, report, report.inserted)
    return report


def _read_merge_candidates(table: StoredTable, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the target rows that match ``keys_df``.

    A single pass over the keys determines the partitions to read, the time range to push down to
    the scan, and whether the keys are small enough for a broadcast semi join.
    """
    state = table.state()
    size_bytes = coalesce(F.sum(estimate_row_bytes(keys_df)), lit(0))
    if (time_column := state.time_column) in keys_df.columns:
        bounds = [agg_fn(time_column).cast("string") for agg_fn in (F.min, F.max)]
        size_bytes, periods, *bounds = keys_df.agg(
            size_bytes, collect_set(state.period_label()), *bounds
        ).first()
        min_time, max_time = (
            lit(bound).cast(keys_df.schema[time_column].dataType) for bound in bounds
        )
        target_df = table.read(table.folders_of(periods)).filter(
            col(time_column).between(min_time, max_time)
        )
    else:
        size_bytes = keys_df.agg(size_bytes).first()[0]
        target_df = table.read()
    if size_bytes <= BROADCAST_BYTES:
        return target_df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    return target_df


@scratch_scope()
def merge_insert(
    table: StoredTable,
    source: DataFrame,
    key: Sequence[str],
    convert: Callable[[DataFrame], DataFrame] | None = None,
) -> MergeReport:
    """Insert the source rows whose key is not yet in the table, including duplicates.

    ``convert`` maps only those rows to the table's schema, avoiding expensive work on matched rows.
    """
    rows_before = table.state().row_count
    if rows_before:
        keys_df = materialize(source.select(*key))
        existing_keys_df = materialize(
            _read_merge_candidates(table, keys_df).select(*key).distinct()
        )
        source = salted_join(
            source, existing_keys_df, key, "left_anti", hot=find_hot_keys(keys_df, key)
        )
    table.append(validate_unique_keys(table, convert(source) if convert else source))
    return _build_merge_report(table, rows_before)


@scratch_scope()
def merge_first_arrivals(
    table: StoredTable, source: DataFrame, key: Sequence[str], arrival: str
) -> MergeReport:
    """For each key, insert only the rows from the load in which that key first arrived.

    ``arrival`` is a column in both source and target that orders the loads. The result is the same
    as one ``merge_insert`` per load, regardless of how loads are grouped or split into batches.
    """
    rows_before = table.state().row_count
    source_keys_df = materialize(source.select(*key, arrival))
    arrivals_df = source_keys_df.withColumn("_stored", lit(False))
    if rows_before:
        existing_df = _read_merge_candidates(table, source_keys_df.select(*key))
        arrivals_df = arrivals_df.union(existing_df.select(*key, arrival, lit(True)))
    first_arrival = coalesce(F.min(when(col("_stored"), col(arrival))), F.min(arrival))
    # Most keys arrive once. Filtering them out usually keeps the right side of the join small.
    repeated_keys_df = materialize(
        arrivals_df.groupBy(*key)
        .agg(
            first_arrival.alias("_first"),
            (F.min(arrival) != F.max(arrival)).alias("_repeated"),
        )
        .filter("_repeated")
    )
    first_arrivals_df = (
        salted_join(
            source,
            repeated_keys_df,
            key,
            "left",
            hot=find_hot_keys(source_keys_df, key),
        )
        .filter(col("_first").isNull() | (col(arrival) == col("_first")))
        .select(*source.columns)
    )
    table.append(table.gathered(validate_unique_keys(table, first_arrivals_df)))
    return _build_merge_report(table, rows_before)


@scratch_scope()
def merge_update(
    table: StoredTable,
    source: DataFrame,
    key: Sequence[str],
    assignments: Mapping[str, Column],
) -> MergeReport:
    """Update matched target rows, evaluating ``assignments`` against the matching source row.

    Multiple source matches count as one if they produce the same values, and raise
    ``AmbiguousMergeError`` otherwise.
    """
    rows_before = table.state().row_count
    new_values = struct(*(value.alias(name) for name, value in assignments.items()))
    changes_df = materialize(
        source.groupBy(*key).agg(
            F.min(new_values).alias("_new"),
            (F.min(new_values) != F.max(new_values)).alias("_ambiguous"),
        )
    )
    candidate_folders = table.folders_for(changes_df)
    ambiguous_df = changes_df.filter("_ambiguous")

    def find_matches(keys_df: DataFrame) -> tuple[list[str], int]:
        return table.find(
            lambda df: salted_join(df, keys_df, key, "left_semi"), candidate_folders
        )

    if not ambiguous_df.isEmpty() and find_matches(ambiguous_df)[1]:
        raise AmbiguousMergeError(
            f"source rows with the same {', '.join(key)} disagree"
        )

    folders, updated_count = find_matches(changes_df)
    if updated_count:
        update_exprs = {
            name: when(col("_new").isNull(), col(name)).otherwise(col("_new")[name])
            for name in assignments
        }
        joined_df = salted_join(table.read(folders), changes_df, key, "left")
        updated_df = joined_df.withColumns(update_exprs).drop("_new", "_ambiguous")
        table.rewrite(validate_unique_keys(table, updated_df, folders), folders)
    return _build_merge_report(table, rows_before, updated_count)


@scratch_scope()
def upsert(
    table: StoredTable,
    source: DataFrame,
    key: Sequence[str],
    preference: Sequence[Column | str],
) -> MergeReport:
    """Upsert the first source row for each key, ordered by ``preference``.

    ``preference`` may use source columns that the table lacks. Keys are assumed to be unique in
    the table, and this function keeps them so. Only folders with a matching key are rewritten.
    """
    state = table.state()
    deduped_df = first_per_group(source, key, preference).select(*state.schema.names)
    if not state.row_count:
        table.rewrite(validate_unique_keys(table, deduped_df), [])
        return _build_merge_report(table, 0)
    deduped_df = materialize(deduped_df)
    keys_df = deduped_df.select(*key)
    candidate_folders = table.folders_for(keys_df)
    folders, _ = table.find(
        lambda df: df.join(keys_df, keys_df.columns, "left_semi"), candidate_folders
    )
    unchanged_df = table.read(folders).join(keys_df, keys_df.columns, "left_anti")
    table.rewrite(
        validate_unique_keys(table, unchanged_df.unionByName(deduped_df), folders),
        folders,
    )
    inserted_count = table.state().row_count - state.row_count
    return _build_merge_report(
        table, state.row_count, deduped_df.count() - inserted_count
    )
