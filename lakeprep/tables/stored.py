"""Versioned Parquet tables with atomic write-then-rename commits.

Spark cannot overwrite Parquet that it is reading, and a failed append can leave partial output
behind. So every change is written to a staging folder and committed with a single rename::

    orders/
      v00000001/table.json
      v00000002/table.json  added/*.parquet
      v00000003/table.json  rewritten/*.parquet

``table.json`` holds the schema, the data folders of that version, and small properties such as
the next value of a sequence, so these are committed atomically with the data. Committed versions
are never modified or deleted. This requires a single writer per table and a file system with
atomic folder renames.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, regexp_extract, trunc
from pyspark.sql.types import StructType

from lakeprep import paths
from lakeprep.tables.schema import enforce_schema, build_schema, storage_schema

# By default a file stream ignores files that are a week older than the newest it has seen.
WATCH_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Spark's partition value for rows whose time column is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableState:
    """Table metadata stored in ``table.json``. Folder paths are relative to the table root."""

    version: int
    schema: StructType
    time_column: str | None = None
    period: str = "week"
    folders: Sequence[str] = ()
    history_folders: Sequence[str] = ()
    row_count: int = 0
    properties: Mapping[str, Any] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()}, indent=1)

    @classmethod
    def from_json(cls, text: str) -> TableState:
        values = json.loads(text)
        return cls(**{**values, "schema": StructType.fromJson(values["schema"])})

    def period_of_row(self) -> Column:
        """Return each row's partition value: the first day of its period."""
        day = col(self.time_column).cast("date")
        return day if self.period == "day" else trunc(day, self.period)

    def period_label(self) -> Column:
        """Return ``period_of_row`` as it appears in partition folder names."""
        return coalesce(self.period_of_row().cast("string"), lit(_NULL_PARTITION))


def _parse_period(folder: str) -> str:
    return folder.rpartition("/_period=")[2]


class StoredTable:
    """A handle to the table at a location.

    No table state is cached, so creating a new handle is equivalent to a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        commit_properties: Mapping[str, Any] | None = None,
    ):
        self.spark = spark
        self.location = paths.qualify_path(spark, location)
        self._marks = dict(commit_properties or {})

    def __repr__(self) -> str:
        return f"StoredTable({self.location!r})"

    def marked(self, properties: Mapping[str, Any]) -> StoredTable:
        """Return a handle whose commits also set these properties, atomically with the data."""
        return StoredTable(self.spark, self.location, {**self._marks, **properties})

    def exists(self) -> bool:
        return self._has_version(1)

    def version(self) -> int:
        """Return the latest version number, using binary search to avoid listing all versions."""
        low, high = 0, 1
        while self._has_version(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has_version(mid) else (low, mid)
        return low

    def state(self) -> TableState:
        if not (version := self.version()):
            raise FileNotFoundError(f"there is no table at {self.location}")
        metadata_path = self._path(f"{self._version_folder(version)}/table.json")
        return TableState.from_json(paths.read_text(self.spark, metadata_path))

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given folders. Later commits do not affect it."""
        state = self.state()
        folders = state.folders if folders is None else folders
        return self._scan(folders, storage_schema(state.schema))

    def read_history(self, schema: str) -> DataFrame:
        """Read the ``history`` records appended since the table was last truncated or replaced."""
        return self._scan(self.state().history_folders, schema)

    def read_added(self, after_version: int, end_version: int) -> DataFrame:
        """Read the rows appended after ``after_version``, up to and including ``end_version``."""
        folders = [
            f"{self._version_folder(version + 1)}/added"
            for version in range(after_version, end_version)
        ]
        return self.read(
            [
                folder
                for folder in folders
                if paths.exists(self.spark, self._path(folder))
            ]
        )

    def stream_added(self) -> DataFrame:
        """Return a stream of all past and future appends. Other changes are not included."""
        reader = self.spark.readStream.schema(storage_schema(self.state().schema))
        return reader.options(**WATCH_OPTIONS).parquet(
            f"{paths.escape_glob(self.location)}/v*/added"
        )

    def folders_for(self, df: DataFrame) -> list[str]:
        """Return the folders that may contain rows matching ``df`` on the time column."""
        state = self.state()
        if state.time_column not in df.columns or not state.folders:
            return list(state.folders)
        return self.folders_of(df.agg(collect_set(state.period_label())).first()[0])

    def folders_of(self, periods: Collection[str]) -> list[str]:
        """Return the partition folders for the given ``TableState.period_label`` values."""
        return [
            folder
            for folder in self.state().folders
            if _parse_period(folder) in periods
        ]

    def folders_from(self, start_date: date) -> list[str]:
        """Return the folders that may contain rows whose time is null or at least ``start_date``."""
        state = self.state()
        if not state.time_column:
            return list(state.folders)
        min_label = str(
            start_date
            if state.period == "day"
            else start_date - timedelta(days=start_date.weekday())
        )
        labels = {folder: _parse_period(folder) for folder in state.folders}
        return [
            folder
            for folder, label in labels.items()
            if label == _NULL_PARTITION or label >= min_label
        ]

    def find(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        folders: Sequence[str] | None = None,
    ) -> tuple[list[str], int]:
        """Return the folders containing rows matched by ``filter_fn``, and the match count."""
        matched_df = filter_fn(
            self.read(folders).withColumn("_file", col("_metadata.file_path"))
        )
        folder_suffix = regexp_extract(
            "_file", r"/(v[0-9]+/\w+(?:/_period=[^/]*)?)/[^/]*$", 1
        )
        folder_counts = dict(
            matched_df.groupBy("_file")
            .count()
            .groupBy(folder_suffix)
            .sum("count")
            .collect()
        )
        matched_folders = [
            folder
            for folder in self.state().folders
            if folder.endswith(tuple(folder_counts))
        ]
        return matched_folders, sum(folder_counts.values())

    def create(
        self,
        schema: str | StructType,
        df: DataFrame | None = None,
        *,
        time_column: str | None = None,
        period: str = "week",
        properties: Mapping[str, Any] | None = None,
        if_exists: str = "fail",
    ) -> StoredTable:
        """Create the table, optionally populated from ``df``.

        ``if_exists`` is ``fail``, ``keep`` or ``replace``. If ``time_column`` (a date or wall-clock
        timestamp) is set, the table is partitioned by ``period`` (``day`` or ``week``), so that
        merges read and rewrite only the affected partitions.
        """
        if period not in ("day", "week"):
            raise ValueError(f"period cannot be {period!r}")
        if self._is_to_be_created(if_exists):
            empty_state = TableState(
                self.version(), build_schema(schema), time_column, period
            )
            self._publish(empty_state, df, properties=properties)
        return self

    def append(
        self,
        df: DataFrame,
        *,
        history: DataFrame | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> int:
        """Append rows, with optional load history, and return the number of rows added."""
        previous_state = self.state()
        return (
            self._publish(previous_state, df, history, properties).row_count
            - previous_state.row_count
        )

    def rewrite(
        self,
        df: DataFrame,
        folders: Sequence[str] | None = None,
        *,
        schema: StructType | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace the given folders, or the whole table, with ``df``."""
        state = self.state()
        replaced_folders = set(state.folders if folders is None else folders)
        if not replaced_folders <= set(state.folders):
            raise RuntimeError(f"another writer has rewritten rows of {self.location}")
        retained_folders = [
            folder for folder in state.folders if folder not in replaced_folders
        ]
        retained_count = (
            state.row_count - self.read(sorted(replaced_folders)).count()
            if retained_folders
            else 0
        )
        base_state = replace(
            state,
            schema=schema or state.schema,
            folders=retained_folders,
            row_count=retained_count,
        )
        self._publish(base_state, df, properties=properties, kind="rewritten")

    def truncate(self) -> None:
        """Remove all rows and load history, preserving the schema and sequences."""
        self._publish(
            replace(self.state(), folders=(), history_folders=(), row_count=0)
        )

    def compact(self) -> None:
        """Compact small files into fewer, larger ones without changing the data."""
        state, history_df = self.state(), None
        if state.history_folders:
            history_df = self.spark.read.parquet(*self._patterns(state.history_folders))
            history_df = history_df.hint("rebalance")
        empty_state = replace(state, folders=(), history_folders=(), row_count=0)
        self._publish(
            empty_state, self.gathered(self.read()), history_df, kind="rewritten"
        )

    def compact_crowded(self, most_folders: int) -> None:
        """Compact only the partitions that span more than ``most_folders`` folders."""
        folders = self.state().folders
        counts = Counter(map(_parse_period, folders))
        if folders_to_compact := [
            folder for folder in folders if counts[_parse_period(folder)] > most_folders
        ]:
            self.rewrite(
                self.gathered(self.read(folders_to_compact)), folders_to_compact
            )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that each table partition is written as a few large files."""
        state = self.state()
        if not state.time_column:
            return df.hint("rebalance")
        with_period_df = df.withColumn("_period", state.period_of_row())
        return with_period_df.hint("rebalance", "_period").drop("_period")

    def copy_to(self, target: StoredTable, if_exists: str = "fail") -> StoredTable:
        """Create ``target`` as a deep copy of the current snapshot."""
        state = self.state()
        return target.create(
            state.schema,
            self.read(state.folders),
            time_column=state.time_column,
            period=state.period,
            properties=state.properties,
            if_exists=if_exists,
        )

    def _is_to_be_created(self, if_exists: str) -> bool:
        if if_exists not in ("fail", "keep", "replace"):
            raise ValueError(f"if_exists cannot be {if_exists!r}")
        if if_exists == "fail" and self.exists():
            raise FileExistsError(f"there already is a table at {self.location}")
        return if_exists == "replace" or not self.exists()

    def _publish(
        self,
        base_state: TableState,
        df: DataFrame | None = None,
        history: DataFrame | None = None,
        properties: Mapping[str, Any] | None = None,
        kind: str = "added",
    ) -> TableState:
        version_folder = self._version_folder(base_state.version + 1)
        staging_folder = f"_unpublished/{uuid.uuid4().hex}"
        properties = {**base_state.properties, **self._marks, **(properties or {})}
        state = replace(
            base_state, version=base_state.version + 1, properties=properties
        )

        if df is not None:
            staged_paths = self._write(
                enforce_schema(df, state.schema), f"{staging_folder}/{kind}", state
            )
            if row_count := self._scan(
                staged_paths, storage_schema(state.schema)
            ).count():
                folders = [
                    *state.folders,
                    *(
                        path.replace(staging_folder, version_folder)
                        for path in staged_paths
                    ),
                ]
                state = replace(
                    state, folders=folders, row_count=state.row_count + row_count
                )
        if history is not None:
            history.write.parquet(self._path(f"{staging_folder}/history"))
            state = replace(
                state,
                history_folders=[*state.history_folders, f"{version_folder}/history"],
            )

        paths.write_text(
            self.spark, self._path(f"{staging_folder}/table.json"), state.to_json()
        )
        paths.rename(self.spark, self._path(staging_folder), self._path(version_folder))
        return state

    def _write(self, df: DataFrame, folder: str, state: TableState) -> list[str]:
        if not state.time_column:
            df.write.parquet(self._path(folder))
            return [folder]
        with_period_df = df.withColumn("_period", state.period_of_row())
        with_period_df.write.partitionBy("_period").parquet(self._path(folder))
        return [
            f"{folder}/{name}"
            for name in paths.list_subfolders(self.spark, self._path(folder))
        ]

    def _scan(self, folders: Sequence[str], schema: str | StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*self._patterns(folders))
        # An explicitly empty relation lets the optimizer eliminate joins against it.
        return df if folders else df.filter(lit(False))

    def _patterns(self, folders: Sequence[str]) -> list[str]:
        return [paths.escape_glob(self._path(folder)) for folder in folders]

    def _has_version(self, version: int) -> bool:
        return paths.exists(self.spark, self._path(self._version_folder(version)))

    def _path(self, folder: str) -> str:
        return f"{self.location}/{folder}"

    @staticmethod
    def _version_folder(version: int) -> str:
        return f"v{version:08d}"
