"""Read landing folders as DataFrames with one row per file or one row per record."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    is_valid_utf8,
    length,
    lit,
    posexplode_outer,
    raise_error,
    replace,
    sequence,
    url_encode,
    when,
)

from lakeprep import paths
from lakeprep.operators.frames import register_view
from lakeprep.operators.skew import salted_join
from lakeprep.scratch import materialize, create_scratch_folder
from lakeprep.sources import transfer
from lakeprep.sources.formats import FileFormat

FILE_COLUMNS = ("relative_path", "size_bytes", "last_modified")
FILE_SCHEMA = "relative_path string, size_bytes bigint, last_modified timestamp"

BLOCK_BYTES = 8 << 20
ENTRIES_PER_TASK = 20_000

_BLOCK_KEY = ["relative_path", "block"]
_BLOCK_SCHEMA = f"{FILE_SCHEMA}, block bigint, content binary, error string"

_TASK_BYTES = 64 << 20
_MIN_TASK_BYTES = 256 << 10
# Estimated cost of opening a file, as the bytes that could be read and parsed in the same time.
_LOCAL_OPEN_BYTES = 4 << 10
_REMOTE_OPEN_BYTES = 256 << 10
# gzip can compress text 1000:1, so the large-file threshold is divided by this for gzipped files.
_GZIP_MARGIN = 128
# Blocks up to this size stay within all size limits of Spark's JSON parser.
_MAX_SAFE_PARSE_BYTES = 20_000_000


def matches_path(path: str) -> Column:
    """Match ``relative_path`` by prefix if ``path`` is empty or ends in a slash, else exactly."""
    path_col = col("relative_path")
    return path_col.startswith(path) if path[-1:] in ("", "/") else path_col == path


class Folder:
    """Read-only access to a folder tree that other systems write to."""

    def __init__(
        self, spark: SparkSession, location: str, block_bytes: int = BLOCK_BYTES
    ):
        self.spark = spark
        self.location = paths.qualify_path(spark, location)
        self.uri = paths.as_uri(spark, location)
        self.block_bytes = block_bytes

    def files(
        self, prefix: str = "", entries_per_task: int = ENTRIES_PER_TASK
    ) -> DataFrame:
        """Recursively list ``FILE_COLUMNS`` for files whose relative path starts with ``prefix``.

        Listing runs on the executors. After ``entries_per_task`` entries, a task returns its
        unvisited subfolders for redistribution. The result is a materialized snapshot.
        """
        if not paths.exists(self.spark, self.location):
            raise FileNotFoundError(f"there is no folder {self.location}")
        start_folder = prefix.rpartition("/")[0]
        start_exists = paths.exists(self.spark, f"{self.location}/{start_folder}")
        folders_df = self.spark.range(int(start_exists), numPartitions=1)
        folders_df = folders_df.select(lit(start_folder).alias("relative_path"))

        walk = partial(transfer.walk, self.uri, entries_per_task)
        listings = []
        while True:
            entries_df = materialize(
                folders_df.mapInArrow(walk, f"{FILE_SCHEMA}, is_folder boolean")
            )
            listings.append(entries_df.filter(~col("is_folder")).select(*FILE_COLUMNS))
            folders_df = entries_df.filter("is_folder").select("relative_path")
            if folders_df.isEmpty():
                break
            folders_df = folders_df.repartition(self._parallelism(), "relative_path")
        return reduce(DataFrame.union, listings).filter(
            col("relative_path").startswith(prefix)
        )

    def files_at(self, path: str) -> DataFrame:
        """List the files in a subfolder (given with a trailing slash) or the file at ``path``."""
        return self.files(path).filter(matches_path(path))

    def url(self, relative_path: Column | str) -> Column:
        """Return the URL of a file in this folder."""
        encoded_path = replace(url_encode(relative_path), lit("+"), lit("%20"))
        return concat(lit(f"{self.uri}/"), replace(encoded_path, lit("%2F"), lit("/")))

    def records(
        self, file_format: FileFormat, files: DataFrame | str = ""
    ) -> DataFrame:
        """Read records in place, given a file listing or a path to resolve with ``files_at``.

        Returns ``FILE_COLUMNS``, ``record_number`` (1-based per file), ``value`` and ``error``.
        Nothing is dropped: a file with no records, or an unreadable block, produces a row with a
        null ``record_number``. An error may be reported for one block only, so accept or reject
        whole files, as ``readable`` does.
        """
        files = self.files_at(files) if isinstance(files, str) else files
        is_compressed = col("relative_path").endswith(".gz") & lit(file_format.gzip)
        size_threshold = when(
            is_compressed, self.block_bytes // _GZIP_MARGIN
        ).otherwise(self.block_bytes)
        is_large = col("size_bytes") > size_threshold
        flags = {"is_packed": is_compressed, "is_large": is_large}
        files = files.select(*FILE_COLUMNS).withColumns(flags)
        open_cost_bytes = (
            _LOCAL_OPEN_BYTES if self.uri.startswith("file:") else _REMOTE_OPEN_BYTES
        )
        cost_bytes = col("size_bytes") + open_cost_bytes
        small_bytes, large_bytes = files.agg(
            F.sum(when(~col("is_large"), cost_bytes)),
            F.sum(when(col("is_large"), cost_bytes)),
        ).first()

        small_files_df = _as_whole_files(files.filter(~col("is_large")))
        records_df = _parse_blocks(
            self._fetch(small_files_df, file_format, small_bytes or 0), file_format
        )
        if large_bytes:
            large_file_records_df = self._block_by_block(
                files.filter("is_large"), file_format, large_bytes
            )
            records_df = records_df.unionByName(large_file_records_df)
        return records_df.select(*FILE_COLUMNS, "record_number", "value", "error")

    def _block_by_block(
        self, files_df: DataFrame, file_format: FileFormat, total_bytes: int
    ) -> DataFrame:
        """Parse large files in blocks, offsetting record numbers by the preceding blocks' counts.

        Tasks first try to read blocks by byte range. If every block ends on a record boundary,
        then every block also starts on one. All other files, including compressed ones, are each
        split sequentially by a single task; their blocks are still parsed in parallel.
        """
        is_splittable = ~col("is_packed") & lit(bool(file_format.slicer))
        block_ids = sequence(lit(0), floor((col("size_bytes") - 1) / self.block_bytes))
        splits_df = files_df.filter(is_splittable).withColumn(
            "block", explode(block_ids)
        )
        candidate_offsets_df = _compute_block_offsets(
            self._fetch(splits_df, file_format, total_bytes), file_format
        )
        offsets_df = materialize(candidate_offsets_df.filter("is_cut_cleanly"))
        blocks_df = self._fetch(
            splits_df.join(offsets_df, _BLOCK_KEY, "left_semi"),
            file_format,
            total_bytes,
        )

        unsplittable_df = files_df.join(offsets_df, "relative_path", "left_anti")
        if not unsplittable_df.isEmpty():
            fallback_blocks_df = self._fetch(
                _as_whole_files(unsplittable_df), file_format, total_bytes
            )
            repartitioned_df = fallback_blocks_df.repartition(
                self._tasks_for(total_bytes), *_BLOCK_KEY
            )
            offsets_df = offsets_df.union(
                materialize(_compute_block_offsets(repartitioned_df, file_format))
            )
            blocks_df = blocks_df.union(repartitioned_df)
        return _parse_blocks(
            blocks_df.join(offsets_df, _BLOCK_KEY, "left"), file_format, col("earlier")
        )

    def _fetch(
        self, requests_df: DataFrame, file_format: FileFormat, total_bytes: int
    ) -> DataFrame:
        fetch = partial(
            transfer.fetch,
            self.uri,
            self.block_bytes,
            file_format.slicer,
            file_format.cutter,
        )
        return requests_df.repartition(self._tasks_for(total_bytes)).mapInArrow(
            fetch, _BLOCK_SCHEMA
        )

    def _tasks_for(self, total_bytes: int) -> int:
        usable_cores = min(
            self._parallelism(), math.ceil(total_bytes / _MIN_TASK_BYTES)
        )
        return max(2, usable_cores, math.ceil(total_bytes / _TASK_BYTES))

    def _parallelism(self) -> int:
        return self.spark.sparkContext.defaultParallelism


def _as_whole_files(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("block", lit(None).cast("bigint"))


def _block_text() -> tuple[Column, Column]:
    """Return a fetched block's text and whether it is the first block in its file."""
    return col("content").cast("string"), col("block") == 0


def _compute_block_offsets(blocks_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Compute each block's record offset within its file as ``earlier``.

    ``is_cut_cleanly`` is true if every block in the file ends on a record boundary.
    """
    counts_df = blocks_df.select(
        *_BLOCK_KEY, file_format.count(*_block_text()).alias("count")
    )
    ordered_window = Window.partitionBy("relative_path").orderBy("block")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.select(
        *_BLOCK_KEY,
        coalesce(F.sum("count").over(preceding_window), lit(0)).alias("earlier"),
        bool_and(col("count").isNotNull()).over(file_window).alias("is_cut_cleanly"),
    )


def _parse_blocks(
    blocks_df: DataFrame, file_format: FileFormat, record_offset: Column | int = 0
) -> DataFrame:
    is_oversized = length("content") > _MAX_SAFE_PARSE_BYTES
    block_error = coalesce(
        col("error"),
        when(~is_valid_utf8(col("content").cast("string")), "not valid UTF-8"),
        when(col("records").isNull() & (col("size_bytes") == 0), "the file is empty"),
        when(col("records").isNull() & is_oversized, transfer.TOO_LARGE),
        when(col("records").isNull(), file_format.expectation),
    )
    records_df = (
        blocks_df.withColumn("records", file_format.records(*_block_text()))
        .withColumn("error", block_error)
        .withColumn(
            "fault",
            when(is_oversized, transfer.TOO_LARGE).otherwise("malformed record"),
        )
        .select("*", posexplode_outer("records").alias("position", "record"))
        .withColumn("record_number", col("position").cast("bigint") + 1 + record_offset)
    )
    is_malformed = col("record_number").isNotNull() & col("value").isNull()
    return records_df.withColumn("value", file_format.value(col("record"))).select(
        *FILE_COLUMNS,
        "record_number",
        "value",
        coalesce(col("error"), when(is_malformed, col("fault"))).alias("error"),
    )


def assert_within_size_limit() -> Column:
    """Return a predicate that fails the job if a file exceeds a size limit and is otherwise true.

    Views have no load history in which to report oversized files, and must not skip them silently.
    """
    message = concat("relative_path", lit(f" is {transfer.TOO_LARGE}"))
    return assert_true(~col("error").eqNullSafe(transfer.TOO_LARGE), message).isNull()


def every_record(records: DataFrame) -> DataFrame:
    """Filter ``Folder.records`` to rows that contain a record, failing on any unreadable block."""
    message = concat_ws(": ", "relative_path", "error")
    is_unreadable = col("record_number").isNull() & col("error").isNotNull()
    return records.filter(
        when(is_unreadable, raise_error(message)).otherwise(
            col("record_number").isNotNull()
        )
    )


def exclude_failed_files(df: DataFrame) -> DataFrame:
    """Drop all rows of any file (``relative_path``) that has a non-null ``error``.

    The input is materialized first, so reduce it to the required rows and columns beforehand.
    """
    df = materialize(df.filter(assert_within_size_limit()))
    failed_files_df = (
        df.filter(col("error").isNotNull()).select("relative_path").distinct()
    )
    return salted_join(df, failed_files_df, ["relative_path"], "left_anti")


def readable(records: DataFrame) -> DataFrame:
    """Filter ``Folder.records`` to the records of files that have no errors."""
    return exclude_failed_files(records).filter(col("record_number").isNotNull())


class FileView:
    """A named view over files that is defined once and refreshes its listing on each ``read``.

    SQL queries against the view see the files listed by the latest ``read``.
    """

    def __init__(self, name: str, folder: Folder, query: Callable[[Folder], DataFrame]):
        self.name = name
        self.folder = folder
        self.query = query

    def read(self) -> DataFrame:
        """Return a DataFrame over the folder's current files. Their contents are read lazily."""
        return register_view(self.query(self.folder), self.name)

    def snapshot(self, columns: Collection[str] | None = None) -> DataFrame:
        """Materialize a ``read`` so that it no longer depends on the source files.

        If ``columns`` is given, select only those that exist in the view.
        """
        df = self.read()
        selected_cols = [
            name for name in df.columns if columns is None or name in columns
        ]
        return materialize(df.select(selected_cols))


class Inbox(Folder):
    """A staging folder that a job creates and uploads files to.

    This is the only folder type that supports deleting files. It is created under ``parent``, or
    in the shared scratch folder by default, and cannot point to an existing location.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        base_dir = (
            f"{parent}/inbox-{uuid.uuid4().hex}"
            if parent
            else create_scratch_folder(spark, "inbox")
        )
        super().__init__(spark, f"{base_dir}/files")
        self._partial_uri = paths.as_uri(spark, f"{base_dir}/partial")
        paths.make_folder(spark, f"{base_dir}/files")
        paths.make_folder(spark, f"{base_dir}/partial")

    def upload(self, files_df: DataFrame) -> int:
        """Write each ``(relative_path, content)`` row as a file and return the file count.

        An optional ``last_modified`` column sets modification times if the file system allows it.
        """
        return self._each(
            files_df, partial(transfer.store, self.uri, self._partial_uri, None)
        )

    def copy_from(self, source: Folder, files: DataFrame | str = "") -> int:
        """Copy files from ``source``, given a listing or path prefix, and return the file count."""
        files = (
            source.files(files)
            if isinstance(files, str)
            else files.select(*FILE_COLUMNS)
        )
        files = files.repartition(self._parallelism(), "relative_path")
        return self._each(
            files, partial(transfer.store, self.uri, self._partial_uri, source.uri)
        )

    def purge(self, files_df: DataFrame) -> int:
        """Delete uploaded files by ``relative_path`` and return the file count."""
        return self._each(
            files_df.select("relative_path"), partial(transfer.discard, self.uri)
        )

    @staticmethod
    def _each(files_df: DataFrame, action) -> int:
        counts_per_task = files_df.mapInArrow(action, "files bigint").collect()
        return sum(count for (count,) in counts_per_task)
