"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lakeprep import paths

_scoped_folders: ContextVar[list[paths.TemporaryFolder]] = ContextVar("made_in_scope")
_folder_by_dataframe: WeakKeyDictionary[DataFrame, paths.TemporaryFolder] = (
    WeakKeyDictionary()
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeprep-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the checkpoint folder. It is deleted when the application exits."""
    return paths.TemporaryFolder(
        spark, get_checkpoint_folder(spark), f"lakeprep-{purpose}"
    ).location


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends, without waiting for garbage collection."""
    # When threads share a session, only a thread that enabled the setting disables it.
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP) == "true"
    if not was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame and read it back, for results that are reused or must not change.

    Uses Parquet rather than ``checkpoint()`` so that downstream steps benefit from column pruning
    and the optimizer has accurate size statistics when choosing a join strategy.
    """
    spark = df.sparkSession
    folder = paths.TemporaryFolder(spark, get_checkpoint_folder(spark), "lakeprep-rows")
    _scoped_folders.get([]).append(folder)
    with _eager_shuffle_cleanup(spark):
        df.write.parquet(f"{folder.location}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(
        paths.escape_glob(f"{folder.location}/rows")
    )
    _folder_by_dataframe[materialized_df] = folder
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again."""
    for df in materialized_dfs:
        _folder_by_dataframe.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the data materialized in a ``with`` block when the block exits successfully.

    Yields a variant of ``materialize`` for results that must outlive the scope. On failure, all
    data is retained until the application exits, because the exception may reference it.
    """
    parent_folders = _scoped_folders.get([])
    scope_folders = []

    def materialize_in_parent_scope(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        parent_folders.append(scope_folders.pop())
        return materialized_df

    token = _scoped_folders.set(scope_folders)
    try:
        yield materialize_in_parent_scope
    finally:
        _scoped_folders.reset(token)
    for folder in scope_folders:
        folder.remove()
