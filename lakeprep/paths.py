"""File utilities built on the Hadoop FileSystem API, using Spark's configuration."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified path, including its scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def as_uri(spark: SparkSession, location: str) -> str:
    """Return the location as an absolute, percent-encoded URI."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def escape_glob(location: str) -> str:
    """Escape the characters that Spark's readers interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of direct subfolders, or an empty list if the location is missing."""
    file_system, path = _resolve(spark, location)
    if not file_system.exists(path):
        return []
    entries = file_system.listStatus(path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write text to a new file, failing if the file already exists."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def count_row_groups(spark: SparkSession, location: str) -> int:
    """Return the number of row groups in a Parquet file, which is its maximum read parallelism."""
    _, path = _resolve(spark, location)
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(reader_class.open(spark._jsc.hadoopConfiguration(), path)) as reader:
        return reader.getRowGroups().size()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a completed file or folder to its final path, failing if the target already exists."""
    file_system, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"{target} was published by another writer")
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


class TemporaryFolder:
    """A uniquely named folder, deleted on application exit unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
