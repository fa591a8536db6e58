"""Utilities for listing, renaming and small-file I/O on any Hadoop-compatible file system."""

import uuid
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

# File stream options for landing files, which may have any modification time. By default Spark ignores
# files over a week older than the newest one. The trade-off is that it has to track every path it has seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Spark's readers and file streams ignore names that begin with an underscore.
STAGING_PREFIX = "_draft"


class ManagedFolder:
    """A uniquely named folder under ``parent``, owned by this application. Only such folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._spark = spark

    def publish(self, path: str) -> None:
        """Rename the completed folder to its final ``path``, which must not already exist."""
        _rename(self._spark, self.path, path)
        self.path = path
        _published_folders[path] = self

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
        _published_folders.pop(self.path, None)


class TemporaryFolder(ManagedFolder):
    """A folder that is deleted on application exit, unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        fs, hadoop_path = _resolve_hadoop_path(spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


_published_folders: dict[str, ManagedFolder] = {}


def get_managed_folder(path: str) -> ManagedFolder | None:
    """Return the folder at ``path`` if this application published it, otherwise None."""
    return _published_folders.get(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths into one string in the JVM to avoid a Py4J round trip per path.
    context = spark.sparkContext
    paths = _java_class(context, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _java_class(context, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    write_bytes(spark, folder, name, text.encode())


def write_bytes(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Write a small new file atomically by staging and renaming it."""
    staging_path = f"{folder}/{STAGING_PREFIX}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    _rename(spark, staging_path, f"{folder}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _rename(spark: SparkSession, staging_path: str, final_path: str) -> None:
    (fs, source), (_, target) = _resolve_hadoop_path(
        spark, staging_path
    ), _resolve_hadoop_path(spark, final_path)
    if fs.exists(target):
        raise FileExistsError(f"{final_path} was written by another job")
    if not fs.rename(source, target):
        raise OSError(f"could not rename {staging_path} to {final_path}")


@lru_cache(maxsize=8)
def _java_class(context: SparkContext, name: str):
    return getattr(context._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark.sparkContext, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
