"""Path checks on whatever file system a path names (local, HDFS, object stores).

PySpark has no public file-system API, so these go through Hadoop's
``FileSystem`` with the session's own Hadoop configuration -- the same
client Spark uses to read and write the paths.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath) if fs.exists(jpath) else None


def exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def is_file(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and bool(status.isFile())


def file_stamp(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """(modification time in ms, length in bytes) of a file; None otherwise."""
    status = _status(spark, path)
    if status is None or not status.isFile():
        return None
    return int(status.getModificationTime()), int(status.getLen())


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it doesn't exist."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(jpath, False).close()


def size(spark: SparkSession, path: str) -> int:
    """Bytes in all files of a folder; 0 if it doesn't exist."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(jpath).getLength()) if fs.exists(jpath) else 0
