"""Source tables as streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearken.sources import fs
from hearken.sources.catalog import SOURCE_SCHEMAS


def source_identity(spark: SparkSession, path: str) -> str:
    """Names a stream source: its path, plus modification time and size for a file.

    A landing folder is identified by its path, since new data arrives as new
    files.  A single file replaced in place is new data under an old name,
    which a file stream would skip; its time and size tell the two apart.
    """
    path = path.rstrip("/")
    stamp = fs.file_stamp(spark, path)
    if stamp is None:
        return path
    return f"{path}@{stamp[0]}:{stamp[1]}"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source watches folders (or glob patterns); a single file is turned
    into a pattern that matches exactly that file.
    """
    path = path.rstrip("/")
    if fs.is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def table_stream(spark: SparkSession, path: str, table: str = "campaign",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table as a stream, under its declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def event_time(local_clock: Column | str) -> Column:
    """A zoned timestamp whose UTC clock reads the local clock time.

    Watermarks need zoned timestamps; this conversion does not depend on the
    session time zone, so day windows start at local midnight everywhere.
    """
    c = F.col(local_clock) if isinstance(local_clock, str) else local_clock
    return F.timestamp_seconds(F.unix_timestamp(c))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp made by ``event_time``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))
