"""Stream sources and triggers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ticklab import schemas

DEFAULT_INTERVAL = "30 seconds"


def table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A warehouse table read as a stream of landed Parquet files (declared schema).

    The table may be one file or a folder of files; new files are picked up as
    they land, oldest first.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # A one-character class turns the path into a glob, which the file source
    # accepts for a single file as well as for a folder.
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def folder_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Files landing in ``folder``, read with table ``name``'s schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def with_trigger(
    writer: DataStreamWriter, available_now: bool, interval: str = DEFAULT_INTERVAL
) -> DataStreamWriter:
    """Run until caught up and stop, or every ``interval`` (30 s by default)."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)
