"""Sets of tables that are replaced together, on plain Parquet.

``publish`` writes the tables of a set to a folder of their own and then adds one row to
the set's list of commits. Readers take the folder that the newest commit names, so they see
all tables as they were before or as they are after, whenever a run fails: what it
wrote before its commit is never read, and the next run starts afresh. One writer per set
is assumed. Older folders stay until whoever runs the warehouse removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklab.sources.warehouse import read
from ticklab.schemas import COMMITS


def _newest(spark: SparkSession, root: str):
    return read(spark, f"{root}/commits", COMMITS).orderBy(F.desc("number")).first()


def publish(root: str, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> None:
    """Replace the set of tables at ``root`` by the given ones, all at once."""
    folder = f"set-{uuid.uuid4().hex[:12]}"
    for name, table in tables.items():
        writer = table.write
        if columns := (partition_by or {}).get(name):
            writer = writer.partitionBy(*columns)
        writer.parquet(f"{root}/{folder}/{name}")
    spark = next(iter(tables.values())).sparkSession
    newest = _newest(spark, root)
    commit = spark.createDataFrame([(newest["number"] + 1 if newest else 0, folder)], COMMITS)
    commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")


def current_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Where the current version of a table of the set lies, or None before the first commit."""
    newest = _newest(spark, root)
    return f"{root}/{newest['folder']}/{name}" if newest else None


def read_current(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """The current version of one table of the set; before the first commit it is empty."""
    path = current_path(spark, root, name)
    return read(spark, path, schema) if path else spark.createDataFrame([], schema)
