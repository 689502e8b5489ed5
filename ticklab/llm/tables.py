"""Intermediate tables in the shared folder, and joins with lists of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.session import run_dir

#: Rows of one 64-bit column that are broadcast at most: some tens of megabytes on each executor.
BROADCAST_IDS = 1 << 20


def in_small_batches(texts: DataFrame) -> DataFrame:
    """Have Spark hand the rows of texts to Python a few megabytes at a time.

    Its defaults suit short rows; with whole documents, several copies of each batch would
    take much of an executor's memory.
    """
    conf = texts.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return texts


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared folder and read it back.

    This computes the table once and cuts its lineage, and the rows outlive any executor.
    """
    spark = frame.sparkSession
    path = run_dir(spark, name)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def join_ids(frame: DataFrame, ids: DataFrame, column: str, how: str) -> DataFrame:
    """Semi or anti join with a written table of ids that has the one 64-bit column `column`.

    Up to BROADCAST_IDS ids are sent to where the rows lie; more are joined by a shuffle.
    """
    small = ids.count() <= BROADCAST_IDS
    return frame.join(F.broadcast(ids) if small else ids, column, how)
