"""Keyed state tables on plain Parquet, written by streaming micro-batches.

Each micro-batch writes its rows to its own ``batch=<id>`` folder with overwrite,
so replaying a batch after a failure replaces what the failed attempt wrote
instead of adding to it (idempotent writes keyed by the batch id).

An *upsert log* holds, per batch, the new version of every key the batch
changed; the table's current state is the newest version of each key. Reading
it is one grouped max-by aggregate over the batch number, which combines map-side.
Every so many batches the current state is also written whole, as a snapshot beside the
log, so that a read takes the newest snapshot and the few batches after it, however long
the log has become.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from ticklab.sources.warehouse import committed, holds_nothing

BATCH = "batch"

# Batches of an upsert log from one snapshot to the next.
SNAPSHOT_EVERY = 50


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH}={int(batch_id)}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def read_batches(
    spark: SparkSession, table: str, schema: StructType | None = None, up_to: int | None = None
) -> DataFrame | None:
    """All batches of a table (with a ``batch`` column), or None if nothing is written."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType(list(schema.fields) + [StructField(BATCH, LongType())]))
    try:
        df = reader.parquet(table)
    except AnalysisException as error:
        if not holds_nothing(error):
            raise
        return None
    if up_to is not None:
        df = df.where(F.col(BATCH) <= F.lit(int(up_to)))
    return df


def read_rows(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    """Every row of every batch, without the batch column (append-style logs)."""
    df = read_batches(spark, table, schema)
    if df is None:
        raise FileNotFoundError(f"nothing written under {table}")
    return df.drop(BATCH)


def _snapshots(table: str) -> str:
    return f"{table.rstrip('/')}-snapshots"


def upsert_batch(
    df: DataFrame,
    table: str,
    batch_id: int,
    keys: Sequence[str],
    schema: StructType | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> None:
    """Log the keys that a micro-batch changed; at every ``snapshot_every``-th, also a snapshot.

    A replay overwrites both, reading earlier snapshots only.
    """
    write_batch(df, table, batch_id)
    if (batch_id + 1) % snapshot_every == 0:
        current = read_latest(df.sparkSession, table, keys, schema, before=batch_id)
        write_batch(current, _snapshots(table), batch_id)


def read_latest(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    schema: StructType | None = None,
    before: int | None = None,
) -> DataFrame:
    """Current state of an upsert log: the newest version (greatest batch) of each key.

    It starts from the newest snapshot, or from the newest of those ``before`` a batch.
    """
    df = read_batches(spark, table, schema)
    if df is None and schema is not None:
        return spark.createDataFrame([], schema)
    if df is None:
        raise FileNotFoundError(f"nothing written under {table}")
    newest = max((n for n in committed(spark, _snapshots(table), BATCH) if before is None or n < before), default=None)
    if newest is not None:
        snapshot = read_batches(spark, _snapshots(table), schema).where(F.col(BATCH) == newest)
        df = df.where(F.col(BATCH) > newest).unionByName(snapshot)
    values = [c for c in df.columns if c not in keys and c != BATCH]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
