"""Keeping the log of streaming state tables short.

The log holds a new version of a row for every batch that changed it, and copies that replays
left. Compacting writes the current version of each row to a new log and then makes that the
one that readers and writers use (see ``ticklab.sources.snapshots``). A failed run leaves the
old log as it was, and repeating a compaction changes nothing. Appending and compacting are
steps of one writer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.schemas import STATE_LOG
from ticklab.sources import snapshots

LOG = "log"
COLUMNS = STATE_LOG.fieldNames()

#: Greater than any entry_id, so that one number orders rows by batch, then by entry.
_ENTRIES = Decimal(10**19)


def compacted(log: DataFrame) -> DataFrame:
    """The newest version of each row of each state table.

    ``trend_metrics`` has one row per id, every other state table one per asset. The newest
    version is that of the greatest batch and, within it, of the greatest entry, wherever it landed.
    """
    by_id = F.col("state_table") == "trend_metrics"
    newest = F.col("batch_id") * F.lit(_ENTRIES) + F.col("entry_id")
    best = log.groupBy("state_table", F.when(by_id, F.col("id")).alias("_id"), F.when(~by_id, F.col("asset")).alias("_asset")).agg(
        F.max_by(F.struct(*COLUMNS), newest.cast("decimal(38,0)")).alias("_row")
    )
    return best.select("_row.*")


def append_entries(entries: DataFrame, root: str) -> None:
    """Add entries to the log at ``root``, or start it with them."""
    path = snapshots.current_path(entries.sparkSession, root, LOG)
    if path:
        entries.select(COLUMNS).write.mode("append").parquet(path)
    else:
        snapshots.publish(root, {LOG: entries.select(COLUMNS)})


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """All entries of the current log."""
    return snapshots.read_current(spark, root, LOG, STATE_LOG)


def compact_log(spark: SparkSession, root: str) -> None:
    """Replace the log at ``root`` by its compacted form."""
    snapshots.publish(root, {LOG: compacted(read_log(spark, root))})


# Reference SQL (DuckDB): the compacted log.
STATE_COMPACTION_SQL = """
SELECT * EXCLUDE (place) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY state_table, CASE WHEN state_table = 'trend_metrics' THEN id END,
                 CASE WHEN state_table <> 'trend_metrics' THEN asset END
    ORDER BY batch_id DESC, entry_id DESC) AS place
  FROM state_log) WHERE place = 1"""
