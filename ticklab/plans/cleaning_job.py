"""The job that sorts landed ticks into a clean table and a quarantine.

Both tables are replaced together (see ``ticklab.sources.snapshots``), so a run that fails
leaves the old pair and a rerun gives the same one. Clean ticks are partitioned by UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab import schemas
from ticklab.functions.ticks import utc_day
from ticklab.operators.cleaning import invalid_ticks, judge_ticks
from ticklab.operators.sequence import DEFAULT_ROWS_PER_SPLIT
from ticklab.operators.summaries import valid_ticks
from ticklab.sources import snapshots
from ticklab.sources.tables import asset_counts, parse_ticks
from ticklab.sources.warehouse import staged


def clean_ticks(raw: DataFrame, root: str, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> None:
    """Write the clean ticks of ``raw`` and the quarantine as the current tables at ``root``."""
    ticks = parse_ticks(raw)
    judged = staged(judge_ticks(valid_ticks(ticks), rows_per_split, asset_counts(raw)), "judged-ticks")
    clean = judged.where(F.col("outcome") == "clean").withColumn("day", utc_day("observed_at"))
    # Ranges of days and times: few files for a quiet day, several even ones for a busy day.
    clean = clean.repartitionByRange("day", "observed_at", "asset").drop("outcome")
    quarantine = invalid_ticks(ticks).unionByName(judged.where(F.col("outcome") != "clean"))
    snapshots.publish(root, {"clean": clean, "quarantine": quarantine}, {"clean": ["day"]})


def read_clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean ticks: id, asset, price_usd, observed_at and day."""
    return snapshots.read_current(spark, root, "clean", schemas.CLEAN_TICKS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """All other ticks, each with its outcome."""
    return snapshots.read_current(spark, root, "quarantine", schemas.TICK_OUTCOMES)
