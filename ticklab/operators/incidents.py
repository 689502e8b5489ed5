"""Incidents: unbroken series of failed runs of one quality check.

A check's runs are numbered by how many incidents have begun up to them, so an incident's
failed runs and the passed runs that follow it share a number, and one grouped aggregate
gives its start, end, length and recovery. Long histories are cut into time ranges; each is
summed up on its own, and what a range holds before its first new incident belongs to the
last one begun in an earlier range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklab.operators.sequence import DEFAULT_ROWS_PER_SPLIT, HALO, SPLIT, with_lookback


def check_runs(log: DataFrame) -> DataFrame:
    """``check_name, run_at, failed``: a run fails if any of its rows is anything but ``pass``."""
    failed = F.max(~F.col("status").eqNullSafe("pass")).alias("failed")
    return log.groupBy("check_name", "run_at").agg(failed)


def check_incidents(log: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """One row per incident; ``recovered_at`` is the check's next passed run, or NULL.

    Runs of the suite that have no row for a check neither end nor extend its incidents.
    """
    framed = with_lookback(check_runs(log), "check_name", "run_at", "run_at", 1, rows_per_split, log.groupBy("check_name").agg(F.count(F.lit(1)).alias("_n")))
    order = Window.partitionBy("check_name", SPLIT).orderBy("run_at")
    starts = F.col("failed") & ~F.coalesce(F.lag("failed").over(order), F.lit(False))
    numbered = (
        framed.withColumn("_starts", starts)
        .where(~F.col(HALO))
        .withColumn("_begun", F.count_if("_starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    parts = numbered.groupBy("check_name", SPLIT, "_begun").agg(
        F.min(F.when(F.col("failed"), F.col("run_at"))).alias("started_at"),
        F.max(F.when(F.col("failed"), F.col("run_at"))).alias("last_failed_at"),
        F.count_if("failed").alias("failed_runs"),
        F.min(F.when(~F.col("failed"), F.col("run_at"))).alias("recovered_at"),
    )
    by_split = Window.partitionBy("check_name").orderBy(SPLIT, "_begun").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    incidents = parts.withColumn("_incident", F.count_if(F.col("_begun") > 0).over(by_split)).groupBy("check_name", "_incident")
    return incidents.agg(
        F.min("started_at").alias("started_at"),
        F.max("last_failed_at").alias("last_failed_at"),
        F.sum("failed_runs").alias("failed_runs"),
        F.min("recovered_at").alias("recovered_at"),
    ).where(F.col("_incident") > 0).drop("_incident")


# Reference SQL (DuckDB): runs of failures, told apart by the number of passed runs before them.
CHECK_INCIDENTS_SQL = """
WITH runs AS (
  SELECT check_name, run_at, bool_or(status IS DISTINCT FROM 'pass') AS failed FROM dq_check_results GROUP BY ALL),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT failed) OVER (PARTITION BY check_name ORDER BY run_at) AS passed,
    min(run_at) FILTER (WHERE NOT failed) OVER (
      PARTITION BY check_name ORDER BY run_at ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovers
  FROM runs)
SELECT check_name, min(run_at) AS started_at, max(run_at) AS last_failed_at, count(*) AS failed_runs,
       min(recovers) AS recovered_at
FROM numbered WHERE failed GROUP BY check_name, passed"""
