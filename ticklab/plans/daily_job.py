"""The whole daily flow in one run: from landed polls to the daily report.

Polls become ticks, ticks become trend rows, both are checked, and the report is written from
the new trend rows and checks. Each step appends to its table under ``root``. A failed check
doesn't stop the report, which is where it is shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab import schemas
from ticklab.functions.ticks import tick_time_text
from ticklab.operators.quality import DEFAULT_MAX_AGE_MINUTES
from ticklab.plans.checks_job import run_check_suite, run_integrity_gate
from ticklab.plans.ingest_job import IngestPaths, ingest
from ticklab.plans.report import write_daily_report
from ticklab.plans.trend_job import run_trend_job
from ticklab.sources.warehouse import read


def run_daily_flow(
    payloads: DataFrame, watchlist: DataFrame, root: str, as_of, window: int = 5, max_age_minutes: int = DEFAULT_MAX_AGE_MINUTES
) -> bool:
    """Run all steps on new polls and write the report of ``as_of``'s date to ``root/daily_report``.

    Returns whether the integrity gate over the tick and trend tables passed.
    """
    spark = payloads.sparkSession
    paths = IngestPaths(f"{root}/raw_prices", f"{root}/rejected_payloads", f"{root}/missing_quotes", f"{root}/_parsed_polls")
    ingest(payloads, watchlist, paths)
    ticks = read(spark, paths.ticks, schemas.TICKS).withColumn("observed_at", tick_time_text("observed_at"))
    trends, checks = f"{root}/trend_metrics", f"{root}/dq_check_results"
    run_trend_job(ticks, trends, window)
    stored = read(spark, trends, schemas.TREND_METRICS)
    run_check_suite(ticks, stored, checks, as_of, max_age_minutes)
    _, sound = run_integrity_gate(ticks, stored)
    write_daily_report(stored, read(spark, checks, schemas.DQ_CHECK_RESULTS), as_of, f"{root}/daily_report")
    return sound
