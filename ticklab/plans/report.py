"""The daily report as a table.

Two sections, stamped with the report date and time (stamps only: nothing is
filtered by date):

* ``trends``: every trend row at its asset's newest window end (ties kept);
* ``checks``: every row of the newest check run, with ``failed`` = status is not
  exactly ``pass``.

An empty section gives one placeholder row whose ``note`` says so. The report is
written partitioned by ``report_date``; rerunning a day replaces that day only.

``report_archive`` gives the reports of past days as they would have read then, all from one
pass over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklab.functions.ticks import utc_day, utc_timestamp
from ticklab.operators.views import latest_check_run, latest_trend
from ticklab.sources import warehouse

EMPTY_NOTE = "No data available."

REPORT_COLUMNS = [
    ("report_date", "date"),
    ("generated_at", "timestamp"),
    ("section", "string"),
    ("asset", "string"),
    ("moving_avg_usd", "double"),
    ("volatility", "double"),
    ("momentum", "double"),
    ("trend_label", "string"),
    ("window_end", "timestamp"),
    ("check_name", "string"),
    ("status", "string"),
    ("details", "string"),
    ("run_at", "timestamp"),
    ("failed", "boolean"),
    ("note", "string"),
]


def _shape(df: DataFrame, stamps: dict) -> DataFrame:
    present = set(df.columns)
    cols = []
    for name, kind in REPORT_COLUMNS:
        if name in stamps:
            cols.append(stamps[name].alias(name))
        elif name in present:
            cols.append(F.col(name).cast(kind).alias(name))
        else:
            cols.append(F.lit(None).cast(kind).alias(name))
    return df.select(*cols)


def _with_placeholder(section: DataFrame, name: str, stamps: dict) -> DataFrame:
    rows = _shape(section.withColumn("note", F.lit(None).cast("string")), {**stamps, "section": F.lit(name)})
    empty = section.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0).select(
        F.lit(EMPTY_NOTE).alias("note")
    )
    return rows.unionByName(_shape(empty, {**stamps, "section": F.lit(name)}))


def daily_report(trends: DataFrame, check_log: DataFrame, as_of) -> DataFrame:
    """The report rows for ``as_of`` (a UTC time)."""
    generated = utc_timestamp(as_of) if not isinstance(as_of, F.Column) else as_of
    stamps = {"report_date": utc_day(generated), "generated_at": generated}
    newest_trends = latest_trend(trends, ordered=False)
    newest_checks = latest_check_run(check_log).withColumn(
        "failed", ~F.col("status").eqNullSafe("pass")
    )
    return _with_placeholder(newest_trends, "trends", stamps).unionByName(
        _with_placeholder(newest_checks, "checks", stamps)
    )


def write_daily_report(trends: DataFrame, check_log: DataFrame, as_of, path: str) -> int:
    """Write (or replace) the report of ``as_of``'s date; returns rows written."""
    return warehouse.overwrite_partitions(daily_report(trends, check_log, as_of), path, ["report_date"])


def _as_read_then(rows: DataFrame, keys: list[str], time: str, first: F.Column, last: F.Column) -> DataFrame:
    """``rows`` with ``report_date``: each day's rows at the greatest ``time`` so far, by ``keys``.

    A row first counts in the report made at the midnight on or after its time, and stays
    until rows with a greater time appear. Only such times are spread over the days.
    """
    midnight = F.date_add(utc_day(F.timestamp_micros(F.unix_micros(time) - 1)), 1)
    newest = rows.groupBy(*keys, F.greatest(midnight, first).alias("_from")).agg(F.max(time).alias(time)).where(F.col("_from") <= last)
    following = F.lead("_from").over(Window.partitionBy(*keys).orderBy("_from"))
    spans = newest.withColumn("_to", F.coalesce(F.date_sub(following, 1), last))
    days = spans.select(*keys, time, F.explode(F.sequence("_from", "_to")).alias("report_date"))
    return rows.join(days, [*keys, time])


def report_archive(trends: DataFrame, check_log: DataFrame, first: str, last: str) -> DataFrame:
    """The reports made at 00:00 UTC of every day from ``first`` to ``last`` (ISO dates).

    Each is what ``daily_report`` gives for the rows up to then.
    """
    bounds = F.lit(first).cast("date"), F.lit(last).cast("date")
    every = trends.sparkSession.range(1).select(F.explode(F.sequence(*bounds)).alias("report_date"))
    stamps = {"report_date": F.col("report_date"), "generated_at": F.timestamp_seconds(F.unix_date("report_date").cast("long") * 86_400)}
    checks = _as_read_then(check_log, [], "run_at", *bounds).withColumn("failed", ~F.col("status").eqNullSafe("pass"))
    sections = {
        "trends": _as_read_then(trends, ["asset"], "window_end", *bounds).drop("id", "window_size"),
        "checks": checks.drop("id", "target_table"),
    }
    reports = []
    for name, rows in sections.items():
        empty = every.join(rows.select("report_date").distinct(), "report_date", "left_anti").withColumn("note", F.lit(EMPTY_NOTE))
        reports += [_shape(part, {**stamps, "section": F.lit(name)}) for part in (rows, empty)]
    return reports[0].unionByName(reports[1]).unionByName(reports[2]).unionByName(reports[3])


def write_report_archive(trends: DataFrame, check_log: DataFrame, first: str, last: str, path: str) -> int:
    """Write (or replace) the reports of all days from ``first`` to ``last``; returns rows written."""
    reports = report_archive(trends, check_log, first, last)
    return warehouse.overwrite_partitions(reports.repartition("report_date"), path, ["report_date"])


# Reference SQL (DuckDB): every report day with the rows up to it.
REPORT_ARCHIVE_SQL = f"""
WITH days AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-05-02 00:00:00+00', TIMESTAMPTZ '2026-05-29 00:00:00+00', INTERVAL 1 DAY)) AS as_of),
trends AS (
  SELECT *, rank() OVER (PARTITION BY as_of, asset ORDER BY window_end DESC) AS age
  FROM days JOIN trend_metrics ON window_end <= as_of),
checks AS (
  SELECT *, rank() OVER (PARTITION BY as_of ORDER BY run_at DESC) AS age FROM days JOIN dq_check_results ON run_at <= as_of),
parts AS (
  SELECT d.as_of, 'trends' AS section, asset, moving_avg_usd, volatility, momentum, trend_label, window_end,
         NULL AS check_name, NULL AS status, NULL AS details, NULL AS run_at, NULL AS failed,
         CASE WHEN t.as_of IS NULL THEN '{EMPTY_NOTE}' END AS note
  FROM days d LEFT JOIN (SELECT * FROM trends WHERE age = 1) t ON t.as_of = d.as_of
  UNION ALL
  SELECT d.as_of, 'checks', NULL, NULL, NULL, NULL, NULL, NULL, check_name, status, details, run_at,
         CASE WHEN c.as_of IS NOT NULL THEN status IS DISTINCT FROM 'pass' END,
         CASE WHEN c.as_of IS NULL THEN '{EMPTY_NOTE}' END
  FROM days d LEFT JOIN (SELECT * FROM checks WHERE age = 1) c ON c.as_of = d.as_of)
SELECT CAST(as_of AT TIME ZONE 'UTC' AS DATE) AS report_date, as_of AS generated_at, * EXCLUDE (as_of) FROM parts"""
