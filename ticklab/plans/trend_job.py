"""Batch jobs that write the trend table.

* ``run_trend_job``: all ticks -> N-tick trend rows -> append (plain append, as
  each rerun of the batch job appends again).
* ``merge_trends``: upsert fresh rows into the stored table by natural key
  ``(asset, window_end, window_size)``: stored rows whose key matches a new row
  are replaced, others kept unchanged (copies included). Written as a new table
  version, so the swap is atomic and a rerun gives the same table.
* ``backfill_days``: recompute the rows whose window end falls on chosen UTC days
  and replace only those day partitions. Only the days' ticks plus each asset's
  last N-1 earlier ticks are windowed, not the whole history.
* ``rewrite_deduplicated``: the trend table without rerun copies, as a new version.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklab.functions.ticks import utc_day, utc_timestamp
from ticklab.operators.dedup import TREND_KEY, trend_dedup
from ticklab.operators.sequence import DEFAULT_ROWS_PER_SPLIT
from ticklab.operators.trends import TREND_COLUMNS, TREND_METRICS_SQL, check_window, trend_metrics
from ticklab.sources import warehouse
from ticklab.sources.tables import asset_counts, only_windowable, parse_ticks


def compute_trends(raw: DataFrame, window: int = 5, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """raw_prices rows -> full-window trend rows (ticks with a NULL field dropped first)."""
    check_window(window)
    return trend_metrics(
        only_windowable(parse_ticks(raw)),
        window,
        rows_per_split=rows_per_split,
        key_counts=asset_counts(raw),
    )


def run_trend_job(raw: DataFrame, trend_table: str, window: int = 5, **options) -> int:
    """Compute trend rows from raw ticks and append them; returns the rows written."""
    rows = warehouse.staged(compute_trends(raw, window, **options), "trends")
    return warehouse.append(rows, trend_table, table="trend_metrics")


def merged_trends(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows whose key matches no fresh row, plus every fresh row."""
    fresh = warehouse.null_guard(fresh.select(*TREND_COLUMNS), "trend_metrics")
    keys = fresh.select(*TREND_KEY).distinct()
    kept = stored.join(keys, on=TREND_KEY, how="left_anti").select(*TREND_COLUMNS)
    return kept.unionByName(fresh)


def merge_trends(stored: DataFrame, fresh: DataFrame, trend_table: str) -> int:
    """Write the merge of ``fresh`` into ``stored`` as the next version of ``trend_table``.

    The fresh rows serve twice, as rows and as keys, and are computed once.
    """
    fresh = warehouse.staged(fresh, "fresh-trends")
    return warehouse.write_version(merged_trends(stored, fresh), trend_table)


def _day_start(d: date | str) -> datetime:
    if isinstance(d, str):
        d = date.fromisoformat(d)
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def backfill_rows(
    raw: DataFrame, first_day: date | str, last_day: date | str, window: int = 5, **options
) -> DataFrame:
    """Trend rows whose window end falls on ``first_day``..``last_day`` (UTC, inclusive).

    Windows reach back across day borders: each asset's last N-1 ticks before the
    first day are included (a ranked window that Spark limits map-side).
    """
    check_window(window)
    start = utc_timestamp(_day_start(first_day))
    end = utc_timestamp(_day_start(last_day) + timedelta(days=1))
    ticks = only_windowable(parse_ticks(raw))
    # All layouts of a tick time begin with its UTC date, so text bounds reach the Parquet scan.
    days = (F.col("observed_at") >= str(_day_start(first_day).date())) & (
        F.col("observed_at") < str(_day_start(last_day).date() + timedelta(days=1))
    )
    in_range = only_windowable(parse_ticks(raw.where(days))).where((F.col("observed_at") >= start) & (F.col("observed_at") < end))
    newest_first = Window.partitionBy("asset").orderBy(F.col("observed_at").desc(), F.col("id").desc())
    lead_in = (
        ticks.where(F.col("observed_at") < start)
        .withColumn("_rn", F.row_number().over(newest_first))
        .where(F.col("_rn") < window)
        .drop("_rn")
    )
    options.setdefault("key_counts", asset_counts(raw))
    rows = trend_metrics(in_range.unionByName(lead_in), window, **options)
    return rows.where(F.col("window_end") >= start)


def backfill_days(
    raw: DataFrame, trend_table: str, first_day: date | str, last_day: date | str, window: int = 5, **options
) -> int:
    """Replace the chosen days of a day-partitioned trend table; returns rows written.

    A chosen day that has no rows any more ends up empty.
    """
    rows = backfill_rows(raw, first_day, last_day, window, **options).withColumn("day", utc_day("window_end"))
    staged = warehouse.staged(rows, "backfill")
    filled = {r.day for r in staged.select("day").distinct().collect()}
    written = warehouse.overwrite_partitions(staged, trend_table, ["day"], table="trend_metrics") if filled else 0
    day, last = _day_start(first_day).date(), _day_start(last_day).date()
    while day <= last:
        if day not in filled:
            staged.drop("day").where(F.lit(False)).write.mode("overwrite").parquet(f"{trend_table}/day={day}")
        day += timedelta(days=1)
    return written


def rewrite_deduplicated(stored: DataFrame, trend_table: str) -> int:
    """Write the stored trend rows without rerun copies as the next table version.

    Stored rows are kept as they are (a NULL label stays); only new rows are guarded.
    """
    return warehouse.write_version(trend_dedup(stored), trend_table)


# Reference SQL (DuckDB): the merged table after upserting fresh 5-tick rows.
TREND_UPSERT_SQL = f"""
WITH fresh AS ({TREND_METRICS_SQL})
SELECT id, asset, window_end, window_size, moving_avg_usd, volatility, momentum, trend_label
FROM trend_metrics t
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.asset = t.asset AND f.window_end = t.window_end
                                          AND f.window_size = t.window_size)
UNION ALL
SELECT id, asset, window_end, window_size, moving_avg_usd, volatility, momentum, trend_label FROM fresh"""
