"""Daily and per-asset summaries for monitoring and reports.

All are grouped aggregates with partial (map-side) aggregation. Open and close
prices are max-by/min-by over ``(tick time, id)``, so no window or sort is needed.
Approximate aggregates (HyperLogLog++ and Greenwald-Khanna sketches) merge
partial sketches, so their results do not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.functions.ticks import INVALID_TICK_SQL, TICKS_CTE, invalid_tick, utc_day

# Relative standard deviation of the distinct-asset estimate: 1 %, so results
# stay well within a 5 % error band.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.05, 0.5, 0.95)


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Parsed ticks that pass basic sanity (asset, positive price, tick time)."""
    return ticks.where(~invalid_tick("asset", "price_usd", "observed_at"))


def daily_price_summary(valid: DataFrame) -> DataFrame:
    """Per asset and UTC day: tick count, open, close, low, high and mean price."""
    order = F.struct("observed_at", "id")
    return valid.groupBy("asset", utc_day("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min_by("price_usd", order).alias("open_price"),
        F.max_by("price_usd", order).alias("close_price"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
        F.avg("price_usd").alias("avg_price"),
    )


def daily_trend_summary(trends: DataFrame) -> DataFrame:
    """Per asset, UTC day of window end and window size: label counts."""
    label = F.col("trend_label")
    return trends.groupBy("asset", utc_day("window_end").alias("day"), "window_size").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(label == "up").alias("up"),
        F.count_if(label == "down").alias("down"),
        F.count_if(label == "flat").alias("flat"),
        F.count_if(label.isNull() | ~label.isin("up", "down", "flat")).alias("other"),
    )


def check_status_daily(log: DataFrame) -> DataFrame:
    """Per UTC day of run and check: rows logged, rows not exactly 'pass', runs."""
    return log.groupBy(utc_day("run_at").alias("day"), "check_name").agg(
        F.count(F.lit(1)).alias("logged"),
        F.count_if(~F.col("status").eqNullSafe("pass")).alias("failed"),
        F.count_distinct("run_at").alias("runs"),
    )


def approx_distinct_assets_daily(valid: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day: exact valid-tick count and an estimate of distinct assets."""
    return valid.groupBy(utc_day("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.approx_count_distinct("asset", rsd).alias("approx_assets"),
    )


def approx_price_quantiles(valid: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per asset: valid-tick count and approximate 5th, 50th and 95th price percentiles."""
    q = F.percentile_approx("price_usd", list(QUANTILES), accuracy)
    return (
        valid.groupBy("asset")
        .agg(F.count(F.lit(1)).alias("ticks"), q.alias("_q"))
        .select(
            "asset",
            "ticks",
            F.col("_q")[0].alias("p05"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p95"),
        )
    )


# --- reference SQL (DuckDB) ---------------------------------------------------------

_VALID_CTE = f"""{TICKS_CTE},
valid AS (SELECT * FROM ticks WHERE NOT {INVALID_TICK_SQL})"""

DAILY_PRICE_SUMMARY_SQL = f"""
WITH {_VALID_CTE}
SELECT asset, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS ticks,
       arg_min(price_usd, (observed_at, id)) AS open_price,
       arg_max(price_usd, (observed_at, id)) AS close_price,
       min(price_usd) AS min_price, max(price_usd) AS max_price, avg(price_usd) AS avg_price
FROM valid GROUP BY ALL"""

DAILY_TREND_SUMMARY_SQL = """
SELECT asset, CAST(window_end AT TIME ZONE 'UTC' AS DATE) AS day, window_size, count(*) AS rows,
       count(*) FILTER (WHERE trend_label = 'up') AS up,
       count(*) FILTER (WHERE trend_label = 'down') AS down,
       count(*) FILTER (WHERE trend_label = 'flat') AS flat,
       count(*) FILTER (WHERE trend_label IS NULL OR trend_label NOT IN ('up', 'down', 'flat')) AS other
FROM trend_metrics GROUP BY ALL"""

CHECK_STATUS_DAILY_SQL = """
SELECT CAST(run_at AT TIME ZONE 'UTC' AS DATE) AS day, check_name, count(*) AS logged,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'pass') AS failed,
       count(DISTINCT run_at) AS runs
FROM dq_check_results GROUP BY ALL"""
