"""Do trend labels foretell anything? Each trend row against the next independent one.

The windows of two trend rows share no tick if the rows lie N places apart. Everything about
such a pair follows from four prices: those of the newest tick, of the ticks N - 1 and N places
before it and of the tick 2N - 1 places before it. So one window over the ticks gives all
pairs, and hot assets are split as for the trend rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklab.functions.ticks import LABELS, trend_label
from ticklab.operators.sequence import DEFAULT_ROWS_PER_SPLIT, HALO, SPLIT, with_lookback
from ticklab.operators.trends import TREND_METRICS_SQL, check_window, momentum_expr


def signal_pairs(
    ticks: DataFrame, window: int = 5, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT, key_counts: DataFrame | None = None
) -> DataFrame:
    """``asset, trend_label, next_label, next_momentum`` of every full window with a later one.

    ``ticks`` are those that may enter windows: ``id, asset, price_usd, observed_at``.
    """
    n = check_window(window)
    ticks = ticks.select("id", "asset", "price_usd", "observed_at")
    framed = with_lookback(ticks, "asset", "observed_at", "id", 2 * n - 1, rows_per_split, key_counts)
    order = Window.partitionBy("asset", SPLIT).orderBy("observed_at", "id")
    prices = [F.lag("price_usd", back).over(order).alias(f"_{i}") for i, back in enumerate((2 * n - 1, n, n - 1))]
    rows = framed.select("asset", "price_usd", HALO, *prices).where(~F.col(HALO) & F.col("_0").isNotNull())
    now, later = momentum_expr(F.col("_0"), F.col("_1")), momentum_expr(F.col("_2"), F.col("price_usd"))
    return rows.select(
        "asset", trend_label(now).alias("trend_label"), trend_label(later).alias("next_label"), later.alias("next_momentum")
    )


def signal_backtest(ticks: DataFrame, window: int = 5, **options) -> DataFrame:
    """Per asset and label: how often each label follows, the share of repeats and the mean next momentum."""
    nexts = [F.count_if(F.col("next_label") == label).alias(f"next_{label}") for label in LABELS]
    repeats = F.avg((F.col("next_label") == F.col("trend_label")).cast("double"))
    return signal_pairs(ticks, window, **options).groupBy("asset", "trend_label").agg(
        F.count(F.lit(1)).alias("windows"),
        *nexts,
        repeats.alias("hit_rate"),
        F.avg("next_momentum").alias("avg_next_momentum"),
    )


# Reference SQL (DuckDB): trend rows against those five places later.
SIGNAL_BACKTEST_SQL = f"""
WITH pairs AS (
  SELECT asset, trend_label, lead(trend_label, 5) OVER w AS next_label, lead(momentum, 5) OVER w AS next_momentum
  FROM ({TREND_METRICS_SQL}) WINDOW w AS (PARTITION BY asset ORDER BY window_end, id))
SELECT asset, trend_label, count(*) AS windows,
       count(*) FILTER (WHERE next_label = 'up') AS next_up,
       count(*) FILTER (WHERE next_label = 'down') AS next_down,
       count(*) FILTER (WHERE next_label = 'flat') AS next_flat,
       avg(CASE WHEN next_label = trend_label THEN 1.0 ELSE 0.0 END) AS hit_rate,
       avg(next_momentum) AS avg_next_momentum
FROM pairs WHERE next_label IS NOT NULL GROUP BY asset, trend_label"""
