"""Collapsing repeated rows: retry duplicates of ticks and rerun copies of trends.

Both are grouped min-by/max-by aggregates: each task keeps one candidate per key
before the shuffle, so a key repeated many times costs no more than one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.functions.ticks import TICKS_CTE
from ticklab.operators.trends import TREND_COLUMNS

TREND_KEY = ["asset", "window_end", "window_size"]


def tick_dedup(ticks: DataFrame) -> DataFrame:
    """The first landed row (smallest id) per asset and tick time.

    Rows without asset or tick time are left out; layouts of one instant are one key.
    """
    keyed = ticks.where(F.col("asset").isNotNull() & F.col("observed_at").isNotNull())
    # Fixed-width aggregation buffers (long, double) keep this a hash aggregate.
    first = keyed.groupBy("asset", "observed_at").agg(
        F.min("id").alias("id"), F.min_by("price_usd", "id").alias("price_usd")
    )
    return first.select("id", "asset", "price_usd", "observed_at")


def trend_dedup(trends: DataFrame) -> DataFrame:
    """The most recently written row (greatest id) per (asset, window_end, window_size)."""
    carried = [c for c in TREND_COLUMNS if c not in TREND_KEY]
    best = trends.groupBy(*TREND_KEY).agg(F.max_by(F.struct(*carried), "id").alias("_b"))
    return best.select(*[F.col(f"_b.{c}").alias(c) if c in carried else F.col(c) for c in TREND_COLUMNS])


TICK_DEDUP_SQL = f"""
WITH {TICKS_CTE}
SELECT id, asset, price_usd, observed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY asset, observed_at ORDER BY id) AS rn
  FROM ticks WHERE asset IS NOT NULL AND observed_at IS NOT NULL) WHERE rn = 1"""

TREND_DEDUP_SQL = """
SELECT id, asset, window_end, window_size, moving_avg_usd, volatility, momentum, trend_label FROM (
  SELECT *, row_number() OVER (PARTITION BY asset, window_end, window_size ORDER BY id DESC) AS rn
  FROM trend_metrics) WHERE rn = 1"""
