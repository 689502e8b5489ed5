"""An hourly index of all watched assets, each weighing the same.

The index moves by the mean logarithmic price change of the assets that already had a price in
the hour before. Assets without ticks in an hour keep their price, so only hours with ticks are
looked at per asset, and the changes are added up per hour. What is left is one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklab.operators.cleaning import TICK_CLEANING_SQL
from ticklab.operators.correlation import hourly_prices
from ticklab.operators.quotes import watched_assets


def market_index(clean: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``hour, assets, index_value`` for every hour from the first to the last clean tick of a watched asset.

    The index starts at 100. An asset counts from its first tick on, without moving the index then.
    """
    prices = hourly_prices(clean.join(watched_assets(watchlist), "asset", "left_semi"))
    before = F.lag("price").over(Window.partitionBy("asset").orderBy("hour"))
    moves = prices.select("hour", F.ln(F.col("price") / before).alias("change"))
    hours = moves.groupBy("hour").agg(F.sum("change").alias("change"), F.count_if(F.col("change").isNull()).alias("joined"))
    every = hours.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).select(F.explode(F.sequence("first", "last")).alias("hour"))
    so_far = Window.orderBy("hour")
    counted = every.join(hours, "hour", "left").withColumn("assets", F.sum(F.coalesce("joined", F.lit(0))).over(so_far))
    moved = counted.withColumn("move", F.coalesce(F.col("change") / F.lag("assets").over(so_far), F.lit(0.0)))
    return moved.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "assets", (100 * F.exp(F.sum("move").over(so_far))).alias("index_value")
    )


# Reference SQL (DuckDB): every asset's newest price in every hour, then hour by hour.
MARKET_INDEX_SQL = f"""
WITH clean AS (
  SELECT asset, price_usd, observed_at, date_trunc('hour', observed_at) AS hour FROM ({TICK_CLEANING_SQL})
  WHERE outcome = 'clean' AND asset IN (SELECT asset FROM watchlist WHERE vs_currency = 'usd')),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM clean),
ticked AS (SELECT asset, hour, arg_max(price_usd, observed_at) AS price FROM clean GROUP BY ALL),
prices AS (
  SELECT h.hour, a.asset, t.price FROM hours h CROSS JOIN (SELECT DISTINCT asset FROM clean) a
  ASOF JOIN ticked t ON t.asset = a.asset AND t.hour <= h.hour),
moves AS (SELECT *, ln(price) - ln(lag(price) OVER (PARTITION BY asset ORDER BY hour)) AS change FROM prices),
means AS (SELECT hour, count(*) AS assets, coalesce(avg(change), 0) AS move FROM moves GROUP BY hour)
SELECT hour, assets, 100 * exp(sum(move) OVER (ORDER BY hour)) AS index_value FROM means"""
