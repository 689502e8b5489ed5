"""How watched assets move together: correlations of their hourly returns.

Ticks shrink to one price per asset and hour before anything is paired. Each hour then gives
one row per pair of watched assets that have a return in it; the watchlist is a small
configuration table, so there are few. Their moments are merged map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklab.operators.cleaning import TICK_CLEANING_SQL
from ticklab.operators.quotes import watched_array

_MICROS_PER_HOUR = 3_600_000_000


def hourly_prices(clean: DataFrame) -> DataFrame:
    """``asset, hour, price``: the last price of each hour with ticks; ``hour`` counts from 1970."""
    hour = F.floor(F.unix_micros("observed_at") / F.lit(_MICROS_PER_HOUR)).alias("hour")
    return clean.groupBy("asset", hour).agg(F.max_by("price_usd", "observed_at").alias("price"))


def hourly_returns(clean: DataFrame) -> DataFrame:
    """``asset, hour, change``: the logarithm of each hour's last price over that of the hour before.

    Hours that directly follow one without ticks have no return.
    """
    prices = hourly_prices(clean)
    order = Window.partitionBy("asset").orderBy("hour")
    before = F.when(F.lag("hour").over(order) == F.col("hour") - 1, F.lag("price").over(order))
    return prices.select("asset", "hour", F.ln(F.col("price") / before).alias("change")).where(F.col("change").isNotNull())


def asset_correlation(clean: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``asset_a, asset_b, hours, correlation`` for every pair of watched assets.

    ``hours`` are those in which both have a return. The correlation is NULL with fewer than
    two of them, or if one asset's returns are all equal in them.
    """

    def pairs(items: str) -> F.Column:
        """Every pair of two different items of a sorted array, in order."""
        rest = F.transform(items, lambda x, i: F.transform(F.slice(items, i + 2, F.size(items)), lambda y: F.struct(x.alias("a"), y.alias("b"))))
        return F.explode(F.flatten(rest)).alias("p")

    assets = watched_array(watchlist)
    returns = hourly_returns(clean.join(assets.select(F.explode("watched").alias("asset")), "asset", "left_semi"))
    hours = returns.groupBy("hour").agg(F.array_sort(F.collect_list(F.struct("asset", "change"))).alias("items"))
    a, b = F.col("p.a.change"), F.col("p.b.change")
    moments = hours.select(pairs("items")).groupBy(F.col("p.a.asset").alias("asset_a"), F.col("p.b.asset").alias("asset_b")).agg(
        F.count(F.lit(1)).alias("_hours"),
        F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)).alias("_corr"),
        ((F.min(a) < F.max(a)) & (F.min(b) < F.max(b))).alias("_both_move"),
    )
    every = assets.select(pairs("watched")).select(F.col("p.a").alias("asset_a"), F.col("p.b").alias("asset_b"))
    correlation = F.when(F.col("_both_move"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "_corr")))
    return every.join(moments, ["asset_a", "asset_b"], "left").select(
        "asset_a", "asset_b", F.coalesce("_hours", F.lit(0).cast("long")).alias("hours"), correlation.alias("correlation")
    )


# Reference SQL (DuckDB): pairs of watched assets joined hour by hour.
ASSET_CORRELATION_SQL = f"""
WITH watched AS (SELECT DISTINCT asset FROM watchlist WHERE vs_currency = 'usd' AND asset IS NOT NULL),
prices AS (
  SELECT asset, epoch_us(observed_at) // {_MICROS_PER_HOUR} AS hour, arg_max(price_usd, observed_at) AS price
  FROM ({TICK_CLEANING_SQL}) WHERE outcome = 'clean' AND asset IN (FROM watched) GROUP BY ALL),
returns AS (
  SELECT n.asset, n.hour, ln(n.price / b.price) AS change
  FROM prices n JOIN prices b ON b.asset = n.asset AND b.hour = n.hour - 1),
pairs AS (SELECT a.asset AS asset_a, b.asset AS asset_b FROM watched a JOIN watched b ON a.asset < b.asset)
SELECT asset_a, asset_b, count(b.hour) AS hours,
       CASE WHEN count(b.hour) > 1 AND min(a.change) FILTER (WHERE b.hour IS NOT NULL) < max(a.change) FILTER (WHERE b.hour IS NOT NULL)
             AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM pairs LEFT JOIN returns a ON a.asset = asset_a LEFT JOIN returns b ON b.asset = asset_b AND b.hour = a.hour
GROUP BY asset_a, asset_b"""
