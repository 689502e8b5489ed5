"""Trend episodes: unbroken series of an asset's trend rows with the same label.

Only the rows that begin an episode are kept from the pass over all ticks. Each carries its
place among its asset's ticks and the price just before it, so the next one tells how long the
episode before was and at which price it ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklab.functions.ticks import LABEL_SQL, WINDOWABLE_CTE, trend_label
from ticklab.operators.sequence import DEFAULT_ROWS_PER_SPLIT, HALO, SPLIT, with_lookback, with_neighbours
from ticklab.operators.trends import check_window, momentum_expr
from ticklab.sources.warehouse import staged


def _places_before(framed: DataFrame) -> DataFrame:
    """``asset, _split, _before``: ticks in earlier splits, for the splits of hot assets."""
    sizes = framed.where((F.col(SPLIT) > 0) & ~F.col(HALO)).groupBy("asset", SPLIT).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("asset").orderBy(SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("asset", SPLIT, F.sum("_n").over(earlier).alias("_before"))


def _starts(ticks: DataFrame, n: int, rows_per_split: int, key_counts: DataFrame | None) -> DataFrame:
    """The first trend row of every episode."""
    framed = with_lookback(ticks, "asset", "observed_at", "id", n, rows_per_split, key_counts)
    order = Window.partitionBy("asset", SPLIT).orderBy("observed_at", "id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = framed.select(
        *ticks.columns,
        SPLIT,
        HALO,
        F.lag("price_usd", n - 1).over(order).alias("oldest"),
        F.lag("price_usd", n).over(order).alias("_older"),
        F.lag("price_usd", 1).over(order).alias("price_before"),
        F.count_if(~F.col(HALO)).over(so_far).alias("_place"),
    ).where(~F.col(HALO) & F.col("oldest").isNotNull())
    label = trend_label(momentum_expr(F.col("oldest"), F.col("price_usd")))
    before = trend_label(momentum_expr(F.col("_older"), F.col("price_before")))
    starts = rows.withColumn("trend_label", label).where(F.col("_older").isNull() | (F.col("trend_label") != before))
    place = F.col("_place") + F.coalesce("_before", F.lit(0))
    return starts.join(F.broadcast(_places_before(framed)), ["asset", SPLIT], "left").select(
        "id", "asset", "trend_label", "observed_at", "oldest", "price_before", place.alias("place")
    )


def trend_episodes(
    ticks: DataFrame, window: int = 5, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT, key_counts: DataFrame | None = None
) -> DataFrame:
    """``first_id, asset, trend_label, started_at, ended_at, windows, change_pct``, one row per episode.

    ``ticks`` are those that may enter windows. An episode ends when its asset's next one
    begins; the newest has no end. ``change_pct`` leads from the oldest price of its first
    window to the newest of its last one.
    """
    n = check_window(window)
    ticks = ticks.select("id", "asset", "price_usd", "observed_at")
    starts = staged(_starts(ticks, n, rows_per_split, key_counts), "episode-starts")
    framed = with_neighbours(starts, "asset", "observed_at", "id", 0, 1, rows_per_split)
    order = Window.partitionBy("asset", SPLIT).orderBy("observed_at", "id")
    following = [F.lead(c).over(order).alias(to) for c, to in (("observed_at", "ended_at"), ("price_before", "last"), ("place", "next_place"))]
    episodes = framed.select(*starts.columns, HALO, *following).where(~F.col(HALO))

    newest = ticks.groupBy("asset").agg(
        F.max_by("price_usd", F.struct("observed_at", "id")).alias("last"), (F.count(F.lit(1)) + 1).alias("next_place")
    )
    current = episodes.where(F.col("ended_at").isNull()).drop("last", "next_place").join(newest, "asset")
    return episodes.where(F.col("ended_at").isNotNull()).unionByName(current).select(
        F.col("id").alias("first_id"),
        "asset",
        "trend_label",
        F.col("observed_at").alias("started_at"),
        "ended_at",
        (F.col("next_place") - F.col("place")).alias("windows"),
        momentum_expr(F.col("oldest"), F.col("last")).alias("change_pct"),
    )


# Reference SQL (DuckDB): trend rows numbered by the label changes before them, then grouped.
TREND_EPISODES_SQL = f"""
WITH {WINDOWABLE_CTE},
prices AS (
  SELECT *, lag(price_usd, 4) OVER (PARTITION BY asset ORDER BY observed_at, id) AS oldest FROM windowable),
momenta AS (
  SELECT *, CASE WHEN oldest = 0 THEN 0.0 ELSE (price_usd - oldest) / oldest * 100 END AS momentum
  FROM prices WHERE oldest IS NOT NULL),
labels AS (SELECT *, {LABEL_SQL.format(m="momentum")} AS trend_label FROM momenta),
changes AS (
  SELECT *, lead(observed_at) OVER w AS next_at, CASE WHEN trend_label = lag(trend_label) OVER w THEN 0 ELSE 1 END AS changed
  FROM labels WINDOW w AS (PARTITION BY asset ORDER BY observed_at, id)),
numbered AS (SELECT *, sum(changed) OVER (PARTITION BY asset ORDER BY observed_at, id) AS episode FROM changes),
episodes AS (
  SELECT first(id ORDER BY observed_at, id) AS first_id, asset, any_value(trend_label) AS trend_label,
         min(observed_at) AS started_at, last(next_at ORDER BY observed_at, id) AS ended_at, count(*) AS windows,
         first(oldest ORDER BY observed_at, id) AS first_price, last(price_usd ORDER BY observed_at, id) AS last_price
  FROM numbered GROUP BY asset, episode)
SELECT first_id, asset, trend_label, started_at, ended_at, windows,
       CASE WHEN first_price = 0 THEN 0.0 ELSE (last_price - first_price) / first_price * 100 END AS change_pct
FROM episodes"""
