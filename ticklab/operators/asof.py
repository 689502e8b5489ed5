"""As-of joins: beside each event, the newest row of a series at or before it.

Events and series are laid in one sequence per key, ordered by time, and each event takes
the last row of the series that it follows. So there is one shuffle and no join on a range.
Hot keys are cut into time ranges (see ``ticklab.operators.sequence``); the newest row before
each range, found by a grouped aggregate, is put at its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklab.functions.ticks import INVALID_TICK_SQL, TICKS_CTE
from ticklab.operators.sequence import DEFAULT_ROWS_PER_SPLIT, SPLIT, split_hot_keys


def newest_before(
    events: DataFrame,
    series: DataFrame,
    key: str,
    at: str,
    time: str,
    tiebreak: str,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """``events`` plus ``newest``: the row of ``series`` with the same key and the greatest
    ``time`` that isn't after the event's ``at``, as a struct without the key.

    Of rows with equal times, the one with the greatest ``tiebreak`` is taken. Events without
    such a row, without a key or without a time keep a NULL; no event is lost or repeated.
    ``counts`` (``key, _n``), if given, says how many events and rows each key has at most.
    """
    row = F.struct(*[c for c in series.columns if c != key])
    points = (
        series.where(F.col(time).isNotNull())
        .join(events.select(key).distinct(), key, "left_semi")
        .select(key, F.col(time).alias("_at"), F.lit(0).alias("_is_event"), F.col(tiebreak).alias("_order"), row.alias("_row"))
    )
    asked = events.select(key, F.col(at).alias("_at"), F.lit(1).alias("_is_event"), F.struct(*events.columns).alias("_event"))
    both, hot = split_hot_keys(points.unionByName(asked, allowMissingColumns=True), key, "_at", rows_per_split, counts)
    if hot:
        last = F.max_by("_row", F.when(F.col("_is_event") == 0, F.struct("_at", "_order")))
        earlier = Window.partitionBy(key).orderBy(SPLIT).rowsBetween(Window.unboundedPreceding, -1)
        carried = both.where(F.col(SPLIT) > 0).groupBy(key, SPLIT).agg(last.alias("_row"))
        carried = carried.withColumn("_row", F.last("_row", ignorenulls=True).over(earlier)).where(F.col("_row").isNotNull())
        # Without a time, a carried row comes before all others of its range.
        both = both.unionByName(carried.withColumn("_is_event", F.lit(0)), allowMissingColumns=True)
    order = Window.partitionBy(key, SPLIT).orderBy("_at", "_is_event", "_order")
    newest = F.last("_row", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return both.withColumn("newest", newest).where(F.col("_is_event") == 1).select("_event.*", "newest")


def reconcile_quotes(quotes: DataFrame, valid_ticks: DataFrame, **options) -> DataFrame:
    """Every quote (``id, asset, price_usd, observed_at``) beside the tick that was current then.

    ``difference_pct`` is how far the quoted price lies above the tick's, in percent.
    """
    quotes = quotes.select(
        F.col("id").alias("poll_id"), "asset", F.col("observed_at").alias("quoted_at"), F.col("price_usd").alias("quoted_usd")
    )
    ticks = valid_ticks.select(
        "asset", F.col("id").alias("tick_id"), F.col("observed_at").alias("tick_time"), F.col("price_usd").alias("tick_usd")
    )
    found = newest_before(quotes, ticks, "asset", "quoted_at", "tick_time", "tick_id", **options)
    found = found.select("poll_id", "asset", "quoted_at", "quoted_usd", "newest.*")
    difference = (F.col("quoted_usd") - F.col("tick_usd")) / F.col("tick_usd") * 100
    return found.withColumn("difference_pct", difference)


# Reference SQL (DuckDB) over a view `quotes` (poll_id, asset, quoted_at, quoted_usd).
QUOTE_RECONCILIATION_SQL = f"""
WITH {TICKS_CTE},
valid AS (SELECT * FROM ticks WHERE NOT {INVALID_TICK_SQL}),
newest AS (
  SELECT q.poll_id, q.asset, max((t.observed_at, t.id)) AS latest
  FROM quotes q JOIN valid t ON t.asset = q.asset AND t.observed_at <= q.quoted_at GROUP BY ALL)
SELECT q.poll_id, q.asset, q.quoted_at, q.quoted_usd, t.id AS tick_id, t.observed_at AS tick_time,
       t.price_usd AS tick_usd, (q.quoted_usd - t.price_usd) / t.price_usd * 100 AS difference_pct
FROM quotes q LEFT JOIN newest n ON n.poll_id = q.poll_id AND n.asset = q.asset
LEFT JOIN valid t ON t.id = n.latest[2]"""
