"""Sorting ticks into clean ones and those to set aside, each with its reason.

A tick is ``invalid`` if it lacks an asset, a price above zero or a time; a ``duplicate`` if
a tick with a smaller id has the same asset and time; a ``spike`` if its price is more than
ten times those of both neighbours, or less than a tenth of them; and ``clean`` otherwise.
Neighbours are the asset's ticks before and after it that are neither invalid nor duplicates;
they count even if they are spikes themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklab.functions.ticks import INVALID_TICK_SQL, TICKS_CTE, invalid_tick
from ticklab.operators.sequence import DEFAULT_ROWS_PER_SPLIT, SPLIT, split_hot_keys

SPIKE_FACTOR = 10.0


def _edges(tagged: DataFrame) -> DataFrame:
    """``asset, _split, _earlier, _later``: the prices right before and right after each split of a hot asset.

    Both belong to first landed rows, as those of a repeated tick do not count.
    """
    last_first_row = F.struct("observed_at", (-F.col("id")).alias("_last"))
    ends = tagged.where(F.col(SPLIT) > 0).groupBy("asset", SPLIT).agg(
        F.min_by("price_usd", F.struct("observed_at", "id")).alias("_first_price"),
        F.max_by("price_usd", last_first_row).alias("_last_price"),
    )
    order = Window.partitionBy("asset").orderBy(SPLIT)
    return ends.select(
        "asset", SPLIT, F.lag("_last_price").over(order).alias("_earlier"), F.lead("_first_price").over(order).alias("_later")
    )


def judge_ticks(
    valid: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT, counts: DataFrame | None = None
) -> DataFrame:
    """Each valid tick with its outcome: ``duplicate``, ``spike`` or ``clean``.

    Rows of equal time share a split, so one exchange serves to find the duplicates and then
    the neighbours of all other ticks.
    """
    columns = ["id", "asset", "price_usd", "observed_at"]
    tagged, hot = split_hot_keys(valid.select(*columns), "asset", "observed_at", rows_per_split, counts)
    landed = Window.partitionBy("asset", SPLIT).orderBy("observed_at", "id")
    repeated = F.coalesce(F.lag("observed_at").over(landed) == F.col("observed_at"), F.lit(False))
    series = Window.partitionBy("asset", SPLIT, "_repeated").orderBy("observed_at")
    judged = (
        tagged.withColumn("_repeated", repeated)
        .withColumn("_before", F.lag("price_usd").over(series))
        .withColumn("_after", F.lead("price_usd").over(series))
    )
    price, before, after = F.col("price_usd"), F.col("_before"), F.col("_after")
    if hot:
        judged = judged.join(F.broadcast(_edges(tagged)), ["asset", SPLIT], "left")
        before, after = F.coalesce(before, "_earlier"), F.coalesce(after, "_later")
    factor = F.lit(SPIKE_FACTOR)
    above = (price > factor * before) & (price > factor * after)
    below = (before > factor * price) & (after > factor * price)
    outcome = F.when(F.col("_repeated"), "duplicate").when(above | below, "spike").otherwise("clean")
    return judged.select(*columns, outcome.alias("outcome"))


def invalid_ticks(ticks: DataFrame) -> DataFrame:
    """The ticks that lack an asset, a price above zero or a time, with that outcome."""
    bad = ticks.where(invalid_tick("asset", "price_usd", "observed_at"))
    return bad.select("id", "asset", "price_usd", "observed_at", F.lit("invalid").alias("outcome"))


# Reference SQL (DuckDB): every tick with its outcome.
TICK_CLEANING_SQL = f"""
WITH {TICKS_CTE},
judged AS (
  SELECT *, CASE WHEN {INVALID_TICK_SQL} THEN 'invalid'
    WHEN row_number() OVER (PARTITION BY asset, observed_at, {INVALID_TICK_SQL} ORDER BY id) > 1 THEN 'duplicate'
    END AS reason
  FROM ticks),
neighbours AS (
  SELECT *, lag(price_usd) OVER w AS before, lead(price_usd) OVER w AS after
  FROM judged WHERE reason IS NULL
  WINDOW w AS (PARTITION BY asset ORDER BY observed_at))
SELECT id, asset, price_usd, observed_at, reason AS outcome FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT id, asset, price_usd, observed_at,
  CASE WHEN price_usd > 10 * before AND price_usd > 10 * after THEN 'spike'
       WHEN before > 10 * price_usd AND after > 10 * price_usd THEN 'spike' ELSE 'clean' END
FROM neighbours"""
