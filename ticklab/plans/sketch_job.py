"""Daily price sketches, from which percentiles of longer periods follow without the ticks.

A sketch (KLL) of an asset's prices on one UTC day has a bounded size however many ticks the
day has, and sketches of several days merge into one. The table is partitioned by day, and days
are replaced one by one. Sketching picks at random which prices to keep, so a rerun replaces a
busy day's sketch by one that is as exact but may keep others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.functions.ticks import INVALID_TICK_SQL, TICKS_CTE, utc_day
from ticklab.operators.summaries import QUANTILES, valid_ticks
from ticklab.sources import warehouse
from ticklab.sources.tables import parse_ticks

SKETCHES = "asset string, ticks long, sketch binary, day date"

#: Size of a sketch. Ranks are off by 0.2 % of the ticks on average; being off by 1 % is as good as ruled out.
SKETCH_SIZE = 1000


def sketch_days(raw: DataFrame, path: str, days: Sequence[str] | None = None) -> None:
    """Write the sketches of the given UTC days (ISO dates), or of all days in ``raw``.

    ``raw`` must hold all ticks of those days. Sketches of other days stay as they are.
    """
    ticks = valid_ticks(parse_ticks(raw)).withColumn("day", utc_day("observed_at"))
    if days is not None:
        ticks = ticks.where(F.col("day").isin([F.lit(d).cast("date") for d in days]))
    sketches = ticks.groupBy("asset", "day").agg(
        F.count(F.lit(1)).alias("ticks"), F.kll_sketch_agg_double("price_usd", SKETCH_SIZE).alias("sketch")
    )
    warehouse.overwrite_partitions(sketches.select("asset", "ticks", "sketch", "day").repartition("day"), path, ["day"])


def weekly_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """``asset, week_start, ticks, p05, p50, p95`` of weeks from Monday to Sunday, from stored sketches alone."""
    days = spark.read.schema(SKETCHES).parquet(path)
    weeks = days.groupBy("asset", F.trunc("day", "week").alias("week_start")).agg(
        F.sum("ticks").alias("ticks"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    values = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q):02d}") for q in QUANTILES]
    return weeks.select("asset", "week_start", "ticks", *values)


# Reference SQL (DuckDB): for each asset and week, the range in which each percentile may lie.
PERCENTILE_BOUNDS_SQL = f"""
WITH {TICKS_CTE},
weeks AS (
  SELECT asset, CAST(date_trunc('week', observed_at AT TIME ZONE 'UTC') AS DATE) AS week_start, count(*) AS ticks,
         list(price_usd ORDER BY price_usd) AS v
  FROM ticks WHERE NOT {INVALID_TICK_SQL} GROUP BY ALL)
SELECT asset, week_start, ticks,
""" + ",\n".join(
    f"  v[greatest(1, CAST(ceil(({q} - 0.01) * ticks) AS BIGINT))] AS p{round(100 * q):02d}_low, "
    f"v[least(ticks, CAST(ceil(({q} + 0.01) * ticks) AS BIGINT))] AS p{round(100 * q):02d}_high"
    for q in QUANTILES
) + "\nFROM weeks"
