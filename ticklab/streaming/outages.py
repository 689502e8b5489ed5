"""Outages of the price feed, kept current as ticks land.

Two ticks of the same hour are never more than an hour apart, so an asset's first and last tick
of each hour are all that its outages depend on. They are a running minimum and maximum in the
state store: late ticks, replays and repeated ticks need no special care. Each batch
upserts the hours it changed, and the outages follow from the current hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklab.functions.ticks import TICKS_CTE, tick_time, utc_timestamp
from ticklab.session import configure
from ticklab.sources import state
from ticklab.streaming.common import DEFAULT_INTERVAL, with_trigger

_MICROS_PER_HOUR = 3_600_000_000


def start_tick_hours(
    raw: DataFrame, table: str, checkpoint: str, available_now: bool = False, interval: str = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Keep each asset's first and last tick time of every hour in the upsert log ``table``."""
    configure(raw.sparkSession)
    times = raw.select("asset", tick_time("observed_at").alias("at")).where(F.col("at").isNotNull())
    hours = times.groupBy("asset", F.floor(F.unix_micros("at") / F.lit(_MICROS_PER_HOUR)).alias("hour")).agg(
        F.min("at").alias("first_tick_at"), F.max("at").alias("last_tick_at")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        state.upsert_batch(batch, table, batch_id, ["asset", "hour"])

    writer = hours.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()


def outages(hours: DataFrame, as_of: str) -> DataFrame:
    """``asset, last_tick_at, next_tick_at, outage_minutes`` for every gap of more than an hour up to ``as_of``.

    An outage that lasts until ``as_of`` has no next tick. A missing asset is an asset of its own.
    """
    following = F.lead("first_tick_at").over(Window.partitionBy("asset").orderBy("hour"))
    gaps = hours.select("asset", "last_tick_at", following.alias("next_tick_at"))
    until = F.coalesce("next_tick_at", utc_timestamp(as_of))
    length = F.unix_micros(until) - F.unix_micros("last_tick_at")
    return gaps.where(length > _MICROS_PER_HOUR).withColumn("outage_minutes", length / F.lit(60_000_000))


def read_outages(spark: SparkSession, table: str, as_of: str) -> DataFrame:
    """The outages by the ticks that have landed so far."""
    return outages(state.read_latest(spark, table, ["asset", "hour"]), as_of)


# Reference SQL (DuckDB): gaps between successive tick times, and up to the reference time.
FEED_OUTAGES_SQL = f"""
WITH {TICKS_CTE},
gaps AS (
  SELECT asset, observed_at AS last_tick_at, lead(observed_at) OVER (PARTITION BY asset ORDER BY observed_at) AS next_tick_at
  FROM ticks WHERE observed_at IS NOT NULL),
timed AS (
  SELECT *, (epoch_us(coalesce(next_tick_at, TIMESTAMPTZ '2026-05-29 00:00:00+00')) - epoch_us(last_tick_at)) / 60000000.0 AS outage_minutes
  FROM gaps)
SELECT asset, last_tick_at, next_tick_at, outage_minutes FROM timed WHERE outage_minutes > 60"""
