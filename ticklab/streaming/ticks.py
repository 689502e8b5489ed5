"""Streaming jobs over landing ticks.

* ``start_invalid_ticks``: invalid rows go to a quarantine table through the
  file sink, which commits each batch exactly once (no duplicates on restart).
* ``start_duplicate_ticks``: a running count per (asset, tick time) in the
  checkpointed state store; each batch upserts the counts it changed. Keys are
  remembered however far apart their rows land (no watermark).
* ``start_latest_price``: each asset's newest valid tick, by (tick time, id), as
  a running max in state; a late tick cannot replace a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklab.functions.ticks import INVALID_TICK_SQL, TICK_TIME_SQL, invalid_tick, tick_time
from ticklab.session import configure
from ticklab.sources import state
from ticklab.streaming.common import DEFAULT_INTERVAL, with_trigger


def start_invalid_ticks(
    raw: DataFrame, quarantine: str, checkpoint: str, available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append every invalid tick row (as stored) to ``quarantine``."""
    configure(raw.sparkSession)
    bad = raw.where(invalid_tick("asset", "price_usd", tick_time("observed_at")))
    writer = bad.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return with_trigger(writer, available_now, interval).start(quarantine)


def _upserts(table: str, keys: list[str]):
    def process(batch: DataFrame, batch_id: int) -> None:
        state.upsert_batch(batch, table, batch_id, keys)

    return process


def start_duplicate_ticks(
    raw: DataFrame, table: str, checkpoint: str, available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Keep a count per (asset, tick time); changed counts of two or more are upserted.

    Counts only grow, so a key's newest logged count is its current one once it is a
    duplicate; keys seen once stay in the state store and never reach the log.
    """
    configure(raw.sparkSession)
    counts = raw.groupBy("asset", tick_time("observed_at").alias("observed_at")).agg(
        F.count(F.lit(1)).alias("n")
    )
    writer = (
        counts.where(F.col("n") > 1)
        .writeStream.outputMode("update")
        .foreachBatch(_upserts(table, ["asset", "observed_at"]))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, interval).start()


def read_duplicate_ticks(spark: SparkSession, table: str) -> DataFrame:
    """(asset, observed_at, n) for keys seen two or more times so far."""
    current = state.read_latest(spark, table, ["asset", "observed_at"])
    return current.where(F.col("n") > 1).select("asset", "observed_at", F.col("n").cast("long"))


def start_latest_price(
    raw: DataFrame, table: str, checkpoint: str, available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Keep each asset's newest valid tick; changed assets are upserted each batch."""
    configure(raw.sparkSession)
    ticks = raw.select("id", "asset", "price_usd", tick_time("observed_at").alias("observed_at"))
    valid = ticks.where(~invalid_tick("asset", "price_usd", "observed_at"))
    newest = valid.groupBy("asset").agg(
        F.max(F.struct("observed_at", "id", "price_usd")).alias("t")
    ).select("asset", F.col("t.id").alias("id"), F.col("t.price_usd").alias("price_usd"),
             F.col("t.observed_at").alias("observed_at"))
    writer = (
        newest.writeStream.outputMode("update")
        .foreachBatch(_upserts(table, ["asset"]))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, interval).start()


def read_latest_price(spark: SparkSession, table: str) -> DataFrame:
    return state.read_latest(spark, table, ["asset"]).select("id", "asset", "price_usd", "observed_at")


# Reference SQL (DuckDB): the state the streams must reach, stated over the whole table.
LATEST_PRICE_STATE_SQL = """
WITH t AS (SELECT id, asset, price_usd, {tick_time} AS observed_at FROM raw_prices),
v AS (SELECT * FROM t WHERE NOT {invalid})
SELECT id, asset, price_usd, observed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY asset ORDER BY observed_at DESC, id DESC) AS rn FROM v)
WHERE rn = 1""".format(tick_time=TICK_TIME_SQL, invalid=INVALID_TICK_SQL)
