"""Streaming jobs that keep trend tables current.

``start_trend_refresh`` keeps the trend table equal to a full batch run over all
ticks seen so far. Structured Streaming has no count-based row frames, so each
micro-batch (``foreachBatch``):

1. stores its windowable ticks (``batch=<id>/day=<d>``, overwritten on replay);
2. finds, per asset touched by the batch, its earliest new tick (time, id);
3. recomputes the rows whose window holds a new tick, over the stored ticks from the
   earliest new one on, with the N-1 stored ticks before it as lead-in (a
   ranked window that Spark limits map-side), read from a short horizon of days
   and only for sparse assets from further back. A late tick thereby also
   refreshes the N-1 rows after it, and in-order ticks only cost their own rows;
4. upserts the rows by tick id (``batch=<id>``, overwritten on replay).

The current table is the newest version of each id. Rows never disappear: adding
ticks only gives a tick more predecessors.

``start_latest_trend`` keeps one newest stored trend row per asset (greatest
window end, then greatest id) as a running max in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklab import schemas
from ticklab.functions.ticks import utc_day
from ticklab.operators.trends import TREND_COLUMNS, check_window, trend_metrics
from ticklab.session import configure
from ticklab.sources import state, warehouse
from ticklab.sources.tables import only_windowable, parse_ticks
from ticklab.streaming.common import DEFAULT_INTERVAL, with_trigger


# Days before the batch's earliest new tick that are read for lead-in ticks; assets
# with fewer than N-1 earlier ticks in that horizon are looked up further back.
DEFAULT_HORIZON_DAYS = 2

# Named in full, as a store whose batches held no usable tick has no file to infer it from.
TICK_STORE = f"id long, asset string, price_usd double, observed_at timestamp, {state.BATCH} long, day date"


def _top_before(ticks: DataFrame, first_new: DataFrame, keep: int) -> DataFrame:
    """Per asset, the ``keep`` newest ticks before its earliest new tick."""
    newest_first = Window.partitionBy("asset").orderBy(F.col("observed_at").desc(), F.col("id").desc())
    return (
        ticks.join(first_new, on="asset")
        .where(F.struct("observed_at", "id") < F.col("_first"))
        .withColumn("_rn", F.row_number().over(newest_first))
        .where(F.col("_rn") <= keep)
        .drop("_rn", "_first")
    )


def refresh_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    tick_store: str,
    trend_table: str,
    window: int,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
) -> None:
    """One micro-batch of the trend refresh (see module doc).

    The tick store is partitioned by batch and UTC day and sorted by asset within
    files. Rows to recompute start at each touched asset's earliest new tick, so
    they lie on or after that tick's day; lead-in ticks are read from a short
    horizon of days before it, and only assets still short of N-1 earlier ticks
    are read further back.
    """
    ticks = only_windowable(parse_ticks(batch)).select("id", "asset", "price_usd", "observed_at")
    (
        ticks.withColumn("day", utc_day("observed_at"))
        .sortWithinPartitions("day", "asset", "observed_at", "id")
        .write.mode("overwrite")
        .partitionBy("day")
        .parquet(state.batch_path(tick_store, batch_id))
    )
    stored = spark.read.schema(TICK_STORE).parquet(tick_store).where(F.col(state.BATCH) <= F.lit(int(batch_id)))
    new = stored.where(F.col(state.BATCH) == F.lit(int(batch_id)))
    start_day = new.agg(F.min("day")).first()[0]
    if start_day is None:
        return
    if stored.where(F.col(state.BATCH) < F.lit(int(batch_id))).isEmpty():
        # Every stored tick is new: no row needs a lead-in, and none can be left out.
        ticks = new.select("id", "asset", "price_usd", "observed_at")
        _log_rows(trend_metrics(ticks, window), trend_table, batch_id)
        return
    first_new = new.groupBy("asset").agg(F.min(F.struct("observed_at", "id")).alias("_first"))
    stored = stored.withColumn("_new", F.col(state.BATCH) == F.lit(int(batch_id)))
    columns = ["id", "asset", "price_usd", "observed_at", "_new"]
    horizon = stored.where(F.col("day") >= F.date_sub(F.lit(start_day), horizon_days))
    older = stored.where(F.col("day") < F.date_sub(F.lit(start_day), horizon_days))

    touched = horizon.select(*columns).join(first_new, on="asset")
    from_first = touched.where(F.struct("observed_at", "id") >= F.col("_first")).drop("_first")
    lead_in = _top_before(horizon.select(*columns), first_new, window - 1)

    short = (
        first_new.join(lead_in.groupBy("asset").agg(F.count(F.lit(1)).alias("_k")), "asset", "left")
        .where(F.coalesce(F.col("_k"), F.lit(0)) < window - 1)
        .select("asset", "_first")
    )
    # Looking further back needs stored days before the horizon (a pruned listing).
    has_older = window > 1 and older.select("day").limit(1).count() > 0
    if has_older and not short.isEmpty():
        far_ticks = older.join(short.select("asset"), on="asset", how="left_semi")
        far = _top_before(far_ticks.select(*columns), short, window - 1)
        lead_in = _top_before(lead_in.unionByName(far), first_new, window - 1)

    # Rows per asset in the horizon bound the windowed rows per touched asset from
    # above (plus the lead-in), read from the asset column alone.
    counts = horizon.groupBy("asset").agg((F.count(F.lit(1)) + F.lit(window)).alias("_n"))
    _log_rows(trend_metrics(from_first.unionByName(lead_in), window, key_counts=counts, marked="_new"), trend_table, batch_id)


def _log_rows(rows: DataFrame, trend_table: str, batch_id: int) -> None:
    rows = warehouse.null_guard(rows.select(*TREND_COLUMNS), "trend_metrics")
    state.upsert_batch(rows, trend_table, batch_id, ["id"], schemas.TREND_METRICS)


def start_trend_refresh(
    raw: DataFrame,
    tick_store: str,
    trend_table: str,
    checkpoint: str,
    window: int = 5,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start refreshing ``trend_table`` from a stream of raw tick rows."""
    configure(raw.sparkSession)
    check_window(window)
    spark = raw.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(spark, batch, batch_id, tick_store, trend_table, window)

    writer = raw.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()


def read_trends(spark: SparkSession, trend_table: str) -> DataFrame:
    """The refreshed trend table: the newest row per tick id."""
    return state.read_latest(spark, trend_table, ["id"], schemas.TREND_METRICS).select(*TREND_COLUMNS)


def start_latest_trend(
    trends: DataFrame, table: str, checkpoint: str, available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Keep one newest trend row per asset; changed assets are upserted each batch."""
    configure(trends.sparkSession)
    carried = [c for c in TREND_COLUMNS if c not in ("asset", "window_end", "id")]
    newest = trends.groupBy("asset").agg(
        F.max(F.struct("window_end", "id", *carried)).alias("t")
    ).select("asset", *[F.col(f"t.{c}").alias(c) for c in ["window_end", "id", *carried]])

    def process(batch: DataFrame, batch_id: int) -> None:
        state.upsert_batch(batch, table, batch_id, ["asset"])

    writer = (
        newest.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, interval).start()


def read_latest_trend(spark: SparkSession, table: str) -> DataFrame:
    return state.read_latest(spark, table, ["asset"]).select(*TREND_COLUMNS)
