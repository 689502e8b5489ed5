"""Named queries over a warehouse folder.

Each function takes ``(spark, tables_dir)``: ``tables_dir`` holds the warehouse
tables as ``<name>.parquet``. It configures the session (see
``ticklab.session.configure``), builds the plan and returns a DataFrame. Jobs that
write (appends, merges, quarantines, streams) write under a fresh folder in the
session's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab import schemas
from ticklab.operators import asof as A
from ticklab.operators import backtest as B
from ticklab.operators import correlation as C
from ticklab.operators import dedup as D
from ticklab.operators import episodes as E
from ticklab.operators import forecast as FC
from ticklab.operators import incidents as IN
from ticklab.operators import market as M
from ticklab.operators import quality as Q
from ticklab.operators import quotes as P
from ticklab.operators import smoothing as SM
from ticklab.operators import summaries as S
from ticklab.operators import trends as T
from ticklab.operators import views as V
from ticklab.plans import checks_job as CJ
from ticklab.plans import cleaning_job as KJ
from ticklab.plans import daily_job as DJ
from ticklab.plans import ingest_job as IJ
from ticklab.plans import report as RJ
from ticklab.plans import sketch_job as KL
from ticklab.plans import state_log_job as LJ
from ticklab.plans import trend_job as TJ
from ticklab.session import configure, run_dir
from ticklab.sources import tables
from ticklab.sources import warehouse as W
from ticklab.streaming import common as SC
from ticklab.streaming import ingest as SI
from ticklab.streaming import outages as SO
from ticklab.streaming import ticks as ST
from ticklab.streaming import trends as STR


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tables.windowable_ticks(spark, tables_dir)


def _split_stats(spark: SparkSession, tables_dir: str) -> dict:
    """Rows per asset read from the asset column alone: finds hot assets cheaply."""
    return {"key_counts": tables.asset_counts(tables.raw_prices(spark, tables_dir))}


# --- rolling trend indicators ----------------------------------------------------


def trend_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-tick indicators and direction label for every full window of every asset."""
    return T.trend_metrics(_ticks(spark, tables_dir), 5, **_split_stats(spark, tables_dir))


def trend_metrics_warmup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-tick indicators for every tick, the first four over shorter windows."""
    return T.trend_metrics_warmup(_ticks(spark, tables_dir), 5, **_split_stats(spark, tables_dir))


def trend_metrics_multi_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-window rows for window sizes 5, 10 and 20 from one pass over the ticks."""
    return T.rolling_indicators(
        _ticks(spark, tables_dir), (5, 10, 20), full_windows=True, **_split_stats(spark, tables_dir)
    )


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick, the mean of the last five prices of its asset."""
    return trend_metrics_warmup(spark, tables_dir).select(
        "id", "asset", "window_end", "moving_avg_usd"
    )


def volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick, the population standard deviation of the last five prices."""
    return trend_metrics_warmup(spark, tables_dir).select("id", "asset", "window_end", "volatility")


def momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick, the percent change from the first to the last of the last five prices."""
    return trend_metrics_warmup(spark, tables_dir).select("id", "asset", "window_end", "momentum")


def trend_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trend rows relabelled from their momentum by the strict 0.05 % threshold."""
    configure(spark)
    return T.relabel(tables.trend_metrics(spark, tables_dir))


# --- quality checks and counts ---------------------------------------------------

# Reference time and freshness limit for the checks and freshness views.
AS_OF = "2026-05-29T00:00:00+00:00"
MAX_AGE_MINUTES = 60


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tables.raw_prices(spark, tables_dir)


def _trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tables.trend_metrics(spark, tables_dir)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tables.check_log(spark, tables_dir)


def invalid_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick rows with a missing/blank asset, a bad price or no readable time, as stored."""
    return Q.invalid_ticks(_raw(spark, tables_dir))


def duplicate_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(asset, tick time) pairs recorded more than once, with their row counts."""
    return Q.duplicate_ticks(_raw(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of duplicated (asset, tick time) keys."""
    return Q.duplicate_count(_raw(spark, tables_dir))


def stale_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets with no tick in the last 60 minutes before the reference time."""
    return Q.stale_assets(_raw(spark, tables_dir), AS_OF, MAX_AGE_MINUTES)


def asset_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset: newest tick time, its age in minutes and a stale flag."""
    return Q.asset_freshness(_raw(spark, tables_dir), AS_OF, MAX_AGE_MINUTES)


def invalid_price_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick rows with a bad price or asset (time ignored)."""
    return Q.invalid_price_count(_raw(spark, tables_dir))


def invalid_label_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trend rows whose label is missing or not up/down/flat."""
    return Q.invalid_label_count(_trends(spark, tables_dir))


def null_and_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check: passes only if no tick row has a missing/blank asset, a bad price or no readable time."""
    return Q.null_and_range_check(_raw(spark, tables_dir))


def duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check: passes only if no (asset, tick time) pair is recorded twice."""
    return Q.duplicate_check(_raw(spark, tables_dir))


def freshness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check: passes only if every asset ticked within 60 minutes before the reference time."""
    return Q.freshness_check(_raw(spark, tables_dir), AS_OF, MAX_AGE_MINUTES)


def trend_metrics_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check: passes if the trend table holds any row; reports the row count."""
    return Q.trend_metrics_not_empty(_trends(spark, tables_dir))


def trend_label_values_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check: passes only if every stored label is exactly up, down or flat."""
    return Q.trend_label_values_valid(_trends(spark, tables_dir))


def integrity_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four count-based integrity checks on ticks and trends (not logged)."""
    checks, _ = CJ.run_integrity_gate(_raw(spark, tables_dir), _trends(spark, tables_dir))
    return checks


def required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every required column of the tick, trend and check-log tables."""
    configure(spark)
    return Q.required_column_nulls(
        {
            "raw_prices": tables.raw_prices(spark, tables_dir),
            "trend_metrics": tables.trend_metrics(spark, tables_dir),
            "dq_check_results": tables.check_log(spark, tables_dir),
        }
    )


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the warehouse tables; names are checked before any read."""
    configure(spark)
    return tables.count_rows(
        spark, tables_dir, ["raw_prices", "quote_payloads", "trend_metrics", "dq_check_results", "watchlist"]
    )


def trend_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend keys stored more than once and whether their copies agree."""
    return Q.trend_duplicate_keys(_trends(spark, tables_dir))


# --- serving views ---------------------------------------------------------------


def asset_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks of the watchlist's assets, matched exactly."""
    configure(spark)
    return V.asset_filter(tables.ticks(spark, tables_dir), tables.watchlist(spark, tables_dir))


def distinct_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct asset with ticks, in code-point order."""
    return V.distinct_assets(_raw(spark, tables_dir))


def price_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices of the dashboard's assets by tick time; a repeated cell is an error."""
    configure(spark)
    return V.price_pivot(tables.ticks(spark, tables_dir), V.DASHBOARD_ASSETS)


def moving_average_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving averages of the dashboard's assets by window end; a repeated cell is an error."""
    return V.moving_average_pivot(_trends(spark, tables_dir), V.DASHBOARD_ASSETS)


def price_pivot_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices of the dashboard's assets by tick time, from the first landed row of each tick."""
    return V.price_pivot(tick_dedup(spark, tables_dir), V.DASHBOARD_ASSETS)


def moving_average_pivot_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving averages of the dashboard's assets by window end and size, without rerun copies."""
    return V.moving_average_pivot(D.trend_dedup(_trends(spark, tables_dir)), V.DASHBOARD_ASSETS, by_size=True)


def latest_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trend row at each asset's newest window end, ties kept, by asset."""
    return V.latest_trend(_trends(spark, tables_dir))


def latest_trend_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One newest trend row per asset."""
    return V.latest_trend_row(_trends(spark, tables_dir))


def latest_check_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest check run."""
    return V.latest_check_run(_log(spark, tables_dir))


def price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole price history, oldest first."""
    configure(spark)
    return V.price_series(tables.ticks(spark, tables_dir))


def trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored trend history, oldest first."""
    return V.trend_series(_trends(spark, tables_dir))


def check_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty newest check-log rows."""
    return V.check_history(_log(spark, tables_dir))


def tick_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry duplicates collapsed to the first landed row per asset and tick time."""
    configure(spark)
    return D.tick_dedup(tables.ticks(spark, tables_dir))


# --- summaries -------------------------------------------------------------------


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return S.valid_ticks(tables.ticks(spark, tables_dir))


def daily_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset and UTC day: count, open, close, low, high and mean of valid ticks."""
    return S.daily_price_summary(_valid(spark, tables_dir))


def daily_trend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset, day and window size: counts of each stored label."""
    return S.daily_trend_summary(_trends(spark, tables_dir))


def check_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and check: rows logged, failures and runs."""
    return S.check_status_daily(_log(spark, tables_dir))


def approx_distinct_assets_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: valid ticks and an estimate of distinct assets that ticked."""
    return S.approx_distinct_assets_daily(_valid(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset: approximate 5th, 50th and 95th price percentiles of valid ticks."""
    return S.approx_price_quantiles(_valid(spark, tables_dir))


# --- quote payloads --------------------------------------------------------------


def _payloads(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return tables.quote_payloads(spark, tables_dir), tables.watchlist(spark, tables_dir)


def quote_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tick per readable poll and watched asset quoted in US dollars."""
    return P.quote_ticks(*_payloads(spark, tables_dir))


def missing_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable poll, each watched asset without a usable US-dollar quote."""
    return P.missing_quotes(*_payloads(spark, tables_dir))


def missing_quote_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watched asset: readable polls and how many lacked its quote."""
    return P.missing_quote_counts(*_payloads(spark, tables_dir))


def quote_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable number in every readable poll, one row per asset and currency."""
    payloads, _ = _payloads(spark, tables_dir)
    return P.quote_flatten(payloads)


# --- jobs that write ---------------------------------------------------------------


def _appended(spark: SparkSession, n: int) -> DataFrame:
    return spark.createDataFrame([(n,)], "appended bigint")


def trend_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch trend job: 5-tick trend rows appended to a new trend table; returns them."""
    configure(spark)
    target = run_dir(spark, "trend_metrics")
    TJ.run_trend_job(tables.raw_prices(spark, tables_dir), target, 5)
    return W.read(spark, target, schemas.TREND_METRICS)


def trend_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distributed append of the 5-tick trend rows; returns the count written."""
    configure(spark)
    target = run_dir(spark, "trend_metrics")
    return _appended(spark, TJ.run_trend_job(tables.raw_prices(spark, tables_dir), target, 5))


def tick_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the complete ticks (asset, price and time present) to a new tick table."""
    configure(spark)
    batch = tables.ticks(spark, tables_dir).where(
        F.col("asset").isNotNull() & F.col("price_usd").isNotNull() & F.col("observed_at").isNotNull()
    )
    target = run_dir(spark, "raw_prices")
    return _appended(spark, W.append(batch, target, table="raw_prices"))


def check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five checks, logged as one run; returns each check's result."""
    configure(spark)
    rows, _ = CJ.run_check_suite(
        tables.raw_prices(spark, tables_dir),
        tables.trend_metrics(spark, tables_dir),
        run_dir(spark, "dq_check_results"),
        AS_OF,
        MAX_AGE_MINUTES,
    )
    return rows.select(
        "check_name", "target_table", (F.col("status") == "pass").alias("passed"), "details"
    )


def check_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five checks appended to a check log as one run; returns the logged rows."""
    configure(spark)
    log = run_dir(spark, "dq_check_results")
    CJ.run_check_suite(
        tables.raw_prices(spark, tables_dir),
        tables.trend_metrics(spark, tables_dir),
        log,
        AS_OF,
        MAX_AGE_MINUTES,
    )
    return W.read(spark, log, schemas.DQ_CHECK_RESULTS)


def trend_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh 5-tick rows merged into the stored trend table by natural key."""
    configure(spark)
    target = run_dir(spark, "trend_metrics")
    fresh = TJ.compute_trends(tables.raw_prices(spark, tables_dir), 5)
    TJ.merge_trends(tables.trend_metrics(spark, tables_dir), fresh, target)
    return W.read_current(spark, target).select(*T.TREND_COLUMNS)


# Days recomputed by the backfill query (UTC dates of window_end).
BACKFILL_DAYS = ("2026-05-10", "2026-05-12")


def trend_backfill_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the trend rows of three days into a day-partitioned trend table."""
    configure(spark)
    target = run_dir(spark, "trend_metrics_by_day")
    TJ.backfill_days(tables.raw_prices(spark, tables_dir), target, *BACKFILL_DAYS, window=5)
    first, last = BACKFILL_DAYS
    return (
        W.read(spark, target)
        .where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        .select(*T.TREND_COLUMNS)
    )


def trend_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend table without rerun copies, rewritten as a new table version."""
    configure(spark)
    target = run_dir(spark, "trend_metrics")
    TJ.rewrite_deduplicated(tables.trend_metrics(spark, tables_dir), target)
    return W.read_current(spark, target).select(*T.TREND_COLUMNS)


def invalid_trend_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trend rows that break the table's rules, written to a quarantine table."""
    configure(spark)
    target = run_dir(spark, "trend_quarantine")
    W.append(Q.invalid_trend_rows(tables.trend_metrics(spark, tables_dir)), target)
    return W.read(spark, target, schemas.TREND_METRICS)


def rejected_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable polls, once per poll_id, written to a quarantine table."""
    configure(spark)
    target = run_dir(spark, "rejected_payloads")
    IJ.quarantine_rejects(tables.quote_payloads(spark, tables_dir), target)
    return W.read(spark, target, schemas.QUOTE_PAYLOADS)


def quote_ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-shot ingestion of every landed poll; returns the appended ticks."""
    configure(spark)
    root = run_dir(spark, "ingest")
    paths = IJ.IngestPaths(
        ticks=f"{root}/raw_prices",
        rejects=f"{root}/rejected_payloads",
        missing=f"{root}/missing_quotes",
        staging=f"{root}/_parsed_polls",
    )
    IJ.ingest(tables.quote_payloads(spark, tables_dir), tables.watchlist(spark, tables_dir), paths)
    return W.read(spark, paths.ticks, schemas.TICKS)


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report (newest trends and newest check run), written by report date."""
    configure(spark)
    target = run_dir(spark, "daily_report")
    RJ.write_daily_report(
        tables.trend_metrics(spark, tables_dir), tables.check_log(spark, tables_dir), AS_OF, target
    )
    return W.read(spark, target).select(*[name for name, _ in RJ.REPORT_COLUMNS])


def polls_to_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report made from landed polls alone, by way of new tick, trend and check tables."""
    root = run_dir(spark, "daily_flow")
    DJ.run_daily_flow(*_payloads(spark, tables_dir), root, AS_OF, 5, MAX_AGE_MINUTES)
    return W.read(spark, f"{root}/daily_report").select(*[name for name, _ in RJ.REPORT_COLUMNS])


def quote_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quoted price beside the asset's newest tick at that moment, with their difference."""
    quotes = W.staged(quote_parse(spark, tables_dir), "quotes")
    raw = tables.raw_prices(spark, tables_dir)
    counts = tables.asset_counts(raw.select("asset").unionAll(quotes.select("asset")))
    return A.reconcile_quotes(quotes, S.valid_ticks(tables.parse_ticks(raw)), counts=counts)


def tick_cleaning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks sorted into a clean table and a quarantine; returns both, with each tick's outcome."""
    configure(spark)
    root = run_dir(spark, "clean_ticks")
    KJ.clean_ticks(tables.raw_prices(spark, tables_dir), root)
    clean = KJ.read_clean(spark, root).drop("day").withColumn("outcome", F.lit("clean"))
    return clean.unionByName(KJ.read_quarantine(spark, root))


def _watched_clean_ticks(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean ticks of watched assets, and the watchlist."""
    configure(spark)
    watchlist = tables.watchlist(spark, tables_dir)
    root = run_dir(spark, "clean_ticks")
    watched = tables.raw_prices(spark, tables_dir).join(P.watched_assets(watchlist), "asset", "left_semi")
    KJ.clean_ticks(watched.select(schemas.RAW_PRICES.fieldNames()), root)
    return KJ.read_clean(spark, root), watchlist


def asset_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of hourly returns for every pair of watched assets, from cleaned ticks."""
    return C.asset_correlation(*_watched_clean_ticks(spark, tables_dir))


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly index of all watched assets, each weighing the same, from cleaned ticks."""
    return M.market_index(*_watched_clean_ticks(spark, tables_dir))


def price_ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponential moving averages over about 5, 10 and 20 ticks, for every tick."""
    return SM.exponential_averages(_ticks(spark, tables_dir), (5, 10, 20), **_split_stats(spark, tables_dir))


def trend_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when each asset rose, fell or stayed flat, for how long and by how much."""
    return E.trend_episodes(_ticks(spark, tables_dir), 5, **_split_stats(spark, tables_dir))


def price_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly price percentiles per asset, from stored daily sketches."""
    configure(spark)
    path = run_dir(spark, "price_sketches")
    KL.sketch_days(tables.raw_prices(spark, tables_dir), path)
    return KL.weekly_percentiles(spark, path)


# First and last day of the report archive (UTC dates).
ARCHIVE_DAYS = ("2026-05-02", "2026-05-29")


def report_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily reports of four weeks as they would have read then, written by report date."""
    configure(spark)
    target = run_dir(spark, "report_archive")
    RJ.write_report_archive(tables.trend_metrics(spark, tables_dir), tables.check_log(spark, tables_dir), *ARCHIVE_DAYS, target)
    return W.read(spark, target).select(*[name for name, _ in RJ.REPORT_COLUMNS])


def trend_signal_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset and trend label, how often each label follows five ticks later."""
    return B.signal_backtest(_ticks(spark, tables_dir), 5, **_split_stats(spark, tables_dir))


def check_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each quality check began to fail, for how many runs, and when it recovered."""
    return IN.check_incidents(_log(spark, tables_dir))


def trend_state_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of the streaming state tables, replaced by one current row per key."""
    configure(spark)
    root = run_dir(spark, "state_log")
    LJ.append_entries(tables.read_table(spark, tables_dir, "state_log"), root)
    LJ.compact_log(spark, root)
    return LJ.read_log(spark, root)


# --- streams (run until caught up, then the written state is returned) -------------


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed polls ingested as a stream; returns the tick table it wrote."""
    configure(spark)
    root = run_dir(spark, "stream_ingest")
    paths = IJ.IngestPaths(
        ticks=f"{root}/raw_prices",
        rejects=f"{root}/rejected_payloads",
        missing=f"{root}/missing_quotes",
        staging=f"{root}/_parsed_polls",
    )
    payloads = SC.table_stream(spark, tables_dir, "quote_payloads")
    _finish(SI.start_ingest(payloads, tables.watchlist(spark, tables_dir), paths,
                            f"{root}/_checkpoint", available_now=True))
    return SI.read_ticks(spark, paths)


def stream_missing_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched assets missing from each poll, logged as polls stream in."""
    configure(spark)
    root = run_dir(spark, "stream_missing_quotes")
    paths = IJ.IngestPaths(
        ticks=f"{root}/raw_prices",
        rejects=f"{root}/rejected_payloads",
        missing=f"{root}/missing_quotes",
        staging=f"{root}/_parsed_polls",
    )
    payloads = SC.table_stream(spark, tables_dir, "quote_payloads")
    _finish(SI.start_ingest(payloads, tables.watchlist(spark, tables_dir), paths,
                            f"{root}/_checkpoint", available_now=True))
    return SI.read_missing(spark, paths).select("poll_id", "fetched_at", "asset")


def stream_invalid_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid ticks quarantined continuously as they land."""
    configure(spark)
    root = run_dir(spark, "stream_invalid_ticks")
    raw = SC.table_stream(spark, tables_dir, "raw_prices")
    _finish(ST.start_invalid_ticks(raw, f"{root}/quarantine", f"{root}/_checkpoint", available_now=True))
    return W.read(spark, f"{root}/quarantine", schemas.RAW_PRICES)


def stream_duplicate_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated (asset, tick time) pairs detected across the whole tick stream."""
    configure(spark)
    root = run_dir(spark, "stream_duplicate_ticks")
    raw = SC.table_stream(spark, tables_dir, "raw_prices")
    _finish(ST.start_duplicate_ticks(raw, f"{root}/counts", f"{root}/_checkpoint", available_now=True))
    return ST.read_duplicate_ticks(spark, f"{root}/counts")


def latest_price_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's newest valid tick, maintained as ticks stream in."""
    configure(spark)
    root = run_dir(spark, "latest_price_state")
    raw = SC.table_stream(spark, tables_dir, "raw_prices")
    _finish(ST.start_latest_price(raw, f"{root}/state", f"{root}/_checkpoint", available_now=True))
    return ST.read_latest_price(spark, f"{root}/state")


def latest_trend_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One newest stored trend row per asset, maintained as trend rows stream in."""
    configure(spark)
    root = run_dir(spark, "latest_trend_state")
    trends = SC.table_stream(spark, tables_dir, "trend_metrics")
    _finish(STR.start_latest_trend(trends, f"{root}/state", f"{root}/_checkpoint", available_now=True))
    return STR.read_latest_trend(spark, f"{root}/state")


def trend_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend table kept current, idempotently, as ticks stream in."""
    configure(spark)
    root = run_dir(spark, "trend_refresh")
    raw = SC.table_stream(spark, tables_dir, "raw_prices")
    _finish(
        STR.start_trend_refresh(
            raw, f"{root}/ticks", f"{root}/trend_metrics", f"{root}/_checkpoint", 5, available_now=True
        )
    )
    return STR.read_trends(spark, f"{root}/trend_metrics")


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each asset went without a tick for over an hour, kept current as ticks stream in."""
    configure(spark)
    root = run_dir(spark, "feed_outages")
    raw = SC.table_stream(spark, tables_dir, "raw_prices")
    _finish(SO.start_tick_hours(raw, f"{root}/hours", f"{root}/_checkpoint", available_now=True))
    return SO.read_outages(spark, f"{root}/hours", AS_OF)


# --- forecast ----------------------------------------------------------------------


def direction_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's predicted next trend label, from a model fitted on past indicators.

    Columns: asset, window_end (its newest window), trend_label (current),
    predicted_label, p_up, p_down, p_flat, holdout_accuracy (of the model on the
    later part of the history, held out from training) and persistence_accuracy
    (of "the label stays as it is" on the same held-out rows), for comparison.
    """
    result = FC.direction_forecast(_ticks(spark, tables_dir), 5)
    return result.predictions.withColumn(
        "holdout_accuracy", F.lit(result.holdout_accuracy).cast("double")
    ).withColumn("persistence_accuracy", F.lit(result.persistence_accuracy).cast("double"))


# --- scans and catalog -------------------------------------------------------------


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick table read with its declared schema, time text turned into UTC instants."""
    configure(spark)
    return tables.ticks(spark, tables_dir)


def warehouse_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the tick, trend and check-log tables in a new catalog database.

    Returns ``(table_name, row_count)`` read back through the catalog.
    """
    configure(spark)
    database = "ticklab_" + run_dir(spark, "db").rsplit("-", 1)[-1]
    names = W.create_tables(spark, database, tables_dir)
    counts = [
        spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(qualified.split(".", 1)[1]).alias("table_name"), "row_count"
        )
        for qualified in names
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
