"""Serving views read by dashboards and reports.

Ordering follows Spark's binary string order, which for UTF-8 text is Unicode
code-point order. "Latest" views use map-side limited windows or max-by
aggregates, so a hot asset never sends all of its rows through one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklab.functions.ticks import TICKS_CTE

TREND_VIEW_COLUMNS = ["asset", "window_end", "moving_avg_usd", "volatility", "momentum", "trend_label"]


def asset_filter(ticks: DataFrame, selection: DataFrame | Sequence[str] | None) -> DataFrame:
    """Rows whose asset equals a selected value exactly; no selection keeps all.

    ``selection`` is a DataFrame with an ``asset`` column or a list of names. A
    DataFrame selection is a left-semi join (duplicates in it change nothing;
    NULL never matches); Spark broadcasts it when it is small.
    """
    if selection is None:
        return ticks
    if isinstance(selection, DataFrame):
        if selection.isEmpty():
            return ticks
        chosen = selection.select("asset").where(F.col("asset").isNotNull())
        return ticks.join(chosen, on="asset", how="left_semi").select(*ticks.columns)
    names = list(dict.fromkeys(selection))
    if not names:
        return ticks
    return ticks.where(F.col("asset").isin(*names))


def distinct_assets(raw: DataFrame) -> DataFrame:
    """Every distinct non-NULL asset exactly as stored, in code-point order."""
    return raw.select("asset").where(F.col("asset").isNotNull()).distinct().orderBy("asset")


def pivot_by_asset(
    rows: DataFrame, index: Sequence[str], value: str, assets: Sequence[str], what: str
) -> DataFrame:
    """One row per distinct ``index`` values, one ``value`` column per asset; gaps are NULL.

    A repeated (index, asset) cell raises an error instead of being aggregated away.
    Columns get their assets' names only at the end, as names may hold dots or differ
    only in case.
    """
    assets = list(dict.fromkeys(assets))
    if not assets:
        return rows.select(*index).where(F.lit(False))
    mine = [F.col("asset") == F.lit(a) for a in assets]
    values = [F.max(F.when(m, F.col(value))).alias(f"_value{i}") for i, m in enumerate(mine)]
    most = F.greatest(F.lit(0), *[F.count_if(m) for m in mine]).alias("_most")
    grouped = rows.where(F.col("asset").isin(*assets)).groupBy(*index).agg(*values, most)
    where = F.concat(F.lit(f"repeated {what} for one asset at "), F.col(index[0]).cast("string"))
    guarded = grouped.where(F.when(F.col("_most") > 1, F.raise_error(where)).otherwise(F.lit(True)))
    return guarded.drop("_most").toDF(*index, *assets)


def price_pivot(ticks: DataFrame, assets: Sequence[str]) -> DataFrame:
    """Prices by tick time, one column per selected asset."""
    timed = ticks.where(F.col("observed_at").isNotNull())
    return pivot_by_asset(timed, ["observed_at"], "price_usd", assets, "price")


def moving_average_pivot(trends: DataFrame, assets: Sequence[str], by_size: bool = False) -> DataFrame:
    """Stored moving averages by window end (and window size), one column per selected asset."""
    index = ["window_end", "window_size"] if by_size else ["window_end"]
    return pivot_by_asset(trends, index, "moving_avg_usd", assets, "moving average")


def latest_trend(trends: DataFrame, ordered: bool = True) -> DataFrame:
    """All trend rows at each asset's newest window end (ties and copies kept), by asset.

    ``rank() == 1`` lets Spark keep only each task's tied-newest rows before the
    shuffle (a partial ``WindowGroupLimit``). ``ordered=False`` skips the final sort
    for callers that do not need it.
    """
    newest = Window.partitionBy("asset").orderBy(F.col("window_end").desc())
    rows = (
        trends.withColumn("_rank", F.rank().over(newest))
        .where(F.col("_rank") == 1)
        .select("asset", "moving_avg_usd", "volatility", "momentum", "trend_label", "window_end")
    )
    return rows.orderBy("asset") if ordered else rows


def latest_trend_row(trends: DataFrame, columns: Sequence[str] = TREND_VIEW_COLUMNS) -> DataFrame:
    """Exactly one row per asset: newest window end, then greatest id.

    A max-by aggregate: each task keeps one candidate per asset before shuffling.
    """
    carried = [c for c in columns if c != "asset"]
    best = trends.groupBy("asset").agg(
        F.max_by(F.struct(*carried), F.struct("window_end", "id")).alias("_best")
    )
    return best.select("asset", *[F.col(f"_best.{c}").alias(c) for c in carried]).select(*columns)


def latest_check_run(log: DataFrame) -> DataFrame:
    """Rows of the newest run: run_at equal to the table's greatest run_at.

    The maximum is a scalar subquery (one partial aggregate), so the log is neither
    sorted nor joined.
    """
    newest = log.agg(F.max("run_at")).scalar()
    return log.where(F.col("run_at") == newest).select("check_name", "status", "details", "run_at")


def price_series(ticks: DataFrame) -> DataFrame:
    """Every tick, oldest first (NULL times first), then asset, then id."""
    return ticks.orderBy(
        F.col("observed_at").asc_nulls_first(), F.col("asset").asc_nulls_first(), F.col("id")
    ).select("asset", "price_usd", "observed_at")


def trend_series(trends: DataFrame) -> DataFrame:
    """Stored trend rows without id and window size, oldest first."""
    return trends.orderBy("window_end", "asset", "id").select(
        "asset", "window_end", "moving_avg_usd", "volatility", "momentum", "trend_label"
    )


def check_history(log: DataFrame, limit: int = 20) -> DataFrame:
    """The newest ``limit`` check-log rows across runs (a top-k, not a full sort)."""
    return (
        log.orderBy(F.col("run_at").desc(), F.col("check_name"), F.col("id"))
        .limit(limit)
        .select("check_name", "status", "details", "run_at")
    )


# --- reference SQL (DuckDB) ---------------------------------------------------------

DASHBOARD_ASSETS = ["korvane", "tessaline", "brimmet", "qualdor", "vintaro"]

ASSET_FILTER_SQL = f"""
WITH {TICKS_CTE}
SELECT id, asset, price_usd, observed_at FROM ticks
WHERE asset IN (SELECT asset FROM watchlist)"""

DISTINCT_ASSETS_SQL = """
SELECT DISTINCT asset FROM raw_prices WHERE asset IS NOT NULL ORDER BY asset"""

LATEST_TREND_ROW_SQL = """
SELECT asset, window_end, moving_avg_usd, volatility, momentum, trend_label FROM (
  SELECT *, row_number() OVER (PARTITION BY asset ORDER BY window_end DESC, id DESC) AS rn
  FROM trend_metrics) WHERE rn = 1"""

LATEST_CHECK_RUN_SQL = """
SELECT check_name, status, details, run_at FROM dq_check_results
WHERE run_at = (SELECT max(run_at) FROM dq_check_results)"""

PRICE_SERIES_SQL = f"""
WITH {TICKS_CTE}
SELECT asset, price_usd, observed_at FROM ticks
ORDER BY observed_at ASC NULLS FIRST, asset ASC NULLS FIRST, id"""

TREND_SERIES_SQL = """
SELECT asset, window_end, moving_avg_usd, volatility, momentum, trend_label FROM trend_metrics
ORDER BY window_end, asset, id"""

CHECK_HISTORY_SQL = """
SELECT check_name, status, details, run_at FROM dq_check_results
ORDER BY run_at DESC, check_name, id LIMIT 20"""

PRICE_PIVOT_DEDUPLICATED_SQL = f"""
WITH {TICKS_CTE}, firsts AS (
  SELECT asset, observed_at, arg_min(coalesce({{'v': price_usd}}, {{'v': NULL}}), id).v AS price FROM ticks
  WHERE observed_at IS NOT NULL AND asset IN ({", ".join(f"'{a}'" for a in DASHBOARD_ASSETS)})
  GROUP BY asset, observed_at)
SELECT observed_at, {", ".join(f"max(price) FILTER (asset = '{a}') AS {a}" for a in DASHBOARD_ASSETS)}
FROM firsts GROUP BY observed_at"""

MOVING_AVERAGE_PIVOT_DEDUPLICATED_SQL = f"""
WITH newest AS (
  SELECT * FROM trend_metrics WHERE asset IN ({", ".join(f"'{a}'" for a in DASHBOARD_ASSETS)})
  QUALIFY row_number() OVER (PARTITION BY asset, window_end, window_size ORDER BY id DESC) = 1)
SELECT window_end, window_size,
  {", ".join(f"max(moving_avg_usd) FILTER (asset = '{a}') AS {a}" for a in DASHBOARD_ASSETS)}
FROM newest GROUP BY window_end, window_size"""
