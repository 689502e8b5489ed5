"""Rolling trend indicators over count-based tick windows.

For a window of the last N ticks of an asset (ordered by tick time, then id):

* ``moving_avg_usd``: mean price;
* ``volatility``: population standard deviation of the prices (not of returns);
* ``momentum``: ``(last - first) / first * 100`` with first and last the oldest
  and newest prices of the window, 0.0 when first is 0;
* ``trend_label``: ``up`` / ``down`` / ``flat`` by the strict 0.05 % threshold,
  judged on the unrounded momentum.

Time gaps are ignored and repeated ticks each count. All window sizes asked for
are computed in one pass: one exchange, one sort and one ``Window`` operator,
partitioned by ``(asset, split)`` so a hot asset is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklab.functions.ticks import FLAT_THRESHOLD, LABEL_SQL, WINDOWABLE_CTE, trend_label
from ticklab.operators.sequence import DEFAULT_ROWS_PER_SPLIT, HALO, SPLIT, with_lookback

DEFAULT_WINDOW = 5

TREND_COLUMNS = [
    "id",
    "asset",
    "window_end",
    "window_size",
    "moving_avg_usd",
    "volatility",
    "momentum",
    "trend_label",
]


def check_window(n: int) -> int:
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError(f"window size must be an integer >= 1, got {n!r}")
    return n


def momentum_expr(first: F.Column, last: F.Column) -> F.Column:
    """Percent change from first to last; 0.0 when first is 0 (no division)."""
    return F.when(first == F.lit(0.0), F.lit(0.0)).otherwise(
        (last - first) / first * F.lit(100.0)
    )


def rolling_indicators(
    ticks: DataFrame,
    sizes: Sequence[int] = (DEFAULT_WINDOW,),
    full_windows: bool = True,
    threshold: float = FLAT_THRESHOLD,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    key_counts: DataFrame | None = None,
    marked: str | None = None,
) -> DataFrame:
    """Trend rows for each tick and window size.

    ``ticks`` holds ``id, asset, price_usd, observed_at`` (observed_at an instant)
    and only ticks that may enter windows. With ``full_windows`` a tick yields a
    row for size N only when N-1 ticks of its asset precede it; otherwise every
    tick yields a row and the first N-1 use the shorter window (``window_size``
    still says N). Rows carry the tick's id and ``window_end`` = its time.
    ``key_counts`` (``asset, _n``), if given, is used to find hot assets cheaply.
    ``marked`` may name a boolean column of ``ticks``; then only rows whose window holds a
    tick where it is true are returned.
    """
    sizes = sorted({check_window(n) for n in sizes})
    mark = F.col(marked) if marked else F.lit(True)
    base = ticks.select("id", "asset", "price_usd", "observed_at", mark.alias("_marked"))
    framed = with_lookback(
        base,
        "asset",
        "observed_at",
        "id",
        max(sizes) - 1,
        rows_per_split=rows_per_split,
        counts=key_counts,
    )
    order = Window.partitionBy("asset", SPLIT).orderBy("observed_at", "id")
    per_size = []
    for n in sizes:
        w = order.rowsBetween(-(n - 1), 0)
        per_size.append(
            F.struct(
                F.lit(n).alias("window_size"),
                F.count(F.lit(1)).over(w).alias("ticks"),
                F.avg("price_usd").over(w).alias("moving_avg_usd"),
                F.stddev_pop("price_usd").over(w).alias("volatility"),
                F.first("price_usd").over(w).alias("first_price"),
                (F.max("_marked").over(w) if marked else F.lit(True)).alias("marked"),
            )
        )
    windowed = framed.select(
        "id", "asset", "observed_at", "price_usd", HALO, F.array(*per_size).alias("_w")
    ).where(~F.col(HALO))
    rows = windowed.select(
        "id", "asset", "observed_at", "price_usd", F.explode("_w").alias("w")
    )
    if marked:
        rows = rows.where("w.marked")
    if full_windows:
        rows = rows.where(F.col("w.ticks") == F.col("w.window_size"))
    momentum = momentum_expr(F.col("w.first_price"), F.col("price_usd"))
    return rows.select(
        F.col("id"),
        F.col("asset"),
        F.col("observed_at").alias("window_end"),
        F.col("w.window_size").cast("int").alias("window_size"),
        F.col("w.moving_avg_usd").alias("moving_avg_usd"),
        F.col("w.volatility").alias("volatility"),
        momentum.alias("momentum"),
        trend_label(momentum, threshold).alias("trend_label"),
    )


def trend_metrics(
    ticks: DataFrame, window: int = DEFAULT_WINDOW, **options
) -> DataFrame:
    """Full-window trend rows for one window size."""
    return rolling_indicators(ticks, (check_window(window),), full_windows=True, **options)


def trend_metrics_warmup(ticks: DataFrame, window: int = DEFAULT_WINDOW, **options) -> DataFrame:
    """One trend row per tick, the first N-1 of an asset over shorter windows."""
    return rolling_indicators(ticks, (check_window(window),), full_windows=False, **options)


def relabel(trends: DataFrame, threshold: float = FLAT_THRESHOLD) -> DataFrame:
    """``id, momentum, trend_label`` with the label recomputed from momentum."""
    return trends.select("id", "momentum", trend_label("momentum", threshold).alias("trend_label"))


def rolling_sql(n: int, full: bool, columns: str = "*") -> str:
    """Trend rows over windows of n ticks; only full windows when ``full``."""
    m = "momentum"
    return f"""
WITH {WINDOWABLE_CTE},
w AS (
  SELECT id, asset, observed_at AS window_end, price_usd,
         count(*) OVER win AS n_ticks,
         avg(price_usd) OVER win AS moving_avg_usd,
         stddev_pop(price_usd) OVER win AS volatility,
         first_value(price_usd) OVER win AS first_price
  FROM windowable
  WINDOW win AS (PARTITION BY asset ORDER BY observed_at, id
                 ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)),
r AS (
  SELECT id, asset, window_end, CAST({n} AS INTEGER) AS window_size, moving_avg_usd, volatility,
         CASE WHEN first_price = 0 THEN 0.0
              ELSE (price_usd - first_price) / first_price * 100 END AS momentum
  FROM w {"WHERE n_ticks = " + str(n) if full else ""})
SELECT {columns} FROM (SELECT *, {LABEL_SQL.format(m=m)} AS trend_label FROM r)"""


TREND_METRICS_SQL = rolling_sql(5, True)
TREND_METRICS_WARMUP_SQL = rolling_sql(5, False)
MOVING_AVERAGE_SQL = rolling_sql(5, False, "id, asset, window_end, moving_avg_usd")
VOLATILITY_SQL = rolling_sql(5, False, "id, asset, window_end, volatility")
MOMENTUM_SQL = rolling_sql(5, False, "id, asset, window_end, momentum")
TREND_METRICS_MULTI_WINDOW_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({rolling_sql(n, True)})" for n in (5, 10, 20)
)

TREND_LABEL_SQL = f"""
SELECT id, momentum, {LABEL_SQL.format(m="momentum")} AS trend_label FROM trend_metrics"""

TREND_APPEND_SQL = f"SELECT CAST(count(*) AS BIGINT) AS appended FROM ({TREND_METRICS_SQL})"

TREND_BACKFILL_BY_DAY_SQL = f"""
SELECT * FROM ({TREND_METRICS_SQL})
WHERE CAST(window_end AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-05-10' AND DATE '2026-05-12'"""

# The state the latest-trend stream reaches: one newest stored row per asset.
LATEST_TREND_STATE_SQL = """
SELECT id, asset, window_end, window_size, moving_avg_usd, volatility, momentum, trend_label FROM (
  SELECT *, row_number() OVER (PARTITION BY asset ORDER BY window_end DESC, id DESC) AS rn
  FROM trend_metrics) WHERE rn = 1"""
