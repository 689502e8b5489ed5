"""Data-quality checks on the tick and trend tables.

Checks only report; they never repair or drop data. Every count is a single
aggregate with map-side partial aggregation, so a check reads each table once and
shuffles one row per task (or one row per key for the grouped checks).

A check result is one row ``(check_name, target_table, passed, details)``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklab.functions.ticks import (
    INVALID_TICK_SQL,
    LABELS,
    TICKS_CTE,
    TICK_TIME_SQL,
    bad_price,
    blank_or_null_asset,
    invalid_tick,
    tick_time,
    utc_timestamp,
)
from ticklab.schemas import REQUIRED_COLUMNS

DEFAULT_MAX_AGE_MINUTES = 60
CHECK_ORDER = [
    "null_and_range_check",
    "duplicate_check",
    "freshness_check",
    "trend_metrics_not_empty",
    "trend_label_values_valid",
]


def _as_of(as_of: datetime | str | Column) -> Column:
    return as_of if isinstance(as_of, Column) else utc_timestamp(as_of)


def invalid_label(label: Column | str) -> Column:
    """Label missing or not exactly one of up, down, flat (case and spaces matter)."""
    c = F.col(label) if isinstance(label, str) else label
    return c.isNull() | ~c.isin(*LABELS)


# --- row-level views ------------------------------------------------------------------


def invalid_ticks(raw: DataFrame) -> DataFrame:
    """raw_prices rows that are not valid ticks, all columns as stored."""
    return raw.where(invalid_tick("asset", "price_usd", tick_time("observed_at")))


def duplicate_ticks(raw: DataFrame) -> DataFrame:
    """``(asset, observed_at, n)`` for (asset, tick time) keys held by two or more rows.

    NULL asset and NULL tick time each group as one value. The key includes the
    time, so even a hot asset spreads over many reducers; partial aggregation
    combines repeats map-side.
    """
    return (
        raw.groupBy("asset", tick_time("observed_at").alias("observed_at"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def latest_tick_per_asset(raw: DataFrame) -> DataFrame:
    """``(asset, latest_observed_at)`` for asset groups with any tick time (NULL is a group)."""
    return (
        raw.groupBy("asset")
        .agg(F.max(tick_time("observed_at")).alias("latest_observed_at"))
        .where(F.col("latest_observed_at").isNotNull())
    )


def stale_assets(
    raw: DataFrame, as_of, max_age_minutes: int = DEFAULT_MAX_AGE_MINUTES
) -> DataFrame:
    """Assets whose newest tick is strictly older than ``as_of - max_age``."""
    cutoff = _as_of(as_of) - F.make_dt_interval(mins=F.lit(max_age_minutes))
    return latest_tick_per_asset(raw).where(F.col("latest_observed_at") < cutoff)


def asset_freshness(
    raw: DataFrame, as_of, max_age_minutes: int = DEFAULT_MAX_AGE_MINUTES
) -> DataFrame:
    """Per asset: newest tick time, its age in minutes at ``as_of`` and a stale flag."""
    ref = _as_of(as_of)
    cutoff = ref - F.make_dt_interval(mins=F.lit(max_age_minutes))
    latest = latest_tick_per_asset(raw)
    age = (F.unix_micros(ref) - F.unix_micros(F.col("latest_observed_at"))) / F.lit(60_000_000.0)
    return latest.select(
        "asset",
        "latest_observed_at",
        age.alias("age_minutes"),
        (F.col("latest_observed_at") < cutoff).alias("stale"),
    )


# --- scalar counts ------------------------------------------------------------------


def count_where(df: DataFrame, predicate: Column) -> DataFrame:
    """One row ``n`` = rows matching ``predicate`` (0 on an empty table)."""
    return df.agg(F.count_if(predicate).alias("n"))


def invalid_price_count(raw: DataFrame) -> DataFrame:
    """Rows with a NULL/blank asset or a NULL, NaN or non-positive price (time ignored)."""
    return count_where(raw, blank_or_null_asset("asset") | bad_price("price_usd"))


def invalid_label_count(trends: DataFrame) -> DataFrame:
    return count_where(trends, invalid_label("trend_label"))


def duplicate_count(raw: DataFrame) -> DataFrame:
    """Number of duplicated (asset, tick time) keys, not surplus rows."""
    return duplicate_ticks(raw).agg(F.count(F.lit(1)).alias("n"))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


# --- check results ----------------------------------------------------------------


def _result(name: str, table: str, counts: DataFrame, passed: Column, details: Column) -> DataFrame:
    return counts.select(
        F.lit(name).alias("check_name"),
        F.lit(table).alias("target_table"),
        passed.alias("passed"),
        details.alias("details"),
    )


def _zero_or(message: str) -> tuple[Column, Column]:
    n = F.col("n")
    return n == 0, F.when(n == 0, F.lit("ok")).otherwise(F.format_string(message, n))


def null_and_range_check(raw: DataFrame) -> DataFrame:
    counts = count_where(raw, invalid_tick("asset", "price_usd", tick_time("observed_at")))
    return _result(
        "null_and_range_check", "raw_prices", counts, *_zero_or("%d row(s) with null/invalid values")
    )


def duplicate_check(raw: DataFrame) -> DataFrame:
    return _result(
        "duplicate_check",
        "raw_prices",
        duplicate_count(raw),
        *_zero_or("%d duplicate (asset, observed_at) pair(s)"),
    )


def freshness_check(raw: DataFrame, as_of, max_age_minutes: int = DEFAULT_MAX_AGE_MINUTES) -> DataFrame:
    counts = stale_assets(raw, as_of, max_age_minutes).agg(F.count(F.lit(1)).alias("n"))
    return _result(
        "freshness_check",
        "raw_prices",
        counts,
        *_zero_or(f"%d asset(s) with no data in the last {int(max_age_minutes)}m"),
    )


def trend_metrics_not_empty(trends: DataFrame) -> DataFrame:
    n = F.col("n")
    return _result(
        "trend_metrics_not_empty",
        "trend_metrics",
        row_count(trends),
        n > 0,
        F.format_string("%d row(s) in trend_metrics", n),
    )


def trend_label_values_valid(trends: DataFrame) -> DataFrame:
    return _result(
        "trend_label_values_valid",
        "trend_metrics",
        invalid_label_count(trends),
        *_zero_or("%d row(s) with an unexpected trend_label"),
    )


def tick_keys(raw: DataFrame) -> DataFrame:
    """Per (asset, tick time): rows, invalid rows and rows with a bad price or asset.

    One scan and one shuffle of the tick table serve the invalid-row, duplicate and
    freshness checks together; within one plan Spark reuses the exchange.
    """
    return raw.groupBy("asset", tick_time("observed_at").alias("observed_at")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(invalid_tick("asset", "price_usd", tick_time("observed_at"))).alias("invalid"),
        F.count_if(blank_or_null_asset("asset") | bad_price("price_usd")).alias("bad_price"),
    )


def tick_check_counts(raw: DataFrame, as_of, max_age_minutes: int = DEFAULT_MAX_AGE_MINUTES) -> DataFrame:
    """One row: invalid rows, duplicated keys and stale assets, from one scan.

    (asset, time) groups -> per-asset partial aggregates -> one global row; only the
    first step shuffles rows, the later ones shuffle a few values per task.
    """
    cutoff = _as_of(as_of) - F.make_dt_interval(mins=F.lit(max_age_minutes))
    per_asset = tick_keys(raw).groupBy("asset").agg(
        F.sum("invalid").alias("invalid"),
        F.count_if(F.col("n") > 1).alias("dups"),
        F.max("observed_at").alias("latest"),
    )
    return per_asset.agg(
        F.coalesce(F.sum("invalid"), F.lit(0)).cast("long").alias("invalid"),
        F.coalesce(F.sum("dups"), F.lit(0)).cast("long").alias("dups"),
        F.count_if(F.col("latest") < cutoff).alias("stale"),
    )


def _rows(counts: DataFrame, specs: list[tuple[int, str, str, str, F.Column, F.Column]]) -> DataFrame:
    """Unpack one row of counts into check-result rows (one per spec)."""
    structs = [
        F.struct(
            F.lit(pos).cast("long").alias("position"),
            F.lit(name).alias("check_name"),
            F.lit(table).alias("target_table"),
            passed.alias("passed"),
            details.alias("details"),
        )
        for pos, name, table, _, passed, details in specs
    ]
    return counts.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _zero_rule(column: str, message: str) -> tuple[F.Column, F.Column]:
    n = F.col(column)
    return n == 0, F.when(n == 0, F.lit("ok")).otherwise(F.format_string(message, n))


def check_suite(
    raw: DataFrame, trends: DataFrame, as_of, max_age_minutes: int = DEFAULT_MAX_AGE_MINUTES
) -> DataFrame:
    """The five checks as five rows, in their fixed order (``position`` 1-5).

    No check stops another: all five are evaluated and reported. The three tick
    checks come from one scan of the tick table, the two trend checks from one
    aggregate of the trend table.
    """
    ticks = tick_check_counts(raw, as_of, max_age_minutes)
    labels = trends.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(invalid_label("trend_label")).alias("bad")
    )
    tick_rows = _rows(ticks, [
        (1, "null_and_range_check", "raw_prices", "invalid",
         *_zero_rule("invalid", "%d row(s) with null/invalid values")),
        (2, "duplicate_check", "raw_prices", "dups",
         *_zero_rule("dups", "%d duplicate (asset, observed_at) pair(s)")),
        (3, "freshness_check", "raw_prices", "stale",
         *_zero_rule("stale", f"%d asset(s) with no data in the last {int(max_age_minutes)}m")),
    ])
    trend_rows = _rows(labels, [
        (4, "trend_metrics_not_empty", "trend_metrics", "rows",
         F.col("rows") > 0, F.format_string("%d row(s) in trend_metrics", F.col("rows"))),
        (5, "trend_label_values_valid", "trend_metrics", "bad",
         *_zero_rule("bad", "%d row(s) with an unexpected trend_label")),
    ])
    return tick_rows.unionByName(trend_rows).select(
        "check_name", "target_table", "passed", "details", "position"
    )


def verdict(results: DataFrame) -> DataFrame:
    """One row: ``passed`` = every check passed, ``failed_checks`` = how many failed."""
    return results.agg(
        F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"),
        F.count_if(~F.col("passed")).alias("failed_checks"),
    )


def as_log_rows(results: DataFrame, run_at) -> DataFrame:
    """Check results as check-log rows: status pass/fail and one run time for the run."""
    return results.select(
        F.col("position").alias("id"),
        "check_name",
        "target_table",
        F.when(F.col("passed"), F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        "details",
        _as_of(run_at).alias("run_at"),
    )


def integrity_gate(raw: DataFrame, trends: DataFrame) -> DataFrame:
    """Four count-based checks ``(check_name, value, passed)``; none is logged.

    The three tick counts come from one grouping of the tick table.
    """
    counts = tick_keys(raw).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("bad_price"), F.lit(0)).cast("long").alias("bad_price"),
        F.count_if(F.col("n") > 1).alias("dups"),
    )
    labels = invalid_label_count(trends)

    def rows(frame: DataFrame, specs: list[tuple[str, str, F.Column]]) -> DataFrame:
        structs = [
            F.struct(F.lit(name).alias("check_name"), F.col(col).alias("value"), passed.alias("passed"))
            for name, col, passed in specs
        ]
        return frame.select(F.explode(F.array(*structs)).alias("r")).select("r.*")

    return rows(counts, [
        ("raw_prices row count > 0", "rows", F.col("rows") > 0),
        ("no invalid prices", "bad_price", F.col("bad_price") == 0),
        ("no duplicate price ticks", "dups", F.col("dups") == 0),
    ]).unionByName(rows(labels, [("no invalid trend labels", "n", F.col("n") == 0)]))


def required_column_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, null_count)`` for every required column.

    One aggregate per table counts all its required columns in a single scan.
    NaN, empty text and unreadable time text are values, not NULLs.
    """
    out = None
    for table, frame in tables.items():
        cols = REQUIRED_COLUMNS[table]
        counts = frame.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                        for c in cols
                    ]
                )
            ).alias("x")
        ).select(F.lit(table).alias("table_name"), "x.column_name", "x.null_count")
        out = stacked if out is None else out.unionByName(stacked)
    return out


# --- trend table audits ---------------------------------------------------------------


def _bad_double(c: str) -> Column:
    col = F.col(c)
    return col.isNull() | F.isnan(col) | (F.abs(col) == F.lit(float("inf")))


def invalid_trend_rows(trends: DataFrame) -> DataFrame:
    """Trend rows breaking the table's rules (NULLs, bad sizes, non-finite values, labels)."""
    rule = (
        F.col("id").isNull()
        | F.col("asset").isNull()
        | F.col("window_end").isNull()
        | F.col("window_size").isNull()
        | (F.col("window_size") < 1)
        | _bad_double("moving_avg_usd")
        | _bad_double("volatility")
        | _bad_double("momentum")
        | (F.col("volatility") < 0)
        | invalid_label("trend_label")
    )
    return trends.where(rule)


def trend_duplicate_keys(trends: DataFrame) -> DataFrame:
    """Trend keys stored more than once, and whether all copies agree on their values.

    Copies agree on a column when none holds a value (all NULL), or all hold one and
    its minimum equals its maximum (NaN equals NaN in Spark's ordering). One partial
    aggregate, no distinct counting.
    """
    value_cols = ["moving_avg_usd", "volatility", "momentum", "trend_label"]
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in value_cols:
        aggs += [F.count(c).alias(f"_c_{c}"), F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    grouped = trends.groupBy("asset", "window_end", "window_size").agg(*aggs)
    same = None
    for c in value_cols:
        cond = (F.col(f"_c_{c}") == 0) | (
            (F.col(f"_c_{c}") == F.col("n")) & (F.col(f"_lo_{c}") == F.col(f"_hi_{c}"))
        )
        same = cond if same is None else same & cond
    return grouped.where(F.col("n") > 1).select(
        "asset", "window_end", "window_size", "n", same.alias("same_values")
    )


# --- reference SQL (DuckDB), stated over views named after the tables ------------

AS_OF_SQL = "TIMESTAMPTZ '2026-05-29 00:00:00+00'"

INVALID_TICKS_SQL = f"""
SELECT id, asset, price_usd, observed_at FROM raw_prices
WHERE asset IS NULL OR trim(asset, ' ') = '' OR price_usd IS NULL OR isnan(price_usd)
   OR price_usd <= 0 OR ({TICK_TIME_SQL}) IS NULL"""

DUPLICATE_TICKS_SQL = f"""
WITH {TICKS_CTE}
SELECT asset, observed_at, count(*) AS n FROM ticks GROUP BY asset, observed_at HAVING count(*) > 1"""

DUPLICATE_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS n FROM ({DUPLICATE_TICKS_SQL})"

STALE_ASSETS_SQL = f"""
WITH {TICKS_CTE}
SELECT asset, max(observed_at) AS latest_observed_at FROM ticks GROUP BY asset
HAVING max(observed_at) < {AS_OF_SQL} - INTERVAL 60 MINUTE"""

ASSET_FRESHNESS_SQL = f"""
WITH {TICKS_CTE}
SELECT asset, max(observed_at) AS latest_observed_at,
       (epoch_us({AS_OF_SQL}) - epoch_us(max(observed_at))) / 60000000.0 AS age_minutes,
       max(observed_at) < {AS_OF_SQL} - INTERVAL 60 MINUTE AS stale
FROM ticks GROUP BY asset HAVING max(observed_at) IS NOT NULL"""

INVALID_PRICE_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE asset IS NULL OR trim(asset, ' ') = '' OR price_usd IS NULL
                              OR isnan(price_usd) OR price_usd <= 0) AS BIGINT) AS n
FROM raw_prices"""

INVALID_LABEL_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE trend_label IS NULL OR trend_label NOT IN ('up', 'down', 'flat'))
            AS BIGINT) AS n
FROM trend_metrics"""

_CHECK_COUNTS_SQL = f"""
WITH {TICKS_CTE},
c AS (SELECT
  (SELECT count(*) FROM ticks WHERE {INVALID_TICK_SQL}) AS invalid,
  (SELECT count(*) FROM ({DUPLICATE_TICKS_SQL})) AS dups,
  (SELECT count(*) FROM ({STALE_ASSETS_SQL})) AS stale,
  (SELECT count(*) FROM trend_metrics) AS trend_rows,
  (SELECT n FROM ({INVALID_LABEL_COUNT_SQL})) AS bad_labels)"""

CHECK_SUITE_SQL = f"""{_CHECK_COUNTS_SQL}
SELECT 'null_and_range_check' AS check_name, 'raw_prices' AS target_table, invalid = 0 AS passed,
       CASE WHEN invalid = 0 THEN 'ok' ELSE invalid || ' row(s) with null/invalid values' END AS details FROM c
UNION ALL
SELECT 'duplicate_check', 'raw_prices', dups = 0,
       CASE WHEN dups = 0 THEN 'ok' ELSE dups || ' duplicate (asset, observed_at) pair(s)' END FROM c
UNION ALL
SELECT 'freshness_check', 'raw_prices', stale = 0,
       CASE WHEN stale = 0 THEN 'ok' ELSE stale || ' asset(s) with no data in the last 60m' END FROM c
UNION ALL
SELECT 'trend_metrics_not_empty', 'trend_metrics', trend_rows > 0, trend_rows || ' row(s) in trend_metrics' FROM c
UNION ALL
SELECT 'trend_label_values_valid', 'trend_metrics', bad_labels = 0,
       CASE WHEN bad_labels = 0 THEN 'ok' ELSE bad_labels || ' row(s) with an unexpected trend_label' END FROM c"""


def single_check_sql(name: str) -> str:
    return f"SELECT * FROM ({CHECK_SUITE_SQL}) WHERE check_name = '{name}'"


CHECK_LOG_APPEND_SQL = f"""
SELECT CAST(CASE check_name WHEN 'null_and_range_check' THEN 1 WHEN 'duplicate_check' THEN 2
            WHEN 'freshness_check' THEN 3 WHEN 'trend_metrics_not_empty' THEN 4 ELSE 5 END AS BIGINT) AS id,
       check_name, target_table, CASE WHEN passed THEN 'pass' ELSE 'fail' END AS status, details,
       {AS_OF_SQL} AS run_at
FROM ({CHECK_SUITE_SQL})"""

INTEGRITY_GATE_SQL = f"""
WITH {TICKS_CTE},
c AS (SELECT
  (SELECT count(*) FROM raw_prices) AS row_count,
  (SELECT n FROM ({INVALID_PRICE_COUNT_SQL})) AS bad_prices,
  (SELECT count(*) FROM ({DUPLICATE_TICKS_SQL})) AS dups,
  (SELECT n FROM ({INVALID_LABEL_COUNT_SQL})) AS bad_labels)
SELECT 'raw_prices row count > 0' AS check_name, CAST(row_count AS BIGINT) AS value, row_count > 0 AS passed FROM c
UNION ALL SELECT 'no invalid prices', CAST(bad_prices AS BIGINT), bad_prices = 0 FROM c
UNION ALL SELECT 'no duplicate price ticks', CAST(dups AS BIGINT), dups = 0 FROM c
UNION ALL SELECT 'no invalid trend labels', CAST(bad_labels AS BIGINT), bad_labels = 0 FROM c"""


def _nulls_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {table}"
        for c in REQUIRED_COLUMNS[table]
    )


REQUIRED_COLUMNS_SQL = " UNION ALL ".join(_nulls_sql(t) for t in REQUIRED_COLUMNS)

def _not_finite_sql(c: str) -> str:
    # NaN is tested on the text form: DuckDB's isnan misses NaN read from some files.
    return f"({c} IS NULL OR lower(CAST({c} AS VARCHAR)) LIKE '%nan%' OR isinf({c}))"


INVALID_TREND_ROWS_SQL = f"""
SELECT * FROM trend_metrics
WHERE id IS NULL OR asset IS NULL OR window_end IS NULL OR window_size IS NULL OR window_size < 1
   OR {_not_finite_sql('moving_avg_usd')} OR {_not_finite_sql('volatility')} OR volatility < 0
   OR {_not_finite_sql('momentum')}
   OR trend_label IS NULL OR trend_label NOT IN ('up', 'down', 'flat')"""

TREND_DUPLICATE_KEYS_SQL = """
SELECT asset, window_end, window_size, count(*) AS n,
       count(DISTINCT coalesce(CAST(moving_avg_usd AS VARCHAR), '<null>')) = 1
   AND count(DISTINCT coalesce(CAST(volatility AS VARCHAR), '<null>')) = 1
   AND count(DISTINCT coalesce(CAST(momentum AS VARCHAR), '<null>')) = 1
   AND count(DISTINCT coalesce(trend_label, '<null>')) = 1 AS same_values
FROM trend_metrics GROUP BY asset, window_end, window_size HAVING count(*) > 1"""

NULL_AND_RANGE_CHECK_SQL = single_check_sql("null_and_range_check")
DUPLICATE_CHECK_SQL = single_check_sql("duplicate_check")
FRESHNESS_CHECK_SQL = single_check_sql("freshness_check")
TREND_METRICS_NOT_EMPTY_SQL = single_check_sql("trend_metrics_not_empty")
TREND_LABEL_VALUES_VALID_SQL = single_check_sql("trend_label_values_valid")

ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["raw_prices", "quote_payloads", "trend_metrics", "dq_check_results", "watchlist"]
)
