"""Declared schemas of the warehouse tables and of the derived tick table.

Reads always pass these schemas, so no file is sampled to infer types and a
drifting file fails loudly instead of changing a column's type.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Price ticks as landed: the time is ISO-8601 text in one of four layouts.
RAW_PRICES = StructType(
    [
        StructField("id", LongType()),
        StructField("asset", StringType()),
        StructField("price_usd", DoubleType()),
        StructField("observed_at", StringType()),
    ]
)

# Ticks with the time text turned into an instant.
TICKS = StructType(
    [
        StructField("id", LongType()),
        StructField("asset", StringType()),
        StructField("price_usd", DoubleType()),
        StructField("observed_at", TimestampType()),
    ]
)

QUOTE_PAYLOADS = StructType(
    [
        StructField("poll_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

TREND_METRICS = StructType(
    [
        StructField("id", LongType()),
        StructField("asset", StringType()),
        StructField("window_end", TimestampType()),
        StructField("window_size", IntegerType()),
        StructField("moving_avg_usd", DoubleType()),
        StructField("volatility", DoubleType()),
        StructField("momentum", DoubleType()),
        StructField("trend_label", StringType()),
    ]
)

DQ_CHECK_RESULTS = StructType(
    [
        StructField("id", LongType()),
        StructField("check_name", StringType()),
        StructField("target_table", StringType()),
        StructField("status", StringType()),
        StructField("details", StringType()),
        StructField("run_at", TimestampType()),
    ]
)

WATCHLIST = StructType(
    [
        StructField("asset", StringType()),
        StructField("vs_currency", StringType()),
        StructField("added_at", TimestampType()),
    ]
)

STATE_LOG = StructType(
    [
        StructField("entry_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("state_table", StringType()),
        StructField("id", LongType()),
        StructField("asset", StringType()),
        StructField("event_time", TimestampType()),
        StructField("price_usd", DoubleType()),
        StructField("window_size", IntegerType()),
        StructField("moving_avg_usd", DoubleType()),
        StructField("volatility", DoubleType()),
        StructField("momentum", DoubleType()),
        StructField("trend_label", StringType()),
    ]
)

# Ticks with a time, and what the cleaning job found about each.
TICK_OUTCOMES = StructType(
    [
        StructField("id", LongType()),
        StructField("asset", StringType()),
        StructField("price_usd", DoubleType()),
        StructField("observed_at", TimestampType()),
        StructField("outcome", StringType()),
    ]
)

CLEAN_TICKS = StructType([*TICK_OUTCOMES.fields[:4], StructField("day", DateType())])

# Versions of a set of tables that is replaced as a whole.
COMMITS = StructType([StructField("number", LongType()), StructField("folder", StringType())])

CHECK_RESULT = StructType(
    [
        StructField("check_name", StringType()),
        StructField("target_table", StringType()),
        StructField("passed", BooleanType()),
        StructField("details", StringType()),
    ]
)

TABLES = {
    "raw_prices": RAW_PRICES,
    "quote_payloads": QUOTE_PAYLOADS,
    "trend_metrics": TREND_METRICS,
    "dq_check_results": DQ_CHECK_RESULTS,
    "watchlist": WATCHLIST,
    "state_log": STATE_LOG,
}

# Columns each table requires to be non-NULL on write.
REQUIRED_COLUMNS = {
    "raw_prices": ["asset", "price_usd", "observed_at"],
    "trend_metrics": [
        "asset",
        "window_end",
        "window_size",
        "moving_avg_usd",
        "volatility",
        "momentum",
        "trend_label",
    ],
    "dq_check_results": ["check_name", "target_table", "status", "run_at"],
}
