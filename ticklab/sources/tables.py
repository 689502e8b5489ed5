"""Reading warehouse tables with declared schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files). Reads
pass the declared schema, select only what the caller names, and leave filters to
Catalyst so they reach the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab import schemas
from ticklab.functions.ticks import TICKS_CTE, tick_time, windowable_tick

IDENTIFIER = re.compile(r"[a-zA-Z_][a-zA-Z0-9_]*")


def check_identifier(name: str) -> str:
    """Refuse any table name that is not a plain identifier (before any read)."""
    if not isinstance(name, str) or not IDENTIFIER.fullmatch(name):
        raise ValueError(f"invalid table name: {name!r}")
    return name


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{check_identifier(name)}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A warehouse table read with its declared schema."""
    schema = schemas.TABLES.get(name)
    if schema is None:
        raise ValueError(f"unknown table: {name!r}")
    return spark.read.schema(schema).parquet(table_path(root, name))


def raw_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_prices")


def ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every raw_prices row, time text turned into a UTC instant (NULL if unreadable)."""
    return parse_ticks(raw_prices(spark, root))


def parse_ticks(raw: DataFrame) -> DataFrame:
    """``(id, asset, price_usd, observed_at)`` with observed_at as a timestamp."""
    return raw.select("id", "asset", "price_usd", tick_time("observed_at").alias("observed_at"))


def windowable_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks that enter rolling windows (asset, price not NaN, and time present)."""
    return only_windowable(ticks(spark, root))


def asset_counts(raw: DataFrame) -> DataFrame:
    """``(asset, _n)``: raw rows per asset, reading only the asset column."""
    return raw.groupBy("asset").agg(F.count(F.lit(1)).alias("_n"))


def only_windowable(parsed: DataFrame) -> DataFrame:
    return parsed.where(windowable_tick("asset", "price_usd", "observed_at"))


def trend_metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trend_metrics")


def check_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dq_check_results")


def quote_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_payloads")


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist")


def count_rows(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """``(table_name, row_count)`` for each named table; all names are checked first."""
    for name in names:
        check_identifier(name)
    counts = [
        read_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in names
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


# Reference SQL (DuckDB): the tick table with its time text as instants.
TABLE_SCAN_SQL = f"WITH {TICKS_CTE} SELECT id, asset, price_usd, observed_at FROM ticks"
