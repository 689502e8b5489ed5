"""Small tables built by tests. All rows are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ticklab import schemas


def utc(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.TABLES[name])


def write_tables(spark: SparkSession, folder: str, **tables: list[tuple]) -> str:
    """Write each given table as ``<folder>/<name>.parquet``; missing ones are empty."""
    for name in schemas.TABLES:
        rows = tables.get(name, [])
        frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def ticks(prices: list[float], asset: str = "bitcoin", start_minute: int = 0, first_id: int = 1):
    """raw_prices rows one minute apart from 2026-08-04 00:00 (ISO text with T)."""
    return [
        (first_id + i, asset, float(p), f"2026-08-04T00:{start_minute + i:02d}:00")
        for i, p in enumerate(prices)
    ]
