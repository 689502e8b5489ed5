"""One-shot ingestion of landed quote polls.

Every landed poll (replays counted once) becomes ticks of watched assets, which
are appended to the tick table; unreadable polls go to a rejects table and
missing quotes to a missing-quote log. The three outputs come from one parse of
the bodies: the parsed polls are written once to a staging table in the shared
folder (cutting lineage), and the three writes read from it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.operators import quotes
from ticklab.sources import warehouse


@dataclass(frozen=True)
class IngestPaths:
    ticks: str
    rejects: str
    missing: str
    staging: str


@dataclass(frozen=True)
class IngestCounts:
    ticks: int
    rejects: int
    missing: int


def parsed_polls(payloads: DataFrame, watchlist: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per distinct poll: id, fetch time, whether it is readable, its watched lookups,
    and its body only when it is unreadable (for the rejects table).

    Each landed row is parsed where it lies; with ``dedupe`` the compact parsed rows
    are then deduplicated by poll_id, so bodies are never shuffled.
    """
    polls = quotes.with_entries(payloads)
    pairs = polls.withColumn("watched", quotes.watched_array(watchlist).scalar())
    readable = F.col("entries").isNotNull()
    parsed = pairs.select(
        "poll_id",
        "fetched_at",
        F.when(~readable, F.col("body")).alias("body"),
        readable.alias("readable"),
        F.when(readable, quotes.lookups_column()).alias("lookups"),
    )
    return quotes.distinct_polls(parsed) if dedupe else parsed


def outputs(staged: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(ticks, rejects, missing quotes) from parsed polls."""
    rejects = staged.where(~F.col("readable")).select("poll_id", "fetched_at", "body")
    lookups = staged.where(F.col("readable")).select(
        "poll_id", "fetched_at", F.explode("lookups").alias("q")
    )
    ticks = lookups.where(F.col("q.price").isNotNull()).select(
        F.col("poll_id").alias("id"),
        F.col("q.asset").alias("asset"),
        F.col("q.price").alias("price_usd"),
        F.col("fetched_at").alias("observed_at"),
    )
    missing = lookups.where(F.col("q.price").isNull()).select(
        "poll_id", "fetched_at", F.col("q.asset").alias("asset")
    )
    return ticks, rejects, missing


def ingest(payloads: DataFrame, watchlist: DataFrame, paths: IngestPaths) -> IngestCounts:
    """Parse, then append ticks, rejects and missing quotes; returns the three counts."""
    spark = payloads.sparkSession
    staging = f"{paths.staging}/run={uuid.uuid4().hex}"
    parsed_polls(payloads, watchlist).write.parquet(staging)
    ticks, rejects, missing = outputs(spark.read.parquet(staging))
    return IngestCounts(
        ticks=warehouse.append(ticks, paths.ticks, table="raw_prices"),
        rejects=warehouse.append(rejects, paths.rejects),
        missing=warehouse.append(missing, paths.missing),
    )


def quarantine_rejects(payloads: DataFrame, path: str) -> int:
    """Append unreadable polls (once per poll_id) to a quarantine table."""
    return warehouse.append(warehouse.staged(quotes.rejected_payloads(payloads), "rejects"), path)
