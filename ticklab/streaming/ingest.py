"""Continuous ingestion of landed quote polls.

Each landed poll is parsed where it lies into a compact row (watched prices; the
body only if unreadable). Replayed polls are then dropped by
``dropDuplicates(poll_id)``: the stream keeps the poll ids it has seen in its
checkpointed state (one small entry per poll), so a replay landing later, even
after a restart, adds nothing. Each micro-batch stages its parsed polls and writes
ticks, rejects and missing quotes to ``batch=<id>`` folders, which a replayed
batch overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ticklab import schemas
from ticklab.plans.ingest_job import IngestPaths, outputs, parsed_polls
from ticklab.session import configure
from ticklab.sources import state, warehouse
from ticklab.streaming.common import DEFAULT_INTERVAL, with_trigger


def start_ingest(
    payloads: DataFrame,
    watchlist: DataFrame,
    paths: IngestPaths,
    checkpoint: str,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start ingesting a stream of payloads; ``watchlist`` is a static table."""
    configure(payloads.sparkSession)
    spark = payloads.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        stage = state.batch_path(paths.staging, batch_id)
        batch.write.mode("overwrite").parquet(stage)
        ticks, rejects, missing = outputs(spark.read.parquet(stage))
        state.write_batch(warehouse.null_guard(ticks, "raw_prices"), paths.ticks, batch_id)
        state.write_batch(rejects, paths.rejects, batch_id)
        state.write_batch(missing, paths.missing, batch_id)

    parsed = parsed_polls(payloads, watchlist, dedupe=False)
    writer = (
        parsed.dropDuplicates(["poll_id"])
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, interval).start()


def read_ticks(spark, paths: IngestPaths) -> DataFrame:
    return state.read_rows(spark, paths.ticks, schemas.TICKS)


def read_missing(spark, paths: IngestPaths) -> DataFrame:
    return state.read_rows(spark, paths.missing)


def read_rejects(spark, paths: IngestPaths) -> DataFrame:
    return state.read_rows(spark, paths.rejects, schemas.QUOTE_PAYLOADS)
