"""Streams equal their batch results across micro-batches, restarts, replays and late rows."""

import os
import random
import time

import pandas as pd

import support
from builders import frame, utc
from ticklab import schemas
from ticklab.operators import quality, trends
from ticklab.plans.ingest_job import IngestPaths
from ticklab.sources import state
from ticklab.streaming import common, ingest
from ticklab.streaming import ticks as stream_ticks
from ticklab.streaming import trends as stream_trends


def land(spark, folder, name, rows):
    """Land rows as one new Parquet file (files are picked up in landing order)."""
    frame(spark, name, rows).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def made_up_ticks(n=120, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        asset = rng.choice(["hot", "hot", "hot", "b", "c"])
        minute = i * 2 + rng.choice([0, 0, 0, 1])
        text = f"2026-05-0{1 + minute // 1440}T{(minute % 1440) // 60:02d}:{minute % 60:02d}:00"
        rows.append((i + 1, asset, round(rng.uniform(1, 2), 4), text))
    # Odd rows: a retry duplicate in another layout, bad prices, junk time, no asset.
    rows += [(n + 1, "hot", 1.5, rows[10][3].replace("T", " ")), (n + 2, "b", -1.0, rows[20][3]),
             (n + 3, "c", float("nan"), rows[30][3]), (n + 4, "b", 1.0, "junk"), (n + 5, None, 1.0, rows[5][3])]
    return rows


def expected(spark, sql_builder, rows, folder):
    frame(spark, "raw_prices", rows).coalesce(1).write.parquet(os.path.join(folder, "raw_prices.parquet"))
    return support.duck_frame(folder, sql_builder)


def run_in_two_phases(spark, root, rows, start):
    """Land the first half, run until caught up, land the rest (late rows included), restart."""
    landing = os.path.join(root, "landing")
    half = len(rows) // 2
    late = rows[half:]
    random.Random(1).shuffle(late)
    for chunk in (rows[:half // 2], rows[half // 2:half]):
        land(spark, landing, "raw_prices", chunk)
    stream = lambda: common.folder_stream(spark, landing, "raw_prices", max_files_per_trigger=1)
    q = start(stream(), os.path.join(root, "checkpoint"))
    q.awaitTermination()
    for chunk in (late[:10], late[10:30], late[30:]):
        land(spark, landing, "raw_prices", chunk)
    q = start(stream(), os.path.join(root, "checkpoint"))
    q.awaitTermination()
    assert q.exception() is None


def test_trend_refresh_equals_batch(spark, scratch_dir):
    rows = made_up_ticks()
    out = os.path.join(scratch_dir, "out")
    run_in_two_phases(
        spark, scratch_dir, rows,
        lambda s, ck: stream_trends.start_trend_refresh(
            s, f"{out}/ticks", f"{out}/trends", ck, 5, available_now=True),
    )
    got = stream_trends.read_trends(spark, f"{out}/trends")
    support.assert_same(got, expected(spark, trends.TREND_METRICS_SQL, rows, os.path.join(scratch_dir, "t")))


def test_trend_refresh_batch_replay_is_idempotent(spark, scratch_dir):
    rows = made_up_ticks(40)
    out = os.path.join(scratch_dir, "out")
    batch = frame(spark, "raw_prices", rows)
    stream_trends.refresh_batch(spark, batch, 0, f"{out}/ticks", f"{out}/trends", 5)
    first = sorted(stream_trends.read_trends(spark, f"{out}/trends").collect())
    stream_trends.refresh_batch(spark, batch, 0, f"{out}/ticks", f"{out}/trends", 5)
    assert sorted(stream_trends.read_trends(spark, f"{out}/trends").collect()) == first


def test_invalid_duplicates_and_latest_state_streams(spark, scratch_dir):
    rows = made_up_ticks()
    out = os.path.join(scratch_dir, "out")

    def start(s, ck):
        return _Both(
            stream_ticks.start_invalid_ticks(s, f"{out}/quarantine", ck + "/q", available_now=True),
            stream_ticks.start_duplicate_ticks(s, f"{out}/dups", ck + "/d", available_now=True),
            stream_ticks.start_latest_price(s, f"{out}/latest", ck + "/l", available_now=True),
        )

    run_in_two_phases(spark, scratch_dir, rows, start)
    ref = os.path.join(scratch_dir, "t")
    support.assert_same(
        spark.read.schema(schemas.RAW_PRICES).parquet(f"{out}/quarantine"),
        expected(spark, quality.INVALID_TICKS_SQL, rows, ref),
    )
    support.assert_same(stream_ticks.read_duplicate_ticks(spark, f"{out}/dups"),
                        support.duck_frame(ref, quality.DUPLICATE_TICKS_SQL))
    support.assert_same(stream_ticks.read_latest_price(spark, f"{out}/latest"),
                        support.duck_frame(ref, stream_ticks.LATEST_PRICE_STATE_SQL))


class _Both:
    def __init__(self, *queries):
        self.queries = queries

    def awaitTermination(self):
        for q in self.queries:
            q.awaitTermination()

    def exception(self):
        return next((q.exception() for q in self.queries if q.exception() is not None), None)


def test_ingest_stream_drops_replays_across_restarts(spark, scratch_dir):
    watch = [("bitcoin", "usd", utc("2026-01-01")), ("ethereum", "usd", utc("2026-01-01"))]
    wl = frame(spark, "watchlist", watch)
    # Made-up poll bodies.
    polls = [(i, utc(f"2026-05-01T00:{i:02d}:00"),
              '{"bitcoin": {"usd": %d}, "ethereum": {}}' % (100 + i) if i % 4 else "{broken")
             for i in range(1, 21)]
    landing = os.path.join(scratch_dir, "landing")
    paths = IngestPaths(*(os.path.join(scratch_dir, p) for p in ("ticks", "rejects", "missing", "staging")))
    ck = os.path.join(scratch_dir, "checkpoint")

    def run():
        s = common.folder_stream(spark, landing, "quote_payloads", max_files_per_trigger=1)
        q = ingest.start_ingest(s, wl, paths, ck, available_now=True)
        q.awaitTermination()
        assert q.exception() is None

    land(spark, landing, "quote_payloads", polls[:8])
    land(spark, landing, "quote_payloads", polls[8:12] + polls[:2])
    run()
    land(spark, landing, "quote_payloads", polls[12:] + polls[3:6])
    land(spark, landing, "quote_payloads", polls[15:])
    run()
    got = ingest.read_ticks(spark, paths)
    want = [(i, "bitcoin", float(100 + i), t) for i, t, b in polls if i % 4]
    support.assert_same(got, pd.DataFrame(want, columns=["id", "asset", "price_usd", "observed_at"]))
    missing = ingest.read_missing(spark, paths).select("poll_id", "asset").collect()
    assert sorted(missing) == sorted((i, "ethereum") for i, _, _ in polls if i % 4)
    assert sorted(r.poll_id for r in ingest.read_rejects(spark, paths).collect()) == [4, 8, 12, 16, 20]


def test_latest_trend_state_stream(spark, scratch_dir):
    t1, t2 = utc("2026-05-01T00:00:00"), utc("2026-05-02T00:00:00")
    landing = os.path.join(scratch_dir, "landing")
    land(spark, landing, "trend_metrics", [(1, "a", t1, 5, 1.0, 0.0, 0.0, "up"), (2, "b", t1, 5, 1.0, 0.0, 0.0, "up")])
    land(spark, landing, "trend_metrics", [(3, "a", t2, 5, 2.0, 0.0, 0.0, "down"), (4, "a", t2, 10, 3.0, 0.0, 0.0, "flat")])
    land(spark, landing, "trend_metrics", [(5, "a", t1, 5, 9.0, 0.0, 0.0, "up")])
    s = common.folder_stream(spark, landing, "trend_metrics", max_files_per_trigger=1)
    q = stream_trends.start_latest_trend(s, f"{scratch_dir}/state", f"{scratch_dir}/ck", available_now=True)
    q.awaitTermination()
    got = {r.asset: (r.id, r.moving_avg_usd) for r in stream_trends.read_latest_trend(spark, f"{scratch_dir}/state").collect()}
    assert got == {"a": (4, 3.0), "b": (2, 1.0)}


def test_trend_refresh_reaches_back_for_sparse_assets(spark, scratch_dir):
    # Made-up ticks over twelve days: a dense asset, a sparse one (every third day)
    # and late chunks that land after newer ticks.
    rows, next_id = [], 1
    for day in range(1, 13):
        for hour in range(0, 24, 3):
            rows.append((next_id, "dense", 100.0 + next_id % 7, f"2026-05-{day:02d}T{hour:02d}:00:00"))
            next_id += 1
        if day % 3 == 0:
            rows.append((next_id, "sparse", 5.0 + day, f"2026-05-{day:02d} 12:00:00"))
            next_id += 1
    rng = random.Random(11)
    order = rows[:]
    rng.shuffle(order)
    chunks = [order[i:i + 15] for i in range(0, len(order), 15)]
    out = os.path.join(scratch_dir, "out")
    for batch_id, chunk in enumerate(chunks):
        stream_trends.refresh_batch(
            spark, frame(spark, "raw_prices", chunk), batch_id, f"{out}/ticks", f"{out}/trends", 3,
            horizon_days=0,
        )
    got = stream_trends.read_trends(spark, f"{out}/trends")
    folder = os.path.join(scratch_dir, "t")
    frame(spark, "raw_prices", rows).coalesce(1).write.parquet(os.path.join(folder, "raw_prices.parquet"))
    support.assert_same(got, support.duck_frame(folder, trends.rolling_sql(3, True)))


def test_late_tick_rewrites_only_windows_that_hold_it(spark, scratch_dir):
    # Made-up ticks of two assets, then one tick that arrives late.
    rows = [(i, "ab"[i % 2], 1.0 + i % 7, f"2026-05-01T00:{i:02d}:00") for i in range(60)]
    late = (99, "a", 3.0, "2026-05-01T00:20:30")
    for batch_id, batch in enumerate([rows, [late]]):
        stream_trends.refresh_batch(
            spark, frame(spark, "raw_prices", batch), batch_id, f"{scratch_dir}/ticks", f"{scratch_dir}/trends", 5
        )
    assert spark.read.parquet(f"{scratch_dir}/trends/batch=1").count() == 5
    support.assert_same(stream_trends.read_trends(spark, f"{scratch_dir}/trends"),
                        expected(spark, trends.TREND_METRICS_SQL, [*rows, late], os.path.join(scratch_dir, "t")))


def test_snapshots_of_an_upsert_log_read_the_same(spark, scratch_dir):
    batches = [[(1, "a", 1.0), (2, "b", 2.0)], [(1, "a", 3.0)], [(3, "c", 4.0), (2, "b", 5.0)], [], [(3, "c", 6.0)]]
    for every in (2, 100):
        for batch_id, rows in enumerate([*batches[:4], batches[3], batches[4]]):
            batch_id -= batch_id > 3  # the fourth batch is replayed
            changed = spark.createDataFrame(rows, "id long, asset string, v double")
            state.upsert_batch(changed, f"{scratch_dir}/{every}", batch_id, ["id"], snapshot_every=every)
        got = state.read_latest(spark, f"{scratch_dir}/{every}", ["id"]).collect()
        assert sorted(map(tuple, got)) == [(1, "a", 3.0), (2, "b", 5.0), (3, "c", 6.0)]
    assert spark.read.parquet(f"{scratch_dir}/2-snapshots/batch=3").count() == 3
    assert not os.path.exists(f"{scratch_dir}/100-snapshots")


def test_first_refresh_batch_looks_for_no_earlier_ticks(spark, scratch_dir, monkeypatch):
    from builders import frame, ticks
    from ticklab.streaming import trends as refresh

    monkeypatch.setattr(refresh, "_top_before", None)
    raw = frame(spark, "raw_prices", ticks([1, 2, 3, 4, 5, 6]))
    refresh.refresh_batch(spark, raw, 0, f"{scratch_dir}/ticks", f"{scratch_dir}/trends", 5)
    assert {r.id for r in refresh.read_trends(spark, f"{scratch_dir}/trends").collect()} == {5, 6}
