"""Averages, episodes, index, sketches, outages and archived reports. All rows are made up here.

Results don't depend on how hot assets are split, on reruns or on the order in which ticks land.
"""

import random
from datetime import date, timedelta

import pytest

import support
from builders import frame, utc, write_tables
from ticklab import queries as q
from ticklab.operators import episodes, smoothing
from ticklab.plans import report, sketch_job
from ticklab.sources.tables import only_windowable, parse_ticks
from ticklab.streaming import outages
from ticklab.streaming.common import folder_stream

START = utc("2026-05-01T00:00:00")


def landed(seed, n=300, minutes=10_000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        time = START + timedelta(minutes=rng.randrange(minutes))
        price = rng.choice([100.0, 100.02, 101.0, 0.0, -5.0, 1e5, None, float("nan")] + [100.0] * 6)
        rows.append((i, rng.choice(["hot", "hot", "hot", "quiet", " ", None]), price, rng.choice([time.strftime("%Y-%m-%dT%H:%M:%S")] * 9 + ["never"])))
    rng.shuffle(rows)
    return rows


def sequential_averages(ticks, size):
    out, last, a = {}, {}, 2 / (size + 1)
    for t in sorted(ticks, key=lambda t: (t.observed_at, t.id)):
        last[t.asset] = a * t.price_usd + (1 - a) * last[t.asset] if t.asset in last else t.price_usd
        out[t.id] = last[t.asset]
    return out


@pytest.mark.parametrize("rows_per_split, batch", [(40, 7), (1_000_000, 7), (1_000_000, 10_000)])
def test_averages_equal_a_sequential_computation(spark, rows_per_split, batch):
    ticks = only_windowable(parse_ticks(frame(spark, "raw_prices", landed(1))))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = smoothing.exponential_averages(ticks, (1, 5, 20), rows_per_split).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    rows = ticks.collect()
    assert len(got) == len(rows)
    for size in (1, 5, 20):
        assert {r.id: r[f"ema_{size}"] for r in got} == pytest.approx(sequential_averages(rows, size), rel=1e-12, abs=1e-9)


def test_averages_of_no_ticks_and_of_equal_prices(spark, scratch_dir):
    assert q.price_ema(spark, write_tables(spark, f"{scratch_dir}/empty")).collect() == []
    rows = [(i, "flat", 1.1, f"2026-05-01T00:{i:02d}:00") for i in range(60)]
    got = q.price_ema(spark, write_tables(spark, f"{scratch_dir}/flat", raw_prices=rows)).collect()
    assert {(r.ema_5, r.ema_10, r.ema_20) for r in got} == {(1.1, 1.1, 1.1)}


@pytest.mark.parametrize("rows_per_split", [15, 1_000_000])
def test_episodes_are_the_same_for_any_split(spark, scratch_dir, rows_per_split):
    folder = write_tables(spark, scratch_dir, raw_prices=landed(2))
    ticks = only_windowable(parse_ticks(frame(spark, "raw_prices", landed(2))))
    got = episodes.trend_episodes(ticks, 5, rows_per_split)
    support.assert_same(got, support.duck_frame(folder, episodes.TREND_EPISODES_SQL))


def test_index_ignores_joining_assets_and_balances_opposite_moves(spark, scratch_dir):
    prices = [("a", 10.0, 0), ("a", 20.0, 1), ("b", 5.0, 1), ("a", 40.0, 4), ("b", 2.5, 4), ("other", 9.0, 9)]
    rows = [(i, asset, price, f"2026-05-01T{hour:02d}:30:00") for i, (asset, price, hour) in enumerate(prices)]
    watched = [(asset, "usd", START) for asset in ("a", "b", "b", "never seen")] + [("other", "eur", START)]
    folder = write_tables(spark, f"{scratch_dir}/some", raw_prices=rows, watchlist=watched)
    got = [(r.hour.hour, r.assets, round(r.index_value, 9)) for r in q.market_index(spark, folder).orderBy("hour").collect()]
    assert got == [(0, 1, 100.0), (1, 2, 200.0), (2, 2, 200.0), (3, 2, 200.0), (4, 2, 200.0)]
    assert q.market_index(spark, write_tables(spark, f"{scratch_dir}/none")).collect() == []


def assert_within_bounds(got, folder):
    bounds = {(r.asset, r.week_start.date()): r for r in support.duck_frame(folder, sketch_job.PERCENTILE_BOUNDS_SQL).itertuples()}
    assert {(r.asset, r.week_start): r.ticks for r in got} == {k: b.ticks for k, b in bounds.items()}
    for r in got:
        b = bounds[r.asset, r.week_start]
        assert b.p05_low <= r.p05 <= b.p05_high and b.p50_low <= r.p50 <= b.p50_high and b.p95_low <= r.p95 <= b.p95_high, r


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_weekly_percentiles_lie_within_their_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_within_bounds(q.price_sketches(spark, folder).collect(), folder)


def test_a_changed_day_replaces_its_own_sketches(spark, scratch_dir):
    rng = random.Random(4)
    rows = [(i, "hot", rng.lognormvariate(0, 2), f"2026-05-0{rng.randrange(4, 8)}T00:00:00") for i in range(30_000)]
    more = rows + [(40_000 + i, "hot", 1e6, "2026-05-05T12:00:00") for i in range(9_000)]
    path = f"{scratch_dir}/sketches"

    def stored():
        return {r.day: (r.ticks, bytes(r.sketch)) for r in spark.read.schema(sketch_job.SKETCHES).parquet(path).collect()}

    sketch_job.sketch_days(frame(spark, "raw_prices", rows), path)
    before = stored()
    assert len(before) == 4 and max(len(s) for _, s in before.values()) < 50_000
    folder = write_tables(spark, f"{scratch_dir}/tables", raw_prices=more)
    sketch_job.sketch_days(frame(spark, "raw_prices", more), path, days=["2026-05-05"])
    assert [day for day, sketch in stored().items() if sketch != before[day]] == [date(2026, 5, 5)]
    assert_within_bounds(sketch_job.weekly_percentiles(spark, path).collect(), folder)


def test_outages_are_kept_current_over_batches_and_restarts(spark, scratch_dir):
    rows = landed(5, n=200) + [(900, "late", 1.0, "2026-05-02T00:00:00"), (901, "late", 1.0, "2026-05-02T02:00:00")]
    rows += [(902, "late", 1.0, "2026-05-02T01:00:00"), (903, "late", 1.0, "2026-05-02T01:00:00")]
    landing, hours, checkpoint = (f"{scratch_dir}/{name}" for name in ("landing", "hours", "checkpoint"))
    for upto in (120, 202, len(rows), len(rows)):
        have = 0 if upto == 120 else spark.read.parquet(landing).count()
        for begin in range(have, upto, 40):
            frame(spark, "raw_prices", rows[begin : min(upto, begin + 40)]).coalesce(1).write.mode("append").parquet(landing)
        stream = folder_stream(spark, landing, "raw_prices", max_files_per_trigger=1)
        outages.start_tick_hours(stream, hours, checkpoint, available_now=True).awaitTermination()
        folder = write_tables(spark, f"{scratch_dir}/tables-{upto}", raw_prices=rows[:upto])
        got = outages.read_outages(spark, hours, q.AS_OF)
        support.assert_same(got, support.duck_frame(folder, outages.FEED_OUTAGES_SQL))
    late = got.where("asset = 'late'").collect()
    assert [(r.last_tick_at.hour, r.next_tick_at) for r in late] == [(2, None)]


def test_a_day_without_news_repeats_older_rows_and_a_rerun_adds_none(spark, scratch_dir):
    trends = [(i, a, utc(t), 5, 1.0, 0.0, 0.0, "flat") for i, (a, t) in enumerate([("a", "2026-05-03T00:00:00"), ("a", "2026-05-03T00:00:00"), ("b", "2026-05-20T10:00:00"), ("b", "2026-05-20T11:00:00")])]
    checks = [(1, "c", "raw_prices", "fail", "d", utc("2026-05-28T00:00:01"))]
    folder = write_tables(spark, scratch_dir, trend_metrics=trends, dq_check_results=checks)
    got = q.report_archive(spark, folder).collect()
    of = {d: [(r.section, r.asset, r.failed, r.note) for r in got if r.report_date == date(2026, 5, d)] for d in (2, 3, 21, 29)}
    nothing = "No data available."
    assert sorted(of[2]) == [("checks", None, None, nothing), ("trends", None, None, nothing)]
    assert sorted(of[3]) == [("checks", None, None, nothing), ("trends", "a", None, None), ("trends", "a", None, None)]
    assert sorted(of[21]) == [("checks", None, None, nothing), ("trends", "a", None, None), ("trends", "a", None, None), ("trends", "b", None, None)]
    assert ("checks", None, True, None) in of[29] and len(of[29]) == 4
    for _ in range(2):
        both = frame(spark, "trend_metrics", trends), frame(spark, "dq_check_results", checks)
        report.write_report_archive(*both, "2026-05-02", "2026-05-29", f"{scratch_dir}/archive")
    assert spark.read.parquet(f"{scratch_dir}/archive").count() == len(got)
    last = [tuple(r) for r in got if r.report_date == date(2026, 5, 29)]
    assert sorted(last, key=str) == sorted(map(tuple, q.daily_report(spark, folder).collect()), key=str)
