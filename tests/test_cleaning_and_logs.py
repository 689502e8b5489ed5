"""Tick cleaning, reconciliation, backtests, incidents, correlations and log compaction.

Results don't depend on how hot keys are split, nor on reruns. All rows are made up here.
"""

import random
from datetime import timedelta

import pytest

import support
from builders import frame, utc, write_tables
from ticklab import queries as q
from ticklab.operators import asof, backtest, cleaning, correlation, incidents
from ticklab.functions.ticks import tick_time_text
from ticklab.operators.summaries import valid_ticks
from ticklab.operators.trends import TREND_METRICS_SQL
from ticklab.plans import cleaning_job, state_log_job
from ticklab.schemas import STATE_LOG
from ticklab.sources import snapshots
from ticklab.sources.tables import only_windowable, parse_ticks

START = utc("2026-05-01T00:00:00")


def landed(spark, seed, n=400):
    """Ticks of a hot and a quiet asset with repeats, gaps, spikes and bad rows."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        asset = rng.choice(["hot", "hot", "hot", "quiet", " ", None])
        price = rng.choice([10.0, 11.0, 12.0, 500.0, 0.5, None, -1.0])
        time = (START + timedelta(minutes=rng.randrange(n // 2))).strftime("%Y-%m-%dT%H:%M:%S")
        rows.append((i, asset, price, rng.choice([time, time, time, "never"])))
    rng.shuffle(rows)
    return frame(spark, "raw_prices", rows)


def as_rows(df):
    return sorted(df.collect(), key=str)


def expected_outcomes(rows):
    out, first = {}, {}
    for r in sorted(rows, key=lambda r: r.id):
        if r.asset is None or not r.asset.strip(" ") or r.price_usd is None or r.price_usd <= 0 or r.observed_at is None:
            out[r.id] = "invalid"
        elif (r.asset, r.observed_at) in first:
            out[r.id] = "duplicate"
        else:
            first[r.asset, r.observed_at] = r
    for asset in {a for a, _ in first}:
        series = [first[k] for k in sorted(k for k in first if k[0] == asset)]
        for i, r in enumerate(series):
            near = [s.price_usd for s in series[max(0, i - 1) : i] + series[i + 1 : i + 2]]
            far = all(r.price_usd > 10 * p for p in near) or all(p > 10 * r.price_usd for p in near)
            out[r.id] = "spike" if len(near) == 2 and far else "clean"
    return out


@pytest.mark.parametrize("rows_per_split", [5, 1_000_000])
def test_cleaning_gives_brute_force_outcomes_for_any_split_and_rerun(spark, scratch_dir, rows_per_split):
    raw = landed(spark, 3)
    want = expected_outcomes(parse_ticks(raw).collect())
    assert set(want.values()) == {"invalid", "duplicate", "spike", "clean"}
    for _ in range(2):
        cleaning_job.clean_ticks(raw, scratch_dir, rows_per_split)
        clean = cleaning_job.read_clean(spark, scratch_dir).collect()
        aside = cleaning_job.read_quarantine(spark, scratch_dir).collect()
        assert {r.id: r.outcome for r in aside} | {r.id: "clean" for r in clean} == want
        assert len(clean) + len(aside) == len(want)
        assert all(r.day == r.observed_at.date() for r in clean)


def test_cleaning_an_empty_table_replaces_both_tables(spark, scratch_dir):
    cleaning_job.clean_ticks(landed(spark, 1), scratch_dir)
    cleaning_job.clean_ticks(frame(spark, "raw_prices", []), scratch_dir)
    assert cleaning_job.read_clean(spark, scratch_dir).isEmpty()
    assert cleaning_job.read_quarantine(spark, scratch_dir).isEmpty()


def test_a_failed_run_leaves_the_old_tables(spark, scratch_dir):
    raw = landed(spark, 5)
    cleaning_job.clean_ticks(raw, scratch_dir)
    before = as_rows(cleaning_job.read_clean(spark, scratch_dir))
    bad = spark.range(3).selectExpr("raise_error('stop') AS id")
    with pytest.raises(Exception, match="stop"):
        snapshots.publish(scratch_dir, {"clean": raw, "quarantine": bad})
    assert as_rows(cleaning_job.read_clean(spark, scratch_dir)) == before


@pytest.mark.parametrize("rows_per_split", [4, 1_000_000])
def test_newest_before_equals_brute_force(spark, rows_per_split):
    valid = valid_ticks(parse_ticks(landed(spark, 8)))
    rng = random.Random(rows_per_split)
    asked = [(i, rng.choice(["hot", "hot", "quiet", "unseen", None]), START + timedelta(minutes=rng.randrange(-20, 220))) for i in range(150)]
    asked.append((150, "hot", None))
    events = spark.createDataFrame(asked, "event int, asset string, at timestamp")
    found = asof.newest_before(events, valid, "asset", "at", "observed_at", "id", rows_per_split).collect()
    series = valid.collect()
    assert len(found) == len(asked)
    for r in found:
        before = [(t.observed_at, t.id) for t in series if r["at"] and t.asset == r.asset and t.observed_at <= r["at"].replace(tzinfo=None)]
        assert (r.newest and (r.newest.observed_at, r.newest.id)) == max(before, default=None)


def test_quotes_are_reconciled_as_the_reference_sql_does(spark, odd, scratch_dir):
    quotes = q.quote_parse(spark, odd).toDF("poll_id", "asset", "quoted_usd", "quoted_at")
    quotes.write.parquet(f"{scratch_dir}/quotes")
    con = support.duck(odd)
    con.execute(f"CREATE VIEW quotes AS SELECT * FROM read_parquet('{scratch_dir}/quotes/*.parquet')")
    support.assert_same(q.quote_reconciliation(spark, odd), con.sql(asof.QUOTE_RECONCILIATION_SQL).df())


@pytest.mark.parametrize("rows_per_split", [6])
def test_backtest_does_not_depend_on_splits(spark, rows_per_split):
    usable = only_windowable(parse_ticks(landed(spark, 13)))
    whole = as_rows(backtest.signal_pairs(usable, 3))
    assert as_rows(backtest.signal_pairs(usable, 3, rows_per_split)) == whole
    counts = {}
    for r in backtest.signal_backtest(usable, 3).collect():
        assert r.next_up + r.next_down + r.next_flat == r.windows
        counts[r.asset] = counts.get(r.asset, 0) + r.windows
    per_asset = {r.asset: r["count"] for r in usable.groupBy("asset").count().collect()}
    assert counts == {a: n - 5 for a, n in per_asset.items() if n > 5}


def test_incidents_with_mixed_statuses_gaps_and_an_open_end(spark):
    def at(minute):
        return START + timedelta(minutes=minute)

    runs = {"a": "FFPPFPF", "b": "PPP", "c": "F-FP-F-F"}  # F failed, P passed, - stopped before this check
    rows = []
    for check, history in runs.items():
        for minute, state in enumerate(history):
            if state != "-":
                rows.append((len(rows), check, "raw_prices", "pass", "ok", at(minute)))
            if state == "F":
                rows.append((len(rows), check, "raw_prices", ["FAIL", "Pass", "error", None][len(rows) % 4], None, at(minute)))
    log = frame(spark, "dq_check_results", rows)
    want = [
        ("a", at(0), at(1), 2, at(2)),
        ("a", at(4), at(4), 1, at(5)),
        ("a", at(6), at(6), 1, None),
        ("c", at(0), at(2), 2, at(3)),
        ("c", at(5), at(7), 2, None),
    ]
    want = [(c, s.replace(tzinfo=None), e.replace(tzinfo=None), n, r and r.replace(tzinfo=None)) for c, s, e, n, r in want]
    for rows_per_split in (1, 3, 1_000_000):
        got = incidents.check_incidents(log, rows_per_split).collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert incidents.check_incidents(frame(spark, "dq_check_results", [])).isEmpty()


def test_correlation_of_pairs_without_data_and_of_constant_returns(spark):
    hours = [(START + timedelta(hours=h, minutes=m)) for h in range(4) for m in (5, 50)]
    prices = {"up": [2.0**h for h in range(4)], "wave": [1.0, 3.0, 2.0, 5.0], "mirror": [1.0, 1 / 3, 1 / 2, 1 / 5]}
    rows = [(i, a, p[i // 2] if i % 2 else 99.0, t) for a, p in prices.items() for i, t in enumerate(hours)]
    clean = spark.createDataFrame(rows, "id long, asset string, price_usd double, observed_at timestamp")
    names = [*prices, "silent", "silent"]
    watchlist = frame(spark, "watchlist", [(a, "usd", START) for a in names] + [("other", "eur", START)])
    got = {(r.asset_a, r.asset_b): (r.hours, r.correlation) for r in correlation.asset_correlation(clean, watchlist).collect()}
    assert len(got) == 6
    assert got["mirror", "wave"] == (3, pytest.approx(-1.0))
    assert got["up", "wave"] == (3, None)
    assert got["silent", "up"] == (0, None)


def entries(spark, batches, replay=()):
    """Log entries of some batches; each batch changes a few rows of two state tables."""
    rows = []
    for batch in [*batches, *replay]:
        for i in range(6):
            entry = batch * 100 + i + (10_000 if batch in replay and batch in [r[1] for r in rows[:-i or None]] else 0)
            table = ["trend_metrics", "latest_trend_state"][i % 2]
            rows.append((entry, batch, table, (batch + i) % 5, ["a", "b", "b "][(batch * i) % 3], START, None, i, float(batch), None, None, "up"))
    return spark.createDataFrame(rows, STATE_LOG)


def newest_versions(rows):
    best = {}
    for r in rows:
        key = (r.state_table, r.id if r.state_table == "trend_metrics" else r.asset)
        best[key] = max(best.get(key, r), r, key=lambda x: (x.batch_id, x.entry_id))
    return sorted(best.values(), key=str)


def test_log_compaction_repeated_in_steps_and_after_a_failure(spark, scratch_dir):
    first, later = entries(spark, range(8), replay=(2,)), entries(spark, range(8, 12), replay=(9,))
    want = newest_versions(first.union(later).collect())
    state_log_job.append_entries(first, scratch_dir)
    state_log_job.compact_log(spark, scratch_dir)
    once = as_rows(state_log_job.read_log(spark, scratch_dir))
    assert once == newest_versions(first.collect())
    state_log_job.compact_log(spark, scratch_dir)
    assert as_rows(state_log_job.read_log(spark, scratch_dir)) == once
    broken = later.selectExpr(*[c for c in later.columns if c != "trend_label"], "raise_error('stop') AS trend_label")
    with pytest.raises(Exception, match="stop"):
        snapshots.publish(scratch_dir, {state_log_job.LOG: broken})
    state_log_job.append_entries(later, scratch_dir)
    state_log_job.compact_log(spark, scratch_dir)
    assert as_rows(state_log_job.read_log(spark, scratch_dir)) == want


def test_daily_flow_reports_the_trends_and_checks_of_its_own_ticks(spark, odd, scratch_dir):
    ingested = q.quote_ingest_batch(spark, odd)
    ingested.withColumn("observed_at", tick_time_text("observed_at")).write.parquet(f"{scratch_dir}/raw_prices.parquet")
    trends = support.duck(scratch_dir).sql(TREND_METRICS_SQL).df()
    newest = trends[trends.window_end == trends.groupby("asset").window_end.transform("max")]
    report = q.polls_to_daily_report(spark, odd).collect()
    got = sorted((r.asset, r.trend_label) for r in report if r.section == "trends")
    assert got and got == sorted(zip(newest.asset, newest.trend_label))
    checks = [r for r in report if r.section == "checks"]
    assert len(checks) == 5 and all(r.status in ("pass", "fail") and r.note is None for r in checks)


def test_daily_flow_without_readable_polls(spark, scratch_dir):
    folder = write_tables(spark, f"{scratch_dir}/tables", quote_payloads=[(1, START, "<html>")])
    report = q.polls_to_daily_report(spark, folder).collect()
    assert [r.note for r in report if r.section == "trends"] == ["No data available."]
    assert len([r for r in report if r.section == "checks"]) == 5
