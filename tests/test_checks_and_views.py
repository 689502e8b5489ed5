"""Quality checks, serving views and summaries on small made-up tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from builders import frame, ticks, utc, write_tables
from ticklab import queries as q
from ticklab.operators import quality, summaries, views
from ticklab.sources import tables

AS_OF = "2026-05-29T00:00:00+00:00"


def _results(df):
    return {r.check_name: (r.passed, r.details) for r in df.collect()}


def test_clean_warehouse_passes(spark, scratch_dir):
    folder = write_tables(
        spark, scratch_dir,
        raw_prices=[(1, "bitcoin", 50000.0, "2026-05-28T23:30:00+00:00")],
        trend_metrics=[(1, "bitcoin", utc("2026-05-28T23:30:00"), 5, 50000.0, 1.0, 0.8, "up")],
    )
    got = _results(q.check_suite(spark, folder))
    assert got == {
        "null_and_range_check": (True, "ok"),
        "duplicate_check": (True, "ok"),
        "freshness_check": (True, "ok"),
        "trend_metrics_not_empty": (True, "1 row(s) in trend_metrics"),
        "trend_label_values_valid": (True, "ok"),
    }
    logged = q.check_log_append(spark, folder).collect()
    assert sorted(r.id for r in logged) == [1, 2, 3, 4, 5]
    assert {r.status for r in logged} == {"pass"} and len({r.run_at for r in logged}) == 1


def test_each_check_fails_on_its_defect(spark, scratch_dir):
    # Made-up rows, each carrying one defect.
    folder = write_tables(
        spark, scratch_dir,
        raw_prices=[
            (1, "bitcoin", -5.0, "2026-05-28T23:30:00"),
            (2, "eth", 10.0, "2026-05-28T23:40:00"),
            (3, "eth", 11.0, "2026-05-28 23:40:00"),
            (4, "old", 10.0, "2020-01-01T00:00:00"),
            (5, "\t", 10.0, "2026-05-28T23:50:00"),
        ],
        trend_metrics=[(1, "eth", utc("2026-05-28T23:40:00"), 5, 1.0, 0.0, 0.0, "sideways")],
    )
    got = _results(q.check_suite(spark, folder))
    assert got["null_and_range_check"] == (False, "1 row(s) with null/invalid values")
    assert got["duplicate_check"] == (False, "1 duplicate (asset, observed_at) pair(s)")
    assert got["freshness_check"] == (False, "1 asset(s) with no data in the last 60m")
    assert got["trend_label_values_valid"] == (False, "1 row(s) with an unexpected trend_label")
    gate = {r.check_name: (r.value, r.passed) for r in q.integrity_gate(spark, folder).collect()}
    assert gate == {
        "raw_prices row count > 0": (5, True),
        "no invalid prices": (1, False),
        "no duplicate price ticks": (1, False),
        "no invalid trend labels": (1, False),
    }


def test_empty_tables(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir)
    got = _results(q.check_suite(spark, folder))
    assert [k for k, (passed, _) in got.items() if not passed] == ["trend_metrics_not_empty"]
    assert got["trend_metrics_not_empty"][1] == "0 row(s) in trend_metrics"
    gate = {r.check_name: r.passed for r in q.integrity_gate(spark, folder).collect()}
    assert [k for k, v in gate.items() if not v] == ["raw_prices row count > 0"]
    report = q.daily_report(spark, folder).collect()
    assert sorted((r.section, r.note) for r in report) == [
        ("checks", "No data available."),
        ("trends", "No data available."),
    ]


def test_freshness_cutoff_is_strict(spark):
    raw = frame(spark, "raw_prices", [
        (1, "at_cutoff", 1.0, "2026-05-28T23:00:00"),
        (2, "before", 1.0, "2026-05-28T22:59:59.999999+00:00"),
        (3, "early", 1.0, "2026-05-28T01:00:00"),
        (4, "never", 1.0, "junk"),
    ])
    stale = {r.asset for r in quality.stale_assets(raw, AS_OF, 60).collect()}
    assert stale == {"before", "early"}
    ages = {r.asset: (r.age_minutes, r.stale) for r in quality.asset_freshness(raw, AS_OF, 60).collect()}
    assert ages["at_cutoff"] == (60.0, False) and "never" not in ages


def test_invalid_label_counts_case_space_and_null(spark):
    rows = [(i, "a", utc("2026-05-01T00:00:00"), 5, 1.0, 0.0, 0.0, label)
            for i, label in enumerate(["up", "down", "flat", "UP", " flat", "", None, "sideways"])]
    assert quality.invalid_label_count(frame(spark, "trend_metrics", rows)).first().n == 5


def test_row_count_refuses_injected_names(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, raw_prices=ticks([1.0, 2.0]))
    assert {r.table_name: r.row_count for r in q.row_count(spark, folder).collect()}["raw_prices"] == 2
    with pytest.raises(ValueError):
        tables.count_rows(spark, folder, ["raw_prices; DROP TABLE raw_prices"])


def test_latest_trend_keeps_ties_and_latest_row_picks_one(spark):
    t = utc("2026-05-02T00:00:00")
    rows = [(1, "a", utc("2026-05-01T00:00:00"), 5, 1.0, 0.0, 0.0, "up"),
            (2, "a", t, 5, 2.0, 0.0, 0.0, "up"),
            (3, "a", t, 10, 3.0, 0.0, 0.0, "down")]
    trends = frame(spark, "trend_metrics", rows)
    assert sorted(r.moving_avg_usd for r in views.latest_trend(trends).collect()) == [2.0, 3.0]
    one = views.latest_trend_row(trends).collect()
    assert len(one) == 1 and one[0].moving_avg_usd == 3.0


def test_pivot_gaps_and_repeated_cells(spark):
    ok = frame(spark, "raw_prices", [
        (1, "a", 1.0, "2026-05-01T00:00:00"), (2, "b", 2.0, "2026-05-01T00:00:00"),
        (3, "a", 3.0, "2026-05-01T00:01:00"), (4, "zz", 9.0, "2026-05-01T00:01:00"),
    ])
    from ticklab.sources.tables import parse_ticks

    rows = views.price_pivot(parse_ticks(ok), ["a", "b"]).orderBy("observed_at").collect()
    assert [(r.a, r.b) for r in rows] == [(1.0, 2.0), (3.0, None)]
    dup = ok.union(frame(spark, "raw_prices", [(5, "a", 1.5, "2026-05-01 00:00:00")]))
    with pytest.raises(PySparkException):
        views.price_pivot(parse_ticks(dup), ["a", "b"]).collect()


def test_check_history_and_status_daily(spark):
    rows = [(i, f"check_{i % 5}", "raw_prices", s, None, utc(f"2026-05-0{1 + i // 10}T00:00:00"))
            for i, s in enumerate(["pass", "fail", "Pass", "error", "pass"] * 6)]
    log = frame(spark, "dq_check_results", rows)
    hist = views.check_history(log).collect()
    assert len(hist) == 20 and hist[0].run_at >= hist[-1].run_at
    daily = {(str(r.day), r.check_name): (r.logged, r.failed, r.runs)
             for r in summaries.check_status_daily(log).collect()}
    assert daily[("2026-05-01", "check_2")] == (2, 2, 1)


def test_asset_filter_matches_exactly(spark, scratch_dir):
    folder = write_tables(
        spark, scratch_dir,
        raw_prices=[(1, "korvane", 1.0, "2026-05-01T00:00:00"), (2, "Korvane", 1.0, "2026-05-01T00:00:00"),
                    (3, "korvane ", 1.0, "2026-05-01T00:00:00"), (4, None, 1.0, "2026-05-01T00:00:00")],
        watchlist=[("korvane", "usd", utc("2026-01-01T00:00:00")), ("korvane", "eur", utc("2026-01-01T00:00:00"))],
    )
    assert sorted(r.id for r in q.asset_filter(spark, folder).collect()) == [1]


def test_missing_table_is_an_error(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        tables.raw_prices(spark, scratch_dir).collect()


def test_pivot_keeps_awkward_names_apart(spark):
    from ticklab.sources.tables import parse_ticks

    rows = frame(spark, "raw_prices", [
        (1, "a.b", 1.0, "2026-05-01T00:00:00"), (2, "Ab", 2.0, "2026-05-01T00:00:00"),
        (3, "ab", None, "2026-05-01T00:01:00"),
    ])
    got = views.price_pivot(parse_ticks(rows), ["a.b", "Ab", "ab"]).toPandas().sort_values("observed_at")
    assert list(got.columns) == ["observed_at", "a.b", "Ab", "ab"]
    assert got.iloc[0, 1:3].tolist() == [1.0, 2.0] and got.iloc[1, 1:].isna().all()


def test_an_empty_selection_keeps_all_assets(spark):
    ticks = frame(spark, "raw_prices", [(1, "a", 1.0, "2026-05-01T00:00:00")])
    assert views.asset_filter(ticks, frame(spark, "watchlist", [])).count() == 1
