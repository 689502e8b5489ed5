"""Sinks: guarded appends, merges, backfills, rewrites and the report."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from builders import frame, ticks, utc
from ticklab import schemas
from ticklab.plans import report, trend_job
from ticklab.sources import warehouse


def test_append_counts_and_round_trips(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw_prices")
    df = frame(spark, "raw_prices", ticks([1.0, 1.0, 2.0]))
    assert warehouse.append(df, path, table="raw_prices") == 3
    assert warehouse.append(df.limit(0), path, table="raw_prices") == 0
    assert warehouse.read(spark, path, schemas.RAW_PRICES).count() == 3
    assert warehouse.append(df, path, table="raw_prices") == 3
    assert warehouse.read(spark, path, schemas.RAW_PRICES).count() == 6


def test_nothing_is_written_without_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw_prices")
    assert warehouse.append(frame(spark, "raw_prices", []), path, table="raw_prices") == 0
    # Fewer ticks than a window holds.
    assert trend_job.run_trend_job(frame(spark, "raw_prices", ticks([1.0, 2.0])), path) == 0
    assert not os.path.exists(path)


def test_null_in_required_column_fails_the_whole_write(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw_prices")
    rows = ticks([float(i) for i in range(50)]) + [(99, None, 1.0, "2026-08-04T01:00:00")]
    df = frame(spark, "raw_prices", rows).repartition(4)
    with pytest.raises(PySparkException):
        warehouse.append(df, path, table="raw_prices")
    files = [] if not os.path.exists(path) else [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert files == []


def test_trend_job_appends_again_on_rerun(spark, scratch_dir):
    raw = frame(spark, "raw_prices", ticks([100.0, 101.0, 102.0, 103.0, 110.0]))
    path = os.path.join(scratch_dir, "trend_metrics")
    assert trend_job.run_trend_job(raw, path) == 1
    assert trend_job.run_trend_job(raw, path) == 1
    assert warehouse.read(spark, path).count() == 2
    with pytest.raises(ValueError):
        trend_job.run_trend_job(raw, path, window=0)


def test_merge_replaces_matched_keys_and_is_idempotent(spark, scratch_dir):
    raw = frame(spark, "raw_prices", ticks([100.0, 101.0, 102.0, 103.0, 110.0, 111.0]))
    fresh = trend_job.compute_trends(raw)
    end5 = utc("2026-08-04T00:04:00")
    stored = frame(spark, "trend_metrics", [
        (70, "bitcoin", end5, 5, 0.0, 0.0, 0.0, "flat"),
        (71, "bitcoin", end5, 5, 0.0, 0.0, 0.0, "flat"),
        (72, "bitcoin", end5, 10, 9.0, 0.0, 0.0, None),
        (73, "other", end5, 5, 9.0, 0.0, 0.0, "up"),
        (74, "other", end5, 5, 9.0, 0.0, 0.0, "up"),
    ])
    path = os.path.join(scratch_dir, "trends")
    trend_job.merge_trends(stored, fresh, path)
    first = warehouse.read_current(spark, path)
    assert sorted(first.select("id").toPandas().id) == [5, 6, 72, 73, 74]
    trend_job.merge_trends(first, fresh, path)
    again = warehouse.read_current(spark, path)
    assert sorted(again.collect()) == sorted(first.collect())


def test_backfill_reaches_across_days_and_replaces_only_those_days(spark, scratch_dir):
    rows = [(i + 1, "a", float(10 + i), f"2026-05-0{1 + i // 4}T0{i % 4}:00:00") for i in range(24)]
    raw = frame(spark, "raw_prices", rows)
    path = os.path.join(scratch_dir, "by_day")
    trend_job.backfill_days(raw, path, "2026-05-01", "2026-05-06")
    whole = warehouse.read(spark, path).count()
    assert whole == 20
    trend_job.backfill_days(raw, path, "2026-05-03", "2026-05-03")
    after = warehouse.read(spark, path)
    assert after.count() == 20
    day3 = after.where(F.col("day") == F.lit("2026-05-03").cast("date")).orderBy("id").collect()
    assert [r.id for r in day3] == [9, 10, 11, 12]


def test_report_sections(spark):
    t = utc("2026-05-28T00:00:00")
    trends = frame(spark, "trend_metrics", [(1, "bitcoin", t, 5, 50000.0, 120.5, 0.8, "up")])
    log = frame(spark, "dq_check_results", [
        (1, "freshness_check", "raw_prices", "pass", "ok", t),
        (2, "duplicate_check", "raw_prices", "Pass", "ok", t),
    ])
    rows = report.daily_report(trends, log, "2026-05-29T00:00:00").collect()
    assert {(r.section, r.asset, r.check_name, r.failed) for r in rows} == {
        ("trends", "bitcoin", None, None),
        ("checks", None, "freshness_check", False),
        ("checks", None, "duplicate_check", True),
    }
    assert {str(r.report_date) for r in rows} == {"2026-05-29"}


def test_create_tables_twice_keeps_data(spark, scratch_dir):
    root = os.path.join(scratch_dir, "warehouse")
    names = warehouse.create_tables(spark, "ticklab_case_tables", root)
    assert spark.table(names[0]).count() == 0
    warehouse.append(frame(spark, "raw_prices", ticks([1.0, 2.0])), os.path.join(root, "raw_prices.parquet"),
                     table="raw_prices")
    warehouse.create_tables(spark, "ticklab_case_tables", root)
    spark.catalog.refreshTable(names[0])
    assert spark.table(names[0]).count() == 2
    assert [f.name for f in spark.table(names[1]).schema.fields] == [f.name for f in schemas.TREND_METRICS.fields]


def test_runs_can_fail_after_logging(spark, scratch_dir):
    from ticklab.plans import checks_job

    raw = frame(spark, "raw_prices", [(1, "a", -1.0, "2026-05-28T23:59:00")])
    trends = frame(spark, "trend_metrics", [])
    log = os.path.join(scratch_dir, "log")
    with pytest.raises(checks_job.ChecksFailed):
        checks_job.run_check_suite(raw, trends, log, "2026-05-29T00:00:00", fail_on_failure=True)
    assert warehouse.read(spark, log).count() == 5
    gate, passed = checks_job.run_integrity_gate(raw, trends)
    assert not passed and gate.count() == 4
    with pytest.raises(checks_job.ChecksFailed):
        checks_job.run_integrity_gate(raw, trends, fail_on_failure=True)


def test_a_rewrite_goes_on_after_a_failed_one(spark, scratch_dir):
    import os

    path = f"{scratch_dir}/table"
    warehouse.write_version(spark.range(3), path)
    os.makedirs(f"{path}/version=1")  # what a failed write leaves
    assert warehouse.write_version(spark.range(5), path) == 2
    assert warehouse.read_current(spark, path).count() == 5


def test_a_chosen_day_without_rows_ends_up_empty(spark, scratch_dir):
    tick = lambda i, day: (i, "a", 1.0 + i, f"2026-05-0{day}T00:00:{i:02d}")
    schema = "id long, asset string, price_usd double, observed_at string"
    raw = spark.createDataFrame([tick(i, 1 + i // 6) for i in range(18)], schema)
    path = f"{scratch_dir}/trends"
    trend_job.backfill_days(raw, path, "2026-05-01", "2026-05-03")
    kept = raw.where("observed_at not like '2026-05-02%'")
    trend_job.backfill_days(kept, path, "2026-05-02", "2026-05-02")
    days = spark.read.parquet(path).groupBy("day").count().collect()
    assert {str(r.day): r["count"] for r in days} == {"2026-05-01": 2, "2026-05-03": 6}
