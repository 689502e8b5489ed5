"""Rolling trend indicators: scenario values, edge cases, skew splitting, reference SQL."""

import random

import pytest
from pyspark.sql import functions as F

import support
from builders import frame, ticks
from ticklab import queries as q
from ticklab.operators import trends
from ticklab.sources.tables import only_windowable, parse_ticks


def _trend_rows(spark, raw_rows, **kw):
    raw = frame(spark, "raw_prices", raw_rows)
    return trends.rolling_indicators(only_windowable(parse_ticks(raw)), **kw)


def test_five_ticks_give_one_up_row(spark):
    rows = _trend_rows(spark, ticks([100, 101, 102, 103, 110]), sizes=(5,)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.id, r.asset, r.window_size, r.trend_label) == (5, "bitcoin", 5, "up")
    assert r.moving_avg_usd == pytest.approx(103.2)
    assert r.volatility == pytest.approx(3.544009, abs=1e-6)
    assert r.momentum == pytest.approx(10.0)


def test_window_of_ten_gives_no_rows(spark):
    assert _trend_rows(spark, ticks([100, 101, 102, 103, 110]), sizes=(10,)).count() == 0


def test_warmup_values(spark):
    got = (
        _trend_rows(spark, ticks([100, 101, 102, 103, 110]), sizes=(5,), full_windows=False)
        .orderBy("id")
        .collect()
    )
    expected = [
        (100.0, 0.0, 0.0, "flat"),
        (100.5, 0.5, 1.0, "up"),
        (101.0, 0.816497, 2.0, "up"),
        (101.5, 1.118034, 3.0, "up"),
        (103.2, 3.544009, 10.0, "up"),
    ]
    assert [r.window_size for r in got] == [5] * 5
    for r, (avg, vol, mom, label) in zip(got, expected):
        assert r.moving_avg_usd == pytest.approx(avg)
        assert r.volatility == pytest.approx(vol, abs=1e-6)
        assert r.momentum == pytest.approx(mom)
        assert r.trend_label == label


def test_short_asset_gives_no_full_rows(spark):
    raw = ticks([1, 2, 3, 4])
    assert _trend_rows(spark, raw, sizes=(5,)).count() == 0
    assert _trend_rows(spark, raw, sizes=(5,), full_windows=False).count() == 4


def test_zero_first_price_gives_flat_zero_momentum(spark):
    r = _trend_rows(spark, ticks([0.0, 1, 2, 3, 4]), sizes=(5,)).first()
    assert r.momentum == 0.0 and r.trend_label == "flat"


def test_window_size_one_and_invalid_sizes(spark):
    rows = _trend_rows(spark, ticks([5.0, 7.0]), sizes=(1,)).collect()
    assert all(r.volatility == 0.0 and r.momentum == 0.0 and r.trend_label == "flat" for r in rows)
    for bad in (0, -1):
        with pytest.raises(ValueError):
            _trend_rows(spark, ticks([1.0]), sizes=(bad,))


def test_equal_times_are_ordered_by_id_whatever_the_input_order(spark):
    # Made-up ticks: several share one time, so the id decides the order.
    base = [(i, "eth", float(p), "2026-08-04T00:00:00") for i, p in zip(range(10, 0, -1), range(1, 11))]
    shuffled = base[:]
    random.Random(7).shuffle(shuffled)
    a = _trend_rows(spark, base, sizes=(3,)).orderBy("id").collect()
    b = _trend_rows(spark, shuffled, sizes=(3,)).repartition(3).orderBy("id").collect()
    assert a == b
    first_full = a[0]
    assert first_full.id == 3 and first_full.moving_avg_usd == pytest.approx((10 + 9 + 8) / 3)


def test_null_fields_are_dropped_before_windowing(spark):
    raw = ticks([1, 2, 3, 4, 5]) + [(99, "bitcoin", None, "2026-08-04T00:02:30"),
                                    (98, "bitcoin", float("nan"), "2026-08-04T00:02:31"),
                                    (97, "bitcoin", 9.0, "junk"), (96, None, 9.0, "2026-08-04T00:02:32")]
    rows = _trend_rows(spark, raw, sizes=(5,)).collect()
    assert [r.id for r in rows] == [5]


@pytest.mark.parametrize("rows_per_split", [7, 40, 1000])
def test_hot_assets_split_gives_same_rows(spark, rows_per_split):
    rng = random.Random(rows_per_split)
    raw = []
    for i in range(600):
        asset = "hot" if i % 3 else rng.choice(["a", "b", "c"])
        minute = rng.randrange(0, 600)
        raw.append((i + 1, asset, rng.uniform(1, 2), f"2026-08-04T{minute // 60:02d}:{minute % 60:02d}:00"))
    whole = _trend_rows(spark, raw, sizes=(3, 5), full_windows=False).collect()
    split = _trend_rows(
        spark, raw, sizes=(3, 5), full_windows=False, rows_per_split=rows_per_split
    ).collect()
    key = lambda r: (r.id, r.window_size)
    assert sorted(whole, key=key) == sorted(split, key=key)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("trend_metrics", trends.TREND_METRICS_SQL),
        ("trend_metrics_warmup", trends.TREND_METRICS_WARMUP_SQL),
        ("trend_metrics_multi_window", trends.TREND_METRICS_MULTI_WINDOW_SQL),
        ("moving_average", trends.MOVING_AVERAGE_SQL),
        ("volatility", trends.VOLATILITY_SQL),
        ("momentum", trends.MOMENTUM_SQL),
        ("trend_label", trends.TREND_LABEL_SQL),
    ],
)
def test_matches_reference_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    support.assert_same(getattr(q, name)(spark, folder), support.duck_frame(folder, sql))


def test_flagship_plan_has_one_exchange_and_no_python(spark, sf001):
    plan = q.trend_metrics(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(asset), IsNotNull(price_usd)]" in plan


def test_hot_asset_is_spread_over_bounded_window_partitions(spark):
    from ticklab.operators.sequence import HALO, SPLIT, with_lookback

    # Made-up ticks: one asset holds a third of all rows, the rest are spread thin.
    rng = random.Random(5)
    raw = []
    for i in range(3000):
        asset = "hot" if i % 3 == 0 else f"a{rng.randrange(200)}"
        minute = rng.randrange(0, 24 * 60)
        raw.append((i + 1, asset, 1.0 + i % 7, f"2026-05-01T{minute // 60:02d}:{minute % 60:02d}:00"))
    ticks = only_windowable(parse_ticks(frame(spark, "raw_prices", raw)))
    framed = with_lookback(ticks, "asset", "observed_at", "id", 4, rows_per_split=100)
    sizes = framed.groupBy("asset", SPLIT).count().where("asset = 'hot'").collect()
    assert len(sizes) >= 8
    assert max(r["count"] for r in sizes) <= 2 * 100 + 4
    # Every hot row keeps exactly one non-halo copy.
    assert framed.where(~F.col(HALO) & (F.col("asset") == "hot")).count() == 1000


def test_splits_stay_even_despite_an_early_tick_and_a_burst(spark):
    from ticklab.operators.sequence import with_lookback

    ticks = spark.sql(
        "SELECT id, 'a' AS asset, CASE WHEN id = 0 THEN timestamp'1970-01-01' WHEN id < 500 "
        "THEN timestamp'2026-05-01' + make_dt_interval(0, 0, 0, id * 7) "
        "ELSE timestamp'2026-05-09' + make_dt_interval(0, 0, 0, id) END AS t FROM range(1001)"
    )
    split = with_lookback(ticks, "asset", "t", "id", 4, rows_per_split=100)
    sizes = [r["count"] for r in split.groupBy("_split").count().collect()]
    assert split.where("not _halo").count() == 1001 and max(sizes) <= 170


def test_rows_of_hot_assets_are_shuffled_once_for_their_windows(spark):
    from ticklab.operators.sequence import split_hot_keys

    ticks = spark.sql("SELECT id, 'a' AS asset, timestamp_seconds(id) AS t FROM range(1000)")
    # Small tables are broadcast anyway; large ones must not depend on that.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tagged, hot = split_hot_keys(ticks, "asset", "t", 100)
        plan = tagged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert hot and "Exchange hashpartitioning" not in plan
