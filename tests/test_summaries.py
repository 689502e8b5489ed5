"""Approximate summaries stay within their stated error on the given tables."""

import math

import pytest

import support
from ticklab import queries as q
from ticklab.functions.ticks import INVALID_TICK_SQL, TICKS_CTE


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_assets_per_day_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {str(r.day): (r.ticks, r.approx_assets) for r in q.approx_distinct_assets_daily(spark, folder).collect()}
    exact = support.duck_frame(folder, f"""
        WITH {TICKS_CTE}
        SELECT CAST(CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) AS day, count(*) AS ticks,
               count(DISTINCT asset) AS assets
        FROM ticks WHERE NOT {INVALID_TICK_SQL} GROUP BY 1""")
    assert set(got) == set(exact.day)
    for day, ticks, assets in exact.itertuples(index=False):
        assert got[day][0] == ticks
        assert abs(got[day][1] - assets) <= 0.05 * assets


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_price_quantiles_within_one_percent_of_rank(spark, request, which):
    folder = request.getfixturevalue(which)
    values = support.duck_frame(folder, f"""
        WITH {TICKS_CTE}
        SELECT asset, list(price_usd ORDER BY price_usd) AS v FROM ticks WHERE NOT {INVALID_TICK_SQL} GROUP BY 1""")
    by_asset = dict(zip(values.asset, values.v))
    rows = q.approx_price_quantiles(spark, folder).collect()
    assert {r.asset for r in rows} == set(by_asset)
    for r in rows:
        v = list(by_asset[r.asset])
        n = len(v)
        assert r.ticks == n
        for quantile, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            low = v[max(1, math.ceil((quantile - 0.01) * n)) - 1]
            high = v[min(n, math.ceil((quantile + 0.01) * n)) - 1]
            assert low <= got <= high


def test_daily_price_summary_open_close_follow_time_then_id(spark, scratch_dir):
    from builders import write_tables

    folder = write_tables(spark, scratch_dir, raw_prices=[
        (5, "a", 3.0, "2026-05-01T10:00:00"),
        (2, "a", 1.0, "2026-05-01 10:00:00"),
        (9, "a", 7.0, "2026-05-01T23:59:59.999999+00:00"),
        (4, "a", 9.0, "2026-05-01T23:59:59.999999+00:00"),
        (6, "a", -1.0, "2026-05-01T12:00:00"),
        (7, "a", 2.0, "2026-05-02T00:00:00"),
    ])
    rows = {str(r.day): r for r in q.daily_price_summary(spark, folder).collect()}
    day1 = rows["2026-05-01"]
    assert (day1.ticks, day1.open_price, day1.close_price, day1.min_price, day1.max_price) == (4, 1.0, 7.0, 1.0, 9.0)
    assert rows["2026-05-02"].ticks == 1
