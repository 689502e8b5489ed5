"""Properties: rolling indicators equal a brute-force reading on random inputs, whatever
the input order, partitioning or hot-asset splitting; no query plan runs Python code."""

import math
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import frame
from ticklab import queries as q
from ticklab.operators import trends
from ticklab.sources.tables import only_windowable, parse_ticks

tick = st.tuples(
    st.sampled_from(["a", "b", "hot", "hot", "hot"]),
    st.sampled_from([0.0, 1.0, 1.5, 2.0, 7.25, -3.0, 1000.0]),
    st.integers(min_value=0, max_value=40),
)


def brute_force(rows, n):
    """Expected full-window rows, computed one asset at a time in plain Python."""
    by_asset = {}
    for rid, asset, price, minute in rows:
        by_asset.setdefault(asset, []).append((minute, rid, price))
    out = {}
    for asset, ticks in by_asset.items():
        ticks.sort()
        for i in range(n - 1, len(ticks)):
            window = [p for _, _, p in ticks[i - n + 1:i + 1]]
            first, last = window[0], window[-1]
            momentum = 0.0 if first == 0 else (last - first) / first * 100
            label = "up" if momentum > 0.05 else "down" if momentum < -0.05 else "flat"
            out[ticks[i][1]] = (statistics.fmean(window), statistics.pstdev(window), momentum, label)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    data=st.lists(tick, min_size=0, max_size=60),
    n=st.integers(min_value=1, max_value=6),
    parts=st.integers(min_value=1, max_value=5),
    split=st.sampled_from([3, 10, 2_000_000]),
)
def test_rolling_indicators_match_brute_force(spark, data, n, parts, split):
    rows = [(i + 1, a, p, m) for i, (a, p, m) in enumerate(data)]
    raw = frame(spark, "raw_prices", [(r, a, p, f"2026-05-01T00:{m:02d}:00") for r, a, p, m in rows])
    ticks = only_windowable(parse_ticks(raw.repartition(parts)))
    got = {r.id: r for r in trends.rolling_indicators(ticks, (n,), rows_per_split=split).collect()}
    want = brute_force(rows, n)
    assert set(got) == set(want)
    for rid, (avg, vol, mom, label) in want.items():
        r = got[rid]
        assert math.isclose(r.moving_avg_usd, avg, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.volatility, vol, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.momentum, mom, rel_tol=1e-9, abs_tol=1e-9)
        assert r.trend_label == label and r.window_size == n


READ_ONLY = [
    "trend_metrics", "trend_metrics_warmup", "trend_metrics_multi_window", "trend_label",
    "invalid_ticks", "duplicate_ticks", "duplicate_count", "stale_assets", "asset_freshness",
    "invalid_price_count", "invalid_label_count", "null_and_range_check", "duplicate_check",
    "freshness_check", "trend_metrics_not_empty", "trend_label_values_valid", "integrity_gate",
    "required_columns", "row_count", "trend_duplicate_keys", "asset_filter", "distinct_assets",
    "price_pivot", "moving_average_pivot", "latest_trend", "latest_trend_row", "latest_check_run",
    "price_series", "trend_series", "check_history", "tick_dedup", "daily_price_summary",
    "daily_trend_summary", "check_status_daily", "approx_distinct_assets_daily",
    "approx_price_quantiles", "quote_parse", "missing_quotes", "missing_quote_counts",
    "quote_flatten", "table_scan",
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_plans_run_no_python(spark, sf001, name):
    plan = getattr(q, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan


LAYOUTS = ["dddd-dd-ddTdd:dd:dd.dddddd+00:00", "dddd-dd-ddTdd:dd:dd+00:00", "dddd-dd-ddTdd:dd:dd",
           "dddd-dd-dd dd:dd:dd"]


def python_tick_micros(text):
    """Brute-force reading: one of the four layouts with ASCII digits and a real date."""
    import datetime
    import re

    if text is None or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?\+00:00"
        r"|T[0-9]{2}:[0-9]{2}:[0-9]{2}| [0-9]{2}:[0-9]{2}:[0-9]{2})", text
    ):
        return None
    try:
        value = datetime.datetime(
            int(text[0:4]), int(text[5:7]), int(text[8:10]), int(text[11:13]), int(text[14:16]),
            int(text[17:19]), int(text[20:26]) if text[19:20] == "." else 0,
        )
    except ValueError:
        return None
    delta = value - datetime.datetime(1970, 1, 1)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


@st.composite
def time_texts(draw):
    layout = draw(st.sampled_from(LAYOUTS))
    chars = [draw(st.sampled_from("0123456789")) if c == "d" else c for c in layout]
    # Keep most texts near real dates, so valid ones are common.
    if draw(st.booleans()):
        chars[0:4] = list(draw(st.sampled_from(["2024", "2026", "1999", "0000"])))
        chars[5:7] = list(draw(st.sampled_from(["01", "02", "12", "13", "00"])))
        chars[8:10] = list(draw(st.sampled_from(["01", "28", "29", "30", "31", "32"])))
    for _ in range(draw(st.integers(min_value=0, max_value=2))):
        i = draw(st.integers(min_value=0, max_value=len(chars) - 1))
        chars[i] = draw(st.sampled_from(list("0123456789-:T .+Zx")))
    return "".join(chars)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(time_texts(), min_size=1, max_size=40))
def test_tick_time_matches_brute_force(spark, texts):
    from pyspark.sql import functions as F

    from ticklab.functions.ticks import tick_time

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(F.unix_micros(tick_time("s"))).collect()]
    assert got == [python_tick_micros(t) for t in texts]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    data=st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "b", "c"]), st.integers(0, 5), st.integers(0, 23),
                  st.sampled_from([1.0, 2.0, 3.5, 0.0])),
        min_size=1, max_size=50,
    ),
    cuts=st.lists(st.integers(min_value=1, max_value=50), min_size=0, max_size=4),
    horizon=st.sampled_from([0, 1]),
    seed=st.integers(0, 1000),
)
def test_incremental_refresh_equals_batch_for_any_split(spark, tmp_path_factory, data, cuts, horizon, seed):
    import random

    from ticklab.streaming import trends as stream_trends

    rows = [(i + 1, a, p, f"2026-05-{1 + d:02d}T{h:02d}:00:00") for i, (a, d, h, p) in enumerate(data)]
    landing = rows[:]
    random.Random(seed).shuffle(landing)
    bounds = sorted({c for c in cuts if c < len(landing)})
    chunks = [landing[a:b] for a, b in zip([0, *bounds], [*bounds, len(landing)])]
    out = str(tmp_path_factory.mktemp("refresh"))
    for batch_id, chunk in enumerate(chunks):
        stream_trends.refresh_batch(
            spark, frame(spark, "raw_prices", chunk), batch_id, f"{out}/ticks", f"{out}/trends", 3,
            horizon_days=horizon,
        )
    got = {r.id: r for r in stream_trends.read_trends(spark, f"{out}/trends").collect()}
    expected = brute_force([(i + 1, a, p, d * 1440 + h * 60) for i, (a, d, h, p) in enumerate(data)], 3)
    assert set(got) == set(expected)
    for rid, (avg, vol, mom, label) in expected.items():
        r = got[rid]
        assert math.isclose(r.moving_avg_usd, avg, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.volatility, vol, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.momentum, mom, rel_tol=1e-9, abs_tol=1e-9) and r.trend_label == label
