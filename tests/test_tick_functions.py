"""Column functions: tick-time layouts, validity rules, labels and UTC days."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ticklab.functions.ticks import (
    bad_price,
    blank_or_null_asset,
    tick_time,
    tick_time_reference,
    trend_label,
    utc_day,
)

# Made-up time texts, several deliberately malformed.
LAYOUT_CASES = [
    ("2026-05-04T10:00:00.123456+00:00", datetime(2026, 5, 4, 10, 0, 0, 123456)),
    ("2026-05-04T10:00:00+00:00", datetime(2026, 5, 4, 10, 0, 0)),
    ("2026-05-04T10:00:00", datetime(2026, 5, 4, 10, 0, 0)),
    ("2026-05-04 10:00:00", datetime(2026, 5, 4, 10, 0, 0)),
    ("2026-05-32T10:00:00", None),
    ("2026-05-04T25:00:00", None),
    ("2026-02-29 10:00:00", None),
    ("2026/05/04 10:00", None),
    ("1715000000", None),
    ("not a time", None),
    ("N/A", None),
    ("", None),
    (None, None),
    ("2026-05-04T10:00:00.12+00:00", None),
    ("2026-05-04t10:00:00", None),
    (" 2026-05-04 10:00:00", None),
    ("2026-05-04T10:00:00Z", None),
    ("2026-05-04T10:00:00.123456", None),
]


def test_tick_time_layouts(spark):
    df = spark.createDataFrame([(s,) for s, _ in LAYOUT_CASES], "s string")
    got = df.select(
        "s",
        F.unix_micros(tick_time("s")).alias("fast"),
        F.unix_micros(tick_time_reference("s")).alias("ref"),
    ).collect()
    expected = {
        s: None if t is None else int((t - datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        for s, t in LAYOUT_CASES
    }
    for row in got:
        assert row["fast"] == expected[row["s"]], row
        assert row["ref"] == expected[row["s"]], row


def test_tick_time_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = spark.range(1).select(F.unix_micros(tick_time(F.lit("2026-05-04 10:00:00")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == int((datetime(2026, 5, 4, 10) - datetime(1970, 1, 1)).total_seconds() * 1e6)


def test_asset_and_price_rules(spark):
    # Made-up assets and prices, including blank and invalid ones.
    rows = [(None, 1.0), ("", 1.0), ("  ", 1.0), ("\t", 1.0), (" a ", 1.0),
            ("a", None), ("a", float("nan")), ("a", 0.0), ("a", -1.0), ("a", 0.01)]
    df = spark.createDataFrame(rows, "asset string, price double")
    got = [(r[0], r[1]) for r in df.select(blank_or_null_asset("asset"), bad_price("price")).collect()]
    assert [g[0] for g in got] == [True, True, True, False, False, False, False, False, False, False]
    assert [g[1] for g in got] == [False, False, False, False, False, True, True, True, True, False]


@pytest.mark.parametrize(
    "first,last,label",
    [(2000.0, 2001.0, "flat"), (2000.0, 1999.0, "flat"), (20.00, 20.01, "up"), (100.0, 94.0, "down")],
)
def test_label_threshold_is_strict_percent(spark, first, last, label):
    m = (last - first) / first * 100
    assert spark.range(1).select(trend_label(F.lit(m))).first()[0] == label


def test_label_edges(spark):
    df = spark.createDataFrame([(0.05,), (-0.05,), (0.0500001,), (None,), (float("nan"),)], "m double")
    assert [r[0] for r in df.select(trend_label("m")).collect()] == ["flat", "flat", "up", "flat", "flat"]


def test_utc_day_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        day = spark.range(1).select(utc_day(tick_time(F.lit("2026-05-04T23:30:00")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert str(day) == "2026-05-04"


def test_strict_parsing_even_if_the_session_asked_for_the_legacy_parser(spark):
    from ticklab.session import configure

    before = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    try:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
        configure(spark)
        got = spark.range(1).select(tick_time(F.lit("2026-05-32T10:00:00"))).first()[0]
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", before)
    assert got is None
