"""Jobs on assets that are split: their ticks are shuffled once, to the windows. All ticks are made up here."""

import pytest

from builders import frame
from ticklab.operators import backtest, cleaning, forecast
from ticklab.plans import trend_job
from ticklab.sources.tables import only_windowable, parse_ticks


@pytest.fixture()
def raw(spark):
    """Ticks of one asset. Joins shuffle unless a job asks otherwise, as they do with large tables."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield frame(spark, "raw_prices", [(i, "hot", 1.0 + i % 7, f"2026-05-01T00:{i // 60:02d}:{i % 60:02d}") for i in range(600)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def shuffled_joins(df):
    return df._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin")


def test_cleaning_joins_no_ticks(raw):
    assert shuffled_joins(cleaning.judge_ticks(only_windowable(parse_ticks(raw)), 100)) == 0


# Two joins serve the few ticks at the borders of splits.
BORDER_JOINS = 2


def test_fresh_trends_join_only_border_ticks(raw):
    assert shuffled_joins(trend_job.compute_trends(raw, 5, rows_per_split=100)) <= BORDER_JOINS


def test_backtest_joins_only_border_ticks(raw):
    assert shuffled_joins(backtest.signal_pairs(only_windowable(parse_ticks(raw)), 5, 100)) <= BORDER_JOINS


def test_forecast_features_join_only_border_ticks(raw):
    assert shuffled_joins(forecast.window_features(only_windowable(parse_ticks(raw)), 5, rows_per_split=100)) <= BORDER_JOINS
