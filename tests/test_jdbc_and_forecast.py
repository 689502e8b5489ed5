"""JDBC id-range reads and the direction forecast."""

import math
import random
import uuid

import pytest

from builders import frame
from ticklab.operators import forecast
from ticklab.sources.tables import only_windowable, parse_ticks


def test_forecast_learns_a_persistent_pattern(spark):
    # Made-up series: each asset trends steadily, so the next label repeats the current one.
    rows, next_id = [], 1
    for k in range(12):
        step = 1.0 if k % 2 else -1.0
        for i in range(60):
            rows.append((next_id, f"s{k}", 1000.0 + step * i * (1 + k % 3), f"2026-05-01T{i // 60:02d}:{i % 60:02d}:00"))
            next_id += 1
    ticks = only_windowable(parse_ticks(frame(spark, "raw_prices", rows)))
    result = forecast.direction_forecast(ticks, 5)
    assert result.holdout_rows > 0 and result.holdout_accuracy > 0.95
    preds = {r.asset: r.predicted_label for r in result.predictions.collect()}
    assert len(preds) == 12
    assert all(preds[f"s{k}"] == ("up" if k % 2 else "down") for k in range(12))


def test_forecast_beats_a_label_that_stays(spark):
    # Made-up noise around a level: a window's label says little about the next one's, but
    # the oldest price of the next window is known.
    rng = random.Random(5)
    rows = [(i, f"s{i % 4}", 100 + rng.uniform(-5, 5), f"2026-05-01T{i // 60:02d}:{i % 60:02d}:00") for i in range(1400)]
    result = forecast.direction_forecast(only_windowable(parse_ticks(frame(spark, "raw_prices", rows))), 5)
    assert result.holdout_accuracy > result.persistence_accuracy + 0.1


def test_forecast_features_do_not_look_ahead(spark):
    rows = [(i + 1, "a", float(v), f"2026-05-01T00:{i:02d}:00") for i, v in enumerate([1, 2, 3, 4, 5, 6, 1, 1])]
    feats = forecast.window_features(only_windowable(parse_ticks(frame(spark, "raw_prices", rows))), 5)
    by_id = {r.id: r for r in feats.collect()}
    assert sorted(by_id) == [5, 6, 7, 8]
    assert by_id[6].prev_momentum == pytest.approx((5 - 1) / 1 * 100)
    assert by_id[6].prev_carry == pytest.approx((5 - 2) / 2 * 100)
    assert by_id[6].carry == pytest.approx((6 - 3) / 3 * 100)
    assert by_id[6].momentum == pytest.approx((6 - 2) / 2 * 100)
