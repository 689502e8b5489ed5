"""Exponential moving averages of every asset's price.

An average depends on all earlier ticks of its asset, so it is computed along the sorted ticks,
batch by batch, with the last averages carried from one batch to the next: memory doesn't grow
with an asset's ticks. Hot assets are split as for the trend rows. Each split begins with so
many earlier ticks that those before them weigh less than 2 ** -100, far below what a double
can tell apart.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.operators.sequence import DEFAULT_ROWS_PER_SPLIT, HALO, SPLIT, with_lookback
from ticklab.operators.trends import check_window


def _weight(size: int) -> float:
    """What the newest price counts in an average of ``size`` ticks."""
    return 2 / (size + 1)


def _run_up(size: int) -> int:
    """Ticks after which an earlier one weighs less than 2 ** -100."""
    return math.ceil(100 * math.log(2) / -math.log(1 - _weight(size))) if size > 1 else 0


def _smooth(sizes: list[int]):
    """Averages along rows (id, asset, observed_at, price, split, halo) sorted by asset, split and time."""

    def run(batches):
        series, averages = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            prices = batch.column("price_usd").to_numpy()
            keys = pd.DataFrame({"asset": batch.column("asset").to_pandas(), "split": batch.column(SPLIT).to_pandas()})
            starts = np.flatnonzero((keys != keys.shift()).any(axis=1))
            starts = np.union1d(starts, [0])
            out = np.empty((len(sizes), len(prices)))
            for begin, end in zip(starts, [*starts[1:], len(prices)]):
                key = tuple(keys.iloc[begin])
                for i, size in enumerate(sizes):
                    before = [averages[i]] if key == series else []
                    values = pd.Series(np.concatenate((before, prices[begin:end])))
                    out[i, begin:end] = values.ewm(alpha=_weight(size), adjust=False).mean().to_numpy()[len(before) :]
                series, averages = key, out[:, end - 1].copy()
            kept = [batch.column(c) for c in ("id", "asset", "observed_at", HALO)]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, out)], ["id", "asset", "observed_at", HALO, *(f"ema_{n}" for n in sizes)])

    return run


def exponential_averages(
    ticks: DataFrame,
    sizes: Sequence[int] = (5, 10, 20),
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """``id, asset, observed_at`` and ``ema_<N>`` for each size N, one row per tick.

    ``ticks`` are those that may enter windows. The first average of an asset is its first
    price; each later one is a * price + (1 - a) * the average before, with a = 2 / (N + 1).
    """
    sizes = sorted({check_window(n) for n in sizes})
    ticks = ticks.select("id", "asset", "observed_at", "price_usd")
    framed = with_lookback(ticks, "asset", "observed_at", "id", max(map(_run_up, sizes)), rows_per_split, key_counts)
    ordered = framed.repartition("asset", SPLIT).sortWithinPartitions("asset", SPLIT, "observed_at", "id")
    columns = ", ".join(f"ema_{n} double" for n in sizes)
    smoothed = ordered.mapInArrow(_smooth(sizes), f"id long, asset string, observed_at timestamp, {HALO} boolean, {columns}")
    return smoothed.where(~F.col(HALO)).drop(HALO)
