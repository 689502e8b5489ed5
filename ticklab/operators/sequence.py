"""Skew-safe framing of per-key sequences for count-based rolling windows.

A rolling window over "the last L ticks of an asset" is naturally written as
``Window.partitionBy(asset).orderBy(time, id).rowsBetween(-L, 0)``. That puts a
whole asset in one task, and a single asset can hold a large share of all ticks.

``with_neighbours`` splits such hot keys into time ranges (splits) and copies into
every split the L ticks that precede it, or follow it, or both (its *halo*), so the
window can be partitioned by ``(key, split)`` instead:

1. Keys with more than ``rows_per_split`` rows are hot.
2. Quantiles of their times cut them into splits of about ``rows_per_split`` rows; other
   keys stay whole. The cuts are broadcast, so rows are tagged without a shuffle.
3. The last L rows of each hot split (its tail) are found with a ranked window
   that Spark limits map-side (``WindowGroupLimit``), so little is shuffled.
4. Tails are numbered per key through a running sum over the split table (one
   row per split), and each split receives the last L tail rows before it via an
   equi-join on that number. The last L rows before a split are always among the
   tails of earlier splits, however sparse those splits are. Rows that follow a split are
   found the same way from the other end.

Callers then window over ``partitionBy(key, "_split")`` and drop ``_halo`` rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklab.session import shared_dir

SPLIT = "_split"
HALO = "_halo"

# About two million narrow rows per window task keeps a split well inside an
# executor's memory while leaving ordinary assets whole.
DEFAULT_ROWS_PER_SPLIT = 2_000_000


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """``(key, _n)``: rows per key (a partial aggregate)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def hot_splits(df: DataFrame, key: str, time: str, rows_per_split: int, counts: DataFrame) -> DataFrame | None:
    """``(key, _starts)``: when each split but the first begins, for keys holding more than ``rows_per_split`` rows.

    None if there is no such key. Splits hold about that many rows however these lie in
    time. ``counts`` may be an upper bound of the rows per key: it only decides which keys are split.
    """
    hot = counts.where(F.col("_n") > F.lit(rows_per_split))
    most = hot.agg(F.max("_n")).first()[0]
    if most is None:
        return None
    # One set of quantiles serves all keys: those with fewer splits take some of them.
    steps = math.ceil(most / rows_per_split)
    marks = F.percentile_approx(F.unix_micros(time), [i / steps for i in range(1, steps)], max(10_000, 50 * steps))
    splits = F.least(F.ceil(F.count(time) / F.lit(rows_per_split)), F.lit(steps))
    found = df.join(F.broadcast(hot.select(key)), on=key, how="left_semi").groupBy(key).agg(
        marks.alias("_marks"), splits.alias("_splits")
    )

    def passed(i: F.Column) -> F.Column:
        return F.floor(i * F.col("_splits") / F.lit(steps))

    starts = F.filter("_marks", lambda _, i: passed(i + 1) > passed(i))
    return found.select(key, F.array_distinct(starts).alias("_starts"))


def split_hot_keys(
    df: DataFrame, key: str, time: str, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT, counts: DataFrame | None = None
) -> tuple[DataFrame, bool]:
    """``df`` plus ``_split``, and whether any key holds more than ``rows_per_split`` rows.

    Splits of a hot key are time ranges numbered from 1 upwards; rows of equal time share a
    split. Split 0 holds all rows of other keys, and rows without a time.
    """
    counts = key_counts(df, key) if counts is None else counts
    splits = hot_splits(df, key, time, rows_per_split, counts)
    if splits is None:
        return df.withColumn(SPLIT, F.lit(0).cast("long")), False
    # Checkpointing the splits to the shared folder computes them once. They are few, so
    # every task gets them all and the rows stay where they are.
    shared_dir(df.sparkSession)
    tagged = df.join(F.broadcast(splits.checkpoint(eager=True)), on=key, how="left")
    begun = F.size(F.filter("_starts", lambda start: start <= F.unix_micros(time)))
    split = F.when(F.col("_starts").isNotNull() & F.col(time).isNotNull(), begun + 1).otherwise(0)
    return tagged.select(*df.columns, split.cast("long").alias(SPLIT)), True


def with_neighbours(
    df: DataFrame,
    key: str,
    time: str,
    tiebreak: str,
    behind: int,
    ahead: int,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """``df`` plus ``_split`` and ``_halo`` columns (see module doc).

    Rows are ordered by ``(time, tiebreak)`` within a key. A window over
    ``partitionBy(key, _split).orderBy(time, tiebreak).rowsBetween(-behind, ahead)``
    sees, for every non-halo row, exactly the frame it would see over the whole key.
    ``counts`` (``key, _n``) may come from a cheaper read than ``df``; when no key
    exceeds ``rows_per_split`` the frame is left whole and nothing else is computed.
    """
    if behind < 0 or ahead < 0:
        raise ValueError("numbers of neighbours must be >= 0")
    tagged, hot = split_hot_keys(df, key, time, rows_per_split, counts)
    framed = tagged.withColumn(HALO, F.lit(False))
    if hot and behind:
        framed = framed.unionByName(_halo(tagged, key, time, tiebreak, behind, earlier=True))
    if hot and ahead:
        framed = framed.unionByName(_halo(tagged, key, time, tiebreak, ahead, earlier=False))
    return framed


def with_lookback(
    df: DataFrame,
    key: str,
    time: str,
    tiebreak: str,
    lookback: int,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """``with_neighbours`` for windows that only look back."""
    return with_neighbours(df, key, time, tiebreak, lookback, 0, rows_per_split, counts)


def _halo(tagged: DataFrame, key: str, time: str, tiebreak: str, n: int, earlier: bool) -> DataFrame:
    """For every split, copies of the n rows right before it (``earlier``) or right after it."""

    def outwards(*names: str) -> list[F.Column]:
        return [F.col(c).desc() if earlier else F.col(c).asc() for c in names]

    columns = [c for c in tagged.columns if c != SPLIT]
    # The n rows of each split that lie nearest to the splits they may serve.
    borders = (
        tagged.where(F.col(SPLIT) > 0)
        .withColumn("_rd", F.row_number().over(Window.partitionBy(key, SPLIT).orderBy(*outwards(time, tiebreak))))
        .where(F.col("_rd") <= F.lit(n))
        .checkpoint(eager=True)
    )
    sizes = borders.groupBy(key, SPLIT).agg(F.count(F.lit(1)).alias("_s"))
    passed = F.col(SPLIT).asc() if earlier else F.col(SPLIT).desc()
    before = Window.partitionBy(key).orderBy(passed).rowsBetween(Window.unboundedPreceding, -1)
    splits = sizes.withColumn("_r", F.coalesce(F.sum("_s").over(before), F.lit(0)).cast("long"))

    numbered = borders.join(splits, on=[key, SPLIT]).withColumn(
        "_g", F.col("_r") + F.col("_s") - F.col("_rd") + F.lit(1)
    )
    # A border row numbered g serves the splits whose count of passed border rows
    # lies in [g, g + n - 1]; each such count names one split.
    candidates = numbered.select(
        *columns, "_g", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k")
    ).withColumn("_target", (F.col("_g") + F.col("_k")).cast("long"))
    receivers = splits.select(key, F.col(SPLIT).alias("_to"), F.col("_r").alias("_target"))
    return candidates.join(receivers, on=[key, "_target"]).select(
        *columns, F.col("_to").alias(SPLIT), F.lit(True).alias(HALO)
    )
