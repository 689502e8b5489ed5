"""Direction forecast: predict each asset's next trend label from past indicators.

For every tick t with enough history, the features describe the N-tick window
that ended at the previous tick (its momentum, its volatility relative to its
mean, its label, and its *carry*), and the target is the label of the window ending
at t. That window shares N-1 ticks with the previous one, so its oldest price is
already known; the carry is the percent change from that price to the newest one.
Both come from one pass of count-based frames over the skew-safe framing
(``rows [-N, -1]`` and ``rows [-(N-1), 0]``), so no look-ahead is needed.

A multinomial logistic regression (Spark ML, trained with distributed
aggregation) is fitted on the earlier part of the history and scored on the
later part (a time split, so nothing from the future leaks into training). The
forecast applies the model to each asset's newest window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklab.functions.ticks import FLAT_THRESHOLD, LABELS, trend_label
from ticklab.operators.sequence import DEFAULT_ROWS_PER_SPLIT, HALO, SPLIT, with_lookback
from ticklab.operators.trends import check_window, momentum_expr
from ticklab.session import shared_dir

# Label index used by the model: the order of LABELS (up, down, flat).
LABEL_INDEX = {label: float(i) for i, label in enumerate(LABELS)}


@dataclass(frozen=True)
class ForecastResult:
    predictions: DataFrame
    holdout_accuracy: float | None
    holdout_rows: int
    # Accuracy on the same held-out rows of predicting "the label stays as it is".
    persistence_accuracy: float | None = None


def _indicators(frame: Window, price: Column) -> tuple[Column, Column, Column]:
    first = F.first(price).over(frame)
    mean = F.avg(price).over(frame)
    spread = F.stddev_pop(price).over(frame)
    return first, mean, spread


def window_features(
    ticks: DataFrame, window: int = 5, threshold: float = FLAT_THRESHOLD,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """Per tick: previous-window features, the current label and current-window features."""
    n = check_window(window)
    framed = with_lookback(
        ticks.select("id", "asset", "price_usd", "observed_at"), "asset", "observed_at", "id", n,
        rows_per_split=rows_per_split,
    )
    order = Window.partitionBy("asset", SPLIT).orderBy("observed_at", "id")
    current = order.rowsBetween(-(n - 1), 0)
    previous = order.rowsBetween(-n, -1)
    price = F.col("price_usd")

    cur_first, cur_mean, cur_spread = _indicators(current, price)
    prev_first, prev_mean, prev_spread = _indicators(previous, price)
    prev_last = F.lag(price, 1).over(order)
    # A window of one tick shares nothing with the next.
    carry = momentum_expr(F.lag(price, n - 2).over(order), price) if n > 1 else F.lit(0.0)
    prev_carry = momentum_expr(F.lag(price, n - 1).over(order), prev_last) if n > 1 else F.lit(0.0)

    def rel(spread: Column, mean: Column) -> Column:
        return F.when(mean == 0, F.lit(0.0)).otherwise(spread / F.abs(mean))

    rows = framed.select(
        "id",
        "asset",
        "observed_at",
        HALO,
        F.count(F.lit(1)).over(current).alias("cur_ticks"),
        F.count(F.lit(1)).over(previous).alias("prev_ticks"),
        momentum_expr(cur_first, price).alias("momentum"),
        rel(cur_spread, cur_mean).alias("rel_volatility"),
        momentum_expr(prev_first, prev_last).alias("prev_momentum"),
        rel(prev_spread, prev_mean).alias("prev_rel_volatility"),
        carry.alias("carry"),
        prev_carry.alias("prev_carry"),
    ).where(~F.col(HALO))
    return rows.select(
        "id",
        "asset",
        "observed_at",
        "cur_ticks",
        "prev_ticks",
        "momentum",
        "rel_volatility",
        trend_label("momentum", threshold).alias("trend_label"),
        "prev_momentum",
        "prev_rel_volatility",
        trend_label("prev_momentum", threshold).alias("prev_label"),
        "carry",
        "prev_carry",
    ).where(F.col("cur_ticks") == n)


def _model_inputs(rows: DataFrame, momentum: str, rel_vol: str, label: str, carry: str) -> DataFrame:
    carried = trend_label(carry)
    return rows.select(
        "*",
        F.col(momentum).alias("f_momentum"),
        F.col(rel_vol).alias("f_rel_volatility"),
        (F.col(label) == "up").cast("double").alias("f_up"),
        (F.col(label) == "down").cast("double").alias("f_down"),
        F.col(carry).alias("f_carry"),
        (carried == "up").cast("double").alias("f_carry_up"),
        (carried == "down").cast("double").alias("f_carry_down"),
    )


def _assembler() -> VectorAssembler:
    return VectorAssembler(
        inputCols=["f_momentum", "f_rel_volatility", "f_up", "f_down", "f_carry", "f_carry_up", "f_carry_down"],
        outputCol="features",
        handleInvalid="skip",
    )


def _label_index(label: Column) -> Column:
    expr = None
    for name, idx in LABEL_INDEX.items():
        expr = F.when(label == name, F.lit(idx)) if expr is None else expr.when(label == name, F.lit(idx))
    return expr


def direction_forecast(
    ticks: DataFrame, window: int = 5, train_fraction: float = 0.8, max_iter: int = 50,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> ForecastResult:
    """Fit on the earlier ``train_fraction`` of time, score the rest, forecast each asset."""
    # Read four times below (cutoff, training, holdout, newest windows): checkpoint
    # once to the shared folder instead of recomputing the windows each time.
    shared_dir(ticks.sparkSession)
    feats = window_features(ticks, window, rows_per_split=rows_per_split).checkpoint(eager=True)
    examples = _model_inputs(
        feats.where(F.col("prev_ticks") == window), "prev_momentum", "prev_rel_volatility", "prev_label", "prev_carry"
    ).withColumn(
        "label",
        # Declares all three classes, also when the training data lacks one.
        _label_index(F.col("trend_label")).alias(
            "label", metadata={"ml_attr": {"type": "nominal", "name": "label", "num_vals": len(LABELS)}}
        ),
    )
    examples = _assembler().transform(examples)
    cutoff = examples.agg(
        F.percentile_approx(F.unix_micros("observed_at"), train_fraction, 10_000).alias("c")
    ).first()["c"]
    if cutoff is None:
        raise ValueError("no ticks with a full history to learn from")
    train = examples.where(F.unix_micros("observed_at") <= F.lit(cutoff))
    test = examples.where(F.unix_micros("observed_at") > F.lit(cutoff))
    model = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=1e-4).fit(train)

    scored = model.transform(test).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg((F.col("prev_label") == F.col("trend_label")).cast("double")).alias("stay"),
    ).first()
    holdout_rows = int(scored["n"])
    accuracy = float(scored["acc"]) if holdout_rows else None
    persistence = float(scored["stay"]) if holdout_rows else None

    newest = feats.groupBy("asset").agg(
        F.max_by(F.struct("observed_at", "momentum", "rel_volatility", "trend_label", "carry"),
                 F.struct("observed_at", "id")).alias("w")
    ).select(
        "asset",
        F.col("w.observed_at").alias("window_end"),
        F.col("w.momentum").alias("momentum"),
        F.col("w.rel_volatility").alias("rel_volatility"),
        F.col("w.trend_label").alias("trend_label"),
        F.col("w.carry").alias("carry"),
    )
    latest = _assembler().transform(_model_inputs(newest, "momentum", "rel_volatility", "trend_label", "carry"))
    predicted = model.transform(latest)
    probs = vector_to_array("probability")
    names = F.array(*[F.lit(x) for x in LABELS])
    out = predicted.select(
        "asset",
        "window_end",
        "trend_label",
        F.get(names, F.col("prediction").cast("int")).alias("predicted_label"),
        F.get(probs, int(LABEL_INDEX["up"])).alias("p_up"),
        F.get(probs, int(LABEL_INDEX["down"])).alias("p_down"),
        F.get(probs, int(LABEL_INDEX["flat"])).alias("p_flat"),
    )
    return ForecastResult(out, accuracy, holdout_rows, persistence)
