"""Hard negatives against scoring every pair. All vectors are made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklab.llm import hard_negatives as H


def expected(rows, positives, negatives):
    """Every anchor against every row, in plain Python."""
    usable = [(i, label, v) for i, label, v in rows if None not in (i, label, v) and None not in v and np.isfinite(v).all()]
    out = []
    for anchor, label, v in usable:
        if anchor % 7:
            continue
        scored = sorted((-int(np.dot(v, w)), i, other == label) for i, other, w in usable if i != anchor)
        for minus, positive, same in [s for s in scored if s[2]][:positives]:
            fits = [(s, i) for s, i, same in scored if not same and 30 * -minus <= 100 * -s <= 90 * -minus][:negatives]
            out += [(anchor, positive, rank, i, -minus, -s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes, anchors, step", [(1 << 26, 256, 1 << 13), (2_000, 5, 16)])
def test_all_pairs_give_the_same(spark, monkeypatch, shard_bytes, anchors, step):
    monkeypatch.setattr(H, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(H, "ANCHORS", anchors)
    monkeypatch.setattr(H, "TREES", 2)
    rng = np.random.default_rng(2)
    centres = rng.integers(-40, 40, (6, 8))
    rows = [(i, int(rng.integers(0, 3)), (centres[rng.integers(0, 6)] + rng.integers(-9, 9, 8)).astype(float).tolist()) for i in range(160)]
    rows += [(200 + i, i % 2, rows[5][2]) for i in range(40)]  # many equal vectors
    rows += [(300, 9, rows[1][2]), (301, None, rows[1][2]), (308, 1, None), (315, 1, [float("nan")] * 8), (322, 1, [None] * 8), (329, 0, [0.0] * 8)]
    frame = spark.createDataFrame(rows, "id long, label int, vector array<double>").withColumn("score", F.lit("clash"))
    got = H.hard_negatives(frame, F.col("id") % 7 == 0, 3, 4).collect()
    want = expected(rows, 3, 4)
    assert len(want) > 100 and sorted(map(tuple, got)) == want


def test_bounds_spare_scores():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 16)) * 50
    rows = np.rint(centres[rng.integers(0, 4, 4000)] + rng.normal(size=(4000, 16)))
    anchors = rows[:64]
    tree = H.spanning_tree(anchors)
    assert sorted(tree.order) == list(range(64)) and (tree.parent[tree.order[1:]] >= 0).all()
    limits = np.full((64, 1), -np.inf), np.full((64, 1), np.inf)
    found, scored = H.best_in_windows(anchors, tree, np.ones((64, 4000), dtype=bool), *limits, rows, np.arange(4000), 5)
    assert scored < 64 * 4000 / 2
    scores = anchors @ rows.T
    for i, ((best, ids),) in enumerate(found):
        assert ids.tolist() == np.lexsort((np.arange(4000), -scores[i]))[:5].tolist()


def test_empty_table_and_a_label_without_positives(spark):
    schema = "id long, label int, vector array<double>"
    assert H.hard_negatives(spark.createDataFrame([], schema), F.lit(True)).isEmpty()
    alone = [(1, 1, [1.0, 2.0]), (2, 2, [2.0, 1.0])]
    assert H.hard_negatives(spark.createDataFrame(alone, schema), F.lit(True)).isEmpty()
