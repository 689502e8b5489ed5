"""Hard negatives: rows of another label that score a little below an anchor's positives.

Scores are inner products. The anchors of a block form a minimum spanning tree, and every
candidate is scored against its root. Going down the tree, a candidate's score against the
next anchor can differ from that against its parent by no more than the length of the edge times
the candidate's norm. Only candidates whose range of possible scores meets the wanted window,
and reaches the best ones found so far, are scored again; for all others the range is enough.
Results are exact: no candidate is left out that could be among them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklab.llm.tables import in_small_batches, written

#: Anchors of one tree, and trees that one task takes down to a shard.
ANCHORS = 256
TREES = 16

#: Bytes of the vectors of a shard, on average, and rows of it scored at a time.
SHARD_BYTES = 1 << 26
STEP_ROWS = 1 << 13


@dataclass
class Tree:
    """Anchors in an order in which parents come first: places of parents (-1: root) and lengths of edges."""

    order: np.ndarray
    parent: np.ndarray
    length: np.ndarray


def spanning_tree(vectors: np.ndarray) -> Tree:
    """The minimum spanning tree of the anchors' distances, grown from the first anchor."""
    n = len(vectors)
    squares = (vectors * vectors).sum(axis=1)
    near = np.full(n, np.inf)
    link = np.full(n, -1)
    order, done, at = [], np.zeros(n, dtype=bool), 0
    for _ in range(n):
        order.append(at)
        done[at] = True
        away = squares + squares[at] - 2 * vectors @ vectors[at]
        closer = ~done & (away < near)
        near[closer], link[closer] = away[closer], at
        at = int(np.where(done, np.inf, near).argmin())
    order = np.array(order)
    edges = vectors - vectors[np.maximum(link, 0)]
    return Tree(order, link, np.sqrt((edges * edges).sum(axis=1)))


def best_in_windows(
    anchors: np.ndarray, tree: Tree, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
) -> tuple[list[list[tuple[np.ndarray, np.ndarray]]], int]:
    """For each anchor and window, the k best rows whose scores lie between low and high, ties to smaller ids.

    `wanted` says which rows count for each anchor; `low` and `high` have a row for each anchor
    and a column for each window. Returns scores and ids, and how many scores were computed.
    """
    scored = 0
    found = [[(np.zeros(0), np.zeros(0, dtype=np.int64)) for _ in low[0]] for _ in anchors]
    for at in range(0, len(rows), STEP_ROWS):
        step, step_ids = rows[at : at + STEP_ROWS], ids[at : at + STEP_ROWS]
        norms = np.sqrt((step * step).sum(axis=1))
        least, most = np.empty((2, len(anchors), len(step)))
        for i in tree.order:
            parent = tree.parent[i]
            if parent < 0:
                least[i] = most[i] = step @ anchors[i]
                scored += len(step)
                score = least[i]
                near = np.flatnonzero(wanted[i, at : at + STEP_ROWS])
            else:
                # A little more than the bound, for what rounding may add.
                reach = tree.length[i] * norms * (1 + 1e-9) + 1e-6 * (1 + np.abs(most[parent]))
                least[i], most[i] = least[parent] - reach, most[parent] + reach
                counts = wanted[i, at : at + STEP_ROWS]
                meets = np.zeros(len(step), dtype=bool)
                for lo, hi, (scores, _) in zip(low[i], high[i], found[i]):
                    # The k-th best score can't be less than this.
                    sure = least[i, counts & (least[i] >= lo) & (most[i] <= hi)]
                    floor = max(lo, scores[-1] if len(scores) == k else lo, np.partition(sure, -k)[-k] if len(sure) >= k else lo)
                    meets |= (most[i] >= floor) & (least[i] <= hi)
                near = np.flatnonzero(counts & meets)
                least[i, near] = most[i, near] = step[near] @ anchors[i]
                scored += len(near)
                score = least[i]
            for w, (scores, best) in enumerate(found[i]):
                inside = near[(score[near] >= low[i, w]) & (score[near] <= high[i, w])]
                if len(inside) > k:
                    inside = inside[score[inside] >= np.partition(score[inside], -k)[-k]]
                if len(inside):
                    scores, best = np.concatenate((scores, score[inside])), np.concatenate((best, step_ids[inside]))
                    order = np.lexsort((best, -scores))[:k]
                    found[i][w] = scores[order], best[order]
    return found, scored


def _matrix(column: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)


def _tree_block(table: pa.Table) -> pa.Table:
    """One row with all that is known of a block of anchors, and their spanning tree."""
    vectors = _matrix(table["vector"], len(table))
    tree = spanning_tree(vectors)
    low, high = (_matrix(table[c], len(table)) for c in ("low", "high"))
    columns = {"anchors": vectors, "order": tree.order, "parent": tree.parent, "length": tree.length, "low": low, "high": high}
    columns |= {"anchor_ids": table["id"].to_numpy(), "anchor_labels": table["label"].to_numpy()}
    return pa.table({name: [np.ascontiguousarray(value).tobytes()] for name, value in columns.items()})


_TREE = "anchors binary, order binary, parent binary, length binary, low binary, high binary, anchor_ids binary, anchor_labels binary"


def _shard(table: pa.Table) -> pa.Table:
    return pa.table(
        {
            "shard": pa.array([table["shard"][0].as_py()], pa.int32()),
            "rows": [_matrix(table["vector"], len(table)).tobytes()],
            "ids": [table["id"].to_numpy().tobytes()],
            "labels": [table["label"].to_numpy().tobytes()],
        }
    )


def _search(k: int, same_label: bool):
    kinds = {"order": np.int64, "parent": np.int64, "anchor_ids": np.int64, "anchor_labels": np.int64, "ids": np.int64, "labels": np.int64}

    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = {c: np.frombuffer(batch.column(c)[i].as_buffer(), kinds.get(c, np.float64)) for c in batch.schema.names if c != "shard"}
                n, m = len(row["anchor_ids"]), len(row["ids"])
                tree = Tree(row["order"], row["parent"], row["length"])
                wanted = (row["anchor_labels"][:, None] == row["labels"]) == same_label
                wanted &= row["anchor_ids"][:, None] != row["ids"]
                low, high = row["low"].reshape(n, -1), row["high"].reshape(n, -1)
                found, _ = best_in_windows(row["anchors"].reshape(n, -1), tree, wanted, low, high, row["rows"].reshape(m, -1), row["ids"], k)
                out = [(a, w, ids, scores) for a, windows in zip(row["anchor_ids"], found) for w, (scores, ids) in enumerate(windows)]
                sizes = [len(ids) for _, _, ids, _ in out]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([a for a, _, _, _ in out], sizes), pa.int64()),
                        pa.array(np.repeat([w for _, w, _, _ in out], sizes), pa.int32()),
                        pa.array(np.concatenate([ids for _, _, ids, _ in out]), pa.int64()),
                        pa.array(np.concatenate([scores for _, _, _, scores in out]), pa.float64()),
                    ],
                    ["anchor_id", "window", "id", "score"],
                )

    return run


def _best(anchors: DataFrame, shards: DataFrame, last: int, k: int, same_label: bool) -> DataFrame:
    """anchor_id, window, rank, id and score: the k best rows of all shards in each window of each anchor."""
    blocks = max(1, -(-anchors.count() // ANCHORS))
    # Anchors of one label lie close together more often than others, which shortens the edges.
    placed = anchors.repartitionByRange(blocks, "label", "id").withColumn("block", F.spark_partition_id())
    slots = -(-blocks // TREES)
    trees = placed.groupBy("block").applyInArrow(_tree_block, _TREE)
    trees = trees.select("*", F.pmod(F.xxhash64("anchor_ids"), F.lit(slots)).alias("slot"), F.explode(F.sequence(F.lit(0), F.lit(last))).alias("shard"))
    copies = shards.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))))
    found = trees.join(copies, ["shard", "slot"]).drop("slot").mapInArrow(_search(k, same_label), "anchor_id long, window int, id long, score double")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """Mine negatives for each anchor and each of its best positives.

    rows has an id, a label and a vector of numbers; `anchors` selects the rows to mine for.
    The positives of an anchor are its best other rows of the same label. For each, the best rows
    of other labels are returned whose score lies between `least` and `most` percent of the
    positive's. Ties go to smaller ids. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; an anchor without positives, and a positive without
    such rows, has none. Rows with a null, or with a vector that holds null or non-finite
    components or is shorter than the longest, take no part. Ids are expected to be unique.
    Scores are exact where vectors hold integers whose products add up to less than 2 to the 53rd.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.col("vector").cast("array<double>").alias("vector")
    usable = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), vector, anchors.alias("is_anchor"))
    usable = usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    total, longest = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    usable = usable.where(F.size("vector") == (longest or 0))
    count = max(1, -(-total * (longest or 0) * 8 // SHARD_BYTES))
    sharded = in_small_batches(usable).select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("shard"))
    shards = written(sharded.groupBy("shard").applyInArrow(_shard, "shard int, rows binary, ids binary, labels binary"), "shards")

    asked = usable.where("is_anchor").drop("is_anchor")
    limits = (F.array(F.lit(x)).alias(c) for x, c in ((float("-inf"), "low"), (float("inf"), "high")))
    best = _best(asked.select("*", *limits), shards, count - 1, positives, same_label=True)
    best = written(best.select("anchor_id", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Windows that an anchor lacks, having fewer positives, are empty.
    def limit(percent: int, empty: float) -> Column:
        ranks = F.sequence(F.lit(1), F.lit(positives))
        return F.transform(ranks, lambda r: F.coalesce(F.try_element_at("scores", r) * percent / 100, F.lit(empty)))

    scores = F.map_from_entries(F.collect_list(F.struct("rank", "positive_score"))).alias("scores")
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(scores)
    windows = windows.select("id", limit(least, float("inf")).alias("low"), limit(most, float("-inf")).alias("high"))
    found = _best(asked.join(windows, "id"), shards, count - 1, negatives, same_label=False)
    found = found.select("anchor_id", (F.col("window") + 1).alias("_positive"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(best.withColumnRenamed("rank", "_positive"), ["anchor_id", "_positive"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
