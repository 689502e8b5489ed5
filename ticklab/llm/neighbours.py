"""Approximate nearest neighbours with a navigable small-world graph for each shard.

A shard's vectors stand in a random order. Layer 0 links all of them, layer 1 the first
sixteenth, and so on, so a layer is a prefix of the order and its graph a flat array with one
row of neighbour positions for each vector. A search enters at the top and keeps the best
vectors seen on its way down.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklab.llm.tables import written

#: Distinct vectors in a shard, on average.
SHARD_ROWS = 8192

#: Links of a vector, links tried when choosing them, and vectors kept while searching.
LINKS, TRIED, KEPT = 32, 64, 128

#: Each layer holds this part of the one below.
LAYER_FACTOR = 16

QUERY_BLOCK = 512


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of a and b, which may be stacked."""
    dots = a @ np.swapaxes(b, -1, -2)
    return np.maximum((a * a).sum(-1)[..., :, None] + (b * b).sum(-1)[..., None, :] - 2 * dots, 0)


def _choose(vectors: np.ndarray, nodes: np.ndarray, tried: np.ndarray, links: int) -> np.ndarray:
    """Choose up to `links` of the vectors tried for each node (-1: none), near and in different directions.

    A vector is passed over if it lies nearer to one already chosen than to the node; places
    left free go to the nearest of those passed over.
    """
    out = np.full((len(nodes), links), -1, dtype=np.int32)
    for at in range(0, len(nodes), 256):
        node, ids = nodes[at : at + 256], tried[at : at + 256]
        away = _distances(vectors[node][:, None, :], vectors[ids])[:, 0]
        away[(ids < 0) | (ids == node[:, None])] = np.inf
        order = np.argsort(away, axis=1, kind="stable")
        ids, away = np.take_along_axis(ids, order, 1), np.take_along_axis(away, order, 1)
        repeated = np.zeros_like(ids, dtype=bool)
        by_id = np.argsort(ids, axis=1, kind="stable")
        same = np.diff(np.take_along_axis(ids, by_id, 1), axis=1) == 0
        np.put_along_axis(repeated, by_id[:, 1:], same, 1)
        away[repeated] = np.inf
        between = _distances(vectors[ids], vectors[ids])
        chosen = np.zeros_like(repeated)
        for c in range(ids.shape[1]):
            hidden = (chosen & (between[:, c] < away[:, c, None])).any(axis=1)
            chosen[:, c] = ~hidden & np.isfinite(away[:, c]) & (chosen.sum(axis=1) < links)
        rank = np.where(np.isfinite(away), np.arange(ids.shape[1]) + np.where(chosen, 0, ids.shape[1]), 1 << 20)
        order = np.argsort(rank, axis=1, kind="stable")[:, :links]
        out[at : at + 256, : order.shape[1]] = np.where(
            np.take_along_axis(rank, order, 1) < 1 << 20, np.take_along_axis(ids, order, 1), -1
        )
    return out


def link_layer(vectors: np.ndarray, links: int = LINKS, tried: int = TRIED) -> np.ndarray:
    """Neighbour positions of each vector, linked in batches that double what is there.

    The first vectors link to what little there is, however far, which keeps distant regions
    connected; later ones link to their near surroundings. Links are offered both ways.
    """
    n = len(vectors)
    graph = np.full((n, links), -1, dtype=np.int32)
    done = 0
    while done < n:
        end = min(n, max(64, 2 * done))
        fresh = np.arange(done, end)
        near = np.empty((len(fresh), min(tried, end)), dtype=np.int32)
        for at in range(0, len(fresh), 512):
            away = _distances(vectors[fresh[at : at + 512]], vectors[:end])
            near[at : at + 512] = np.argpartition(away, near.shape[1] - 1, axis=1)[:, : near.shape[1]]
        graph[fresh] = _choose(vectors, fresh, near, links)
        source, target = np.repeat(fresh, links), graph[fresh].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((((vectors[source] - vectors[target]) ** 2).sum(1), target))
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        offered = np.full((end, links), -1, dtype=np.int32)
        offered[target[place < links], place[place < links]] = source[place < links]
        changed = np.unique(target)
        if len(changed):
            graph[changed] = _choose(vectors, changed, np.concatenate((graph[changed], offered[changed]), axis=1), links)
        done = end
    return graph


def layer_sizes(n: int) -> list[int]:
    sizes = [n]
    while sizes[-1] > LAYER_FACTOR:
        sizes.append(-(-sizes[-1] // LAYER_FACTOR))
    return sizes


def _descend(vectors, graph, queries, start, kept):
    """Best-first search of one layer for all queries at once; returns positions, nearest first."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(graph) + 1), dtype=bool)
    seen[:, -1] = True
    seen[rows, start] = True
    ids = np.full((len(queries), kept), -1, dtype=np.int64)
    away = np.full((len(queries), kept), np.inf, dtype=np.float32)
    opened = np.zeros((len(queries), kept), dtype=bool)

    def take(rows, new):
        distance = ((vectors[new] - queries[rows][:, None, :]) ** 2).sum(-1)
        distance[new < 0] = np.inf
        all_ids = np.concatenate((ids[rows], new), axis=1)
        all_away = np.concatenate((away[rows], distance), axis=1)
        all_opened = np.concatenate((opened[rows], np.zeros(new.shape, dtype=bool)), axis=1)
        order = np.argsort(all_away, axis=1, kind="stable")[:, :kept]
        ids[rows], away[rows], opened[rows] = (np.take_along_axis(x, order, 1) for x in (all_ids, all_away, all_opened))

    take(rows[:, 0], start)
    while True:
        waiting = np.where(opened, np.inf, away)
        column = waiting.argmin(axis=1)
        active = np.flatnonzero(np.isfinite(waiting[rows[:, 0], column]))
        if not len(active):
            return ids
        opened[active, column[active]] = True
        new = graph[ids[active, column[active]]].astype(np.int64)
        new[seen[active[:, None], new]] = -1
        seen[active[:, None], new] = True
        take(active, new)


def search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, kept: int = KEPT) -> np.ndarray:
    """Positions of the vectors found near each query, nearest first; -1 fills short rows."""
    start = np.broadcast_to(np.arange(len(layers[-1])), (len(queries), len(layers[-1])))
    for graph in reversed(layers[1:]):
        start = _descend(vectors, graph, queries, start, LAYER_FACTOR)
        start = start[:, : min(4, len(graph))]
    return _descend(vectors, layers[0], queries, start, kept)


def _build(table: pa.Table) -> pa.Table:
    """One row with a shard's vectors, the ids of each vector's rows, and the graph."""
    ids = table["vec_id"].to_numpy()
    values = table["embedding"].combine_chunks()
    vectors = np.asarray(values.flatten().to_numpy(zero_copy_only=False), dtype=np.float32).reshape(len(ids), -1)
    distinct, node = np.unique(vectors, axis=0, return_inverse=True)
    order = np.random.default_rng(len(distinct)).permutation(len(distinct))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    distinct, node = np.ascontiguousarray(distinct[order]), place[node.ravel()]
    rows = np.lexsort((ids, node))
    layers = [link_layer(distinct[:n]) for n in layer_sizes(len(distinct))]
    return pa.table(
        {
            "shard": pa.array([table["shard"][0].as_py()], pa.int32()),
            "vectors": [distinct.tobytes()],
            "ids": [ids[rows].astype(np.int64).tobytes()],
            "counts": [np.bincount(node).astype(np.int32).tobytes()],
            "links": [np.concatenate(layers).tobytes()],
        }
    )


def _block(table: pa.Table) -> pa.Table:
    vectors = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return pa.table({"query_ids": [table["vec_id"].to_numpy().tobytes()], "queries": [np.asarray(vectors, dtype=np.float32).tobytes()]})


def _search_shards(k: int):
    def one(row):
        vectors, ids, counts, links, query_ids, queries = (np.frombuffer(row[c], kind) for c, kind in (
            ("vectors", np.float32), ("ids", np.int64), ("counts", np.int32), ("links", np.int32), ("query_ids", np.int64), ("queries", np.float32),
        ))
        vectors, queries = vectors.reshape(len(counts), -1), queries.reshape(len(query_ids), -1)
        layers = np.split(links.reshape(-1, LINKS), np.cumsum(layer_sizes(len(counts)))[:-1])
        begin = np.cumsum(counts) - counts
        found = search(vectors, layers, queries, max(KEPT, 2 * k))[:, : k + 1]
        out = []
        for query, own, nodes in zip(queries, query_ids, found):
            nodes = nodes[nodes >= 0]
            away = np.sqrt(((vectors[nodes].astype(np.float64) - query.astype(np.float64)) ** 2).sum(axis=1))
            near = np.concatenate([ids[begin[x] : begin[x] + counts[x]] for x in nodes])
            away = np.repeat(away, counts[nodes])
            other = near != own
            near, away = near[other], away[other]
            best = np.lexsort((near, away))[:k]
            out.append((np.full(len(best), own), near[best], away[best]))
        return [pa.array(np.concatenate(column)) for column in zip(*out)]

    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i].as_buffer() for c in ("vectors", "ids", "counts", "links", "query_ids", "queries")}
                yield pa.RecordBatch.from_arrays(one(row), ["query_id", "vec_id", "score"])

    return run


def build_index(embeddings: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Index all vectors (vec_id, embedding) for searches of up to k neighbours.

    Equal vectors are one node of the graph, which keeps the k + 1 smallest ids: of more
    copies, none can be among the k nearest of any query. Returns a row for each shard.
    """
    copy = Window.partitionBy("embedding").orderBy("vec_id")
    rows = embeddings.select("vec_id", "embedding", F.row_number().over(copy).alias("copy")).where(F.col("copy") <= k + 1)
    shards = max(1, round(embeddings.count() / shard_rows))
    rows = rows.select("vec_id", "embedding", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"))
    index = rows.groupBy("shard").applyInArrow(_build, "shard int, vectors binary, ids binary, counts binary, links binary")
    return written(index, "vector-index")


def _usable(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def nearest(embeddings: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The k nearest vectors of every row of embeddings (vec_id, embedding) that `queries` selects.

    Nearness is the Euclidean distance, computed in double precision for all that is
    returned; ties go to the smaller vec_id. A query's own row is no result, but copies of it
    are. Returns query_id, rank (from 1), vec_id and score; fewer than k rows if there are
    fewer candidates. Vectors that are null, zero, or hold null or non-finite components take
    no part, nor do vectors shorter than the longest ones.
    """
    usable = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    usable = usable.where(F.size("embedding") == longest)
    index = build_index(usable, k)

    asked = usable.where(queries)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    asked = asked.select("vec_id", "embedding", block).groupBy("block").applyInArrow(_block, "query_ids binary, queries binary")
    last = index.agg(F.max("shard")).first()[0] or 0
    each = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last))))
    found = each.join(index, "shard").mapInArrow(_search_shards(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
