"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.llm.components import connected_components
from ticklab.llm.tables import in_small_batches, join_ids, written
from ticklab.llm.words import find_words, mix, shingle_hashes, text_slices

#: A pair of similarity 0.8 misses every band with a probability of (1 - 0.8 ** 4) ** 28, below one in two million.
BANDS, BAND_ROWS = 28, 4

#: Documents of a crowded bucket that are compared in one go.
BLOCK = 512


def circulant_minhash(elements: np.ndarray, begins: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash signatures, one row per set, from two permutations of the 32-bit numbers.

    The first permutation scatters the elements. The second, shifted by one place for each
    coordinate, orders them, and the smallest value of a set is its coordinate. `begins`
    says where each set starts; no set is empty.
    """
    scattered = elements.astype(np.uint32) * np.uint32(0x9E3779B1)
    scattered ^= scattered >> np.uint32(16)
    out = np.empty((len(begins), coordinates), dtype=np.uint32)
    for shift in range(coordinates):
        x = scattered - np.uint32(shift)
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        out[:, shift] = np.minimum.reduceat(x, begins)
    return out


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.empty((len(signatures), bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(signatures), band, dtype=np.uint64)
        for column in range(band * rows, (band + 1) * rows):
            key = mix(key + signatures[:, column])
        keys[:, band] = key
    return keys.view(np.int64)


def _text_sets(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For each slice of texts, its first row and each text's sorted distinct shingles."""
    for row, data, offsets in text_slices(column):
        words = find_words(data, offsets)
        hashes, first = shingle_hashes(words, size)
        bounds = np.searchsorted(first, words.bounds)
        sets = []
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            values = np.sort(hashes[begin:end])
            if len(values) > 1:
                values = values[np.concatenate(([True], values[1:] != values[:-1]))]
            sets.append(values)
        yield row, sets


def _signatures(size: int, bands: int, rows: int):
    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for row, sets in _text_sets(batch.column(1), size):
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                full = sizes > 0
                values = np.concatenate(sets)
                begins = (np.cumsum(sizes) - sizes)[full]
                print_a, print_b = np.zeros((2, len(sets)), dtype=np.uint64)
                keys = np.zeros((0, bands), dtype=np.int64)
                if len(values):
                    print_a[full] = np.add.reduceat(mix(values), begins)
                    print_b[full] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), begins)
                    keys = band_keys(circulant_minhash(values >> np.uint64(32), begins, bands * rows), bands, rows)
                offsets = np.concatenate(([0], np.cumsum(full * bands))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(row, len(sets)),
                        pa.array(sizes),
                        pa.array(print_a.view(np.int64)),
                        pa.array(print_b.view(np.int64)),
                        pa.ListArray.from_arrays(offsets, keys.ravel()),
                    ],
                    ["doc_id", "n_shingles", "print_a", "print_b", "keys"],
                )

    return run


def _sets(size: int):
    def run(batches):
        for batch in batches:
            for row, sets in _text_sets(batch.column(1), size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["node", "shingles"],
                )

    return run


def _as_similar(shared, size_a, size_b, percent: int):
    return 100 * shared >= percent * (size_a + size_b - shared)


def link_block(nodes: np.ndarray, labels: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all documents of a block that are similar, directly or by way of others.

    Equal labels mark documents already known to be joined. Every other pair is settled by
    its exact similarity, except where the documents have meanwhile been joined through
    others, or where one has too few shingles in common with the whole block.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, word, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[word] > 1
    owner, word = owner[common], word[common]
    shared = np.bincount(owner, minlength=len(sets))
    able = 100 * shared >= percent * sizes
    bounds = np.searchsorted(owner, np.arange(len(sets) + 1))
    labels, links = labels.copy(), []
    marked = np.zeros(len(count), dtype=bool)
    for i in np.flatnonzero(able):
        others = able & (labels != labels[i])
        if not others.any():
            continue
        own = word[bounds[i] : bounds[i + 1]]
        marked[own] = True
        both = np.bincount(owner[marked[word]], minlength=len(sets))
        marked[own] = False
        for j in np.flatnonzero(others & _as_similar(both, sizes[i], sizes, percent)):
            if labels[j] != labels[i]:
                links.append((int(nodes[i]), int(nodes[j])))
                labels[labels == labels[j]] = labels[i]
    return links


def _link_blocks(percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
        table = table.take(first)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        links = link_block(nodes, table["label"].to_numpy(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def _star_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between bucket members and the centre of their bucket, by exact similarity."""
    pairs = members.where("node <> centre").select("centre", "node").distinct()
    both = pairs.join(sets, "node").join(sets.select(F.col("node").alias("centre"), F.col("shingles").alias("others")), "centre")

    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles"), batch.column("others")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                keep.append(bool(_as_similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent)))
            yield batch.select(["node", "centre"]).filter(pa.array(keep, pa.bool_()))

    return both.select("node", "centre", "shingles", "others").mapInArrow(run, "node long, centre long")


def _open_blocks(members: DataFrame, components: DataFrame) -> DataFrame:
    """Bucket members whose similarity is not settled yet, dealt into blocks.

    The members joined with the centre need no comparing among themselves. Each block of
    the members apart from it meets each block of the joined ones and each other block of
    those apart. Buckets with the same members count once.
    """
    label = F.coalesce("component", "node")
    labelled = members.join(components, "node", "left").select("key", "node", "centre", label.alias("label"))
    of_centre = components.select(F.col("node").alias("centre"), F.col("component").alias("main"))
    labelled = labelled.join(of_centre, "centre", "left").withColumn("apart", F.col("label") != F.coalesce("main", "centre"))
    labelled = written(labelled.select("key", "node", "label", "apart"), "bucket-members")
    open_ = (
        labelled.groupBy("key")
        .agg(
            F.count("*").alias("n"),
            F.count_if("apart").alias("n_apart"),
            F.sum(F.xxhash64("node").cast("decimal(20)")).alias("who"),
        )
        .where("n_apart > 0 and n > 2")
        .groupBy("n", "n_apart", "who")
        .agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("n_apart") / BLOCK).cast("int").alias("far"), F.ceil((F.col("n") - F.col("n_apart")) / BLOCK).cast("int").alias("near"))
    )
    rows = labelled.join(written(open_, "open-buckets"), "key")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), F.when(F.col("apart"), F.col("far")).otherwise(F.col("near"))).cast("int"))
    meets = F.when(
        F.col("apart"),
        F.concat(
            F.transform(F.sequence(F.lit(0), F.col("near") - 1), lambda j: F.struct(F.col("own").alias("x"), j.alias("y"))),
            F.transform(
                F.filter(F.sequence(F.lit(0), F.col("far") - 1), lambda j: j != F.col("own")),
                lambda j: F.struct(F.greatest("own", j).alias("x"), (-1 - F.least("own", j)).alias("y")),
            ),
        ),
    ).otherwise(F.transform(F.sequence(F.lit(0), F.col("far") - 1), lambda j: F.struct(j.alias("x"), F.col("own").alias("y"))))
    return rows.select("key", "node", "label", F.explode(meets).alias("block")).select("key", "block.x", "block.y", "node", "label")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents that are similar, directly or by way of others.

    A document is the set of its runs of `shingle_words` words, where words stand between
    white space and A-Z count as a-z; a shorter text is one run, and an empty or null text
    has none and is similar to nothing. Two documents are linked if their sets' Jaccard
    similarity is `percent` / 100 or more.

    Returns a row for each row of docs: doc_id, n_shingles (size of the set), component_id
    (smallest id that links lead to) and kept (whether that is the row's own id). Rows that
    repeat an id are grouped like any others. Ids are 64-bit integers; a row with a null id
    belongs to its copies' group and is not kept. Other columns of docs are ignored.

    Equal sets are merged first, so any number of exact copies costs one row. Documents
    that share a band of their signatures form a bucket. Its members are compared with one
    of them, the centre, and only those not joined with it are compared further, in blocks.
    """
    texts = in_small_batches(docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")))
    signed = written(
        texts.mapInArrow(
            _signatures(shingle_words, bands, band_rows),
            "doc_id long, n_shingles long, print_a long, print_b long, keys array<long>",
        ),
        "signatures",
    )
    same = ["n_shingles", "print_a", "print_b"]
    distinct = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same, "keys").agg(F.min("doc_id").alias("node"))
    distinct = written(distinct, "distinct-sets")

    rows = distinct.select("node", F.explode("keys").alias("key"))
    order = F.col("node").bitwiseXOR(F.lit(0x2545F4914F6CDD1D))
    buckets = rows.groupBy("key").agg(F.count("*").alias("n"), F.min(order).alias("least")).where("n > 1")
    buckets = written(buckets.select("key", F.col("least").bitwiseXOR(F.lit(0x2545F4914F6CDD1D)).alias("centre")), "buckets")
    members = written(rows.join(buckets, "key"), "members")

    nodes = written(members.select(F.col("node").alias("doc_id")).distinct(), "candidates")
    sets = written(join_ids(texts, nodes, "doc_id", "left_semi").mapInArrow(_sets(shingle_words), "node long, shingles binary"), "sets")

    links = written(_star_links(members, sets, percent), "star-links")
    blocks = _open_blocks(members, connected_components(links)).join(sets, "node")
    more = blocks.groupBy("key", "x", "y").applyInArrow(_link_blocks(percent), "a long, b long")
    components = connected_components(links.toDF("a", "b").union(more))

    groups = distinct.join(components, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return (
        signed.drop("keys")
        .join(groups, same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on runs of four words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4)
