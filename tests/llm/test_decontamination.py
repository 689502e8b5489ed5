"""Greedy string tiling, and the documents in which it finds benchmark items."""

import random

import numpy as np

from ticklab.llm.decontamination import candidate_pairs, contaminated, tile


def brute_force(document, item, least):
    """Mark the longest common runs first, comparing all places."""
    d, p, tiles = list(document), list(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(d)):
            for j in range(len(p)):
                n = 0
                while i + n < len(d) and j + n < len(p) and d[i + n] == p[j + n] and d[i + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        if best[0] < least:
            return tiles
        n, i, j = best[0], -best[1], -best[2]
        d[i : i + n] = p[j : j + n] = [None] * n
        tiles.append(n)


def test_tiles_equal_those_of_a_full_comparison():
    rng = random.Random(6)
    for _ in range(60):
        item = [rng.randrange(6) for _ in range(25)]
        document = [rng.randrange(6) for _ in range(10)] + item[12:] + [9] + item[:12] + [rng.randrange(6) for _ in range(9)]
        tiles = tile(np.array(document, np.uint64), np.array(item, np.uint64), 4)
        assert [n for _, _, n in tiles][0] == brute_force(document, item, 4)[0]
        assert all(document[i : i + n] == item[j : j + n] for i, j, n in tiles)
        used = [x for i, _, n in tiles for x in range(i, i + n)]
        assert len(used) == len(set(used))


def test_reordered_and_hidden_items_are_found(spark):
    """Items and documents are made up for the test."""
    words = [f"word{i}" for i in range(30)]
    item = " ".join(words)
    moved = " ".join(words[18:] + ["between"] + words[:18])
    docs = [(1, f"before {item.upper()}, after"), (2, moved), (3, " ".join(words[:10])), (4, " ".join(reversed(words))), (5, None), (6, ""), (7, "x " * 60_000 + item), (8, "tiny item"), (9, "a tiny item here"), (1, f"before {item.upper()}, after")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in docs], "doc_id long, text string, coverage double")
    items = spark.createDataFrame([(10, item), (11, "Tiny item!"), (12, None), (13, "")], "item_id long, text string")
    rows = contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in rows) == [(1, 10, 1.0), (2, 10, 1.0), (7, 10, 1.0), (8, 11, 1.0)]
    assert next(len(r.tiles) for r in rows if r.doc_id == 2) == 2
    assert contaminated(docs.limit(0), items).collect() == [] and contaminated(docs, items.limit(0)).collect() == []


def test_short_items_unspaced_scripts_and_wide_spaces(spark):
    """Items and documents are made up for the test."""
    items = ["answer is forty two", "这座城市的历史很长", "one two three four five six seven", "yes", "is it so"]
    texts = [
        "they say the answer is forty two, of course",
        "有人说这座城市的历史很长。真的",
        "so: one\u00a0two\u2009three — four\u3000five six\u202fseven!",
        "yes and no",
        "yes",
        "the answer is forty, or two",
        "Is it, so?",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()}
    assert got == {(0, 0), (1, 1), (2, 2), (4, 3), (6, 4)}


def test_pairs_equal_those_of_tiling_everything(spark):
    rng = random.Random(9)
    common = [f"c{i}" for i in range(6)]  # a run that all items and most documents hold
    items = [[f"w{rng.randrange(12)}" for _ in range(rng.randrange(6, 30))] + common for _ in range(8)]
    docs = []
    for _ in range(40):
        item = rng.choice(items)
        cut = rng.randrange(len(item))
        docs.append([f"w{rng.randrange(12)}" for _ in range(8)] + item[cut:] + ["x"] + item[: cut - rng.randrange(9)] + common)
    as_rows = [(i, " ".join(x)) for i, x in enumerate(docs)], [(i, " ".join(x)) for i, x in enumerate(items)]
    frames = [spark.createDataFrame(rows, f"{key} long, text string") for rows, key in zip(as_rows, ("doc_id", "item_id"))]
    got = {(r.doc_id, r.item_id): r.coverage for r in contaminated(*frames).collect()}
    want = {}
    for d, document in enumerate(docs):
        for i, item in enumerate(items):
            hashes = [np.array([hash(w) & (2**63 - 1) for w in words], np.uint64) for words in (document, item)]
            covered = sum(n for _, _, n in tile(*hashes)) / len(item)
            if covered >= 0.5:
                want[d, i] = covered
    assert got == want and len(want) > 20


def test_a_run_in_all_items_and_documents_makes_no_pairs(spark):
    runs = [(i, p, 7 if p == 0 else 1000 + 100 * i + p, 20) for i in range(30) for p in range(16)]
    item_runs = spark.createDataFrame(runs, "item_id long, position long, run long, n_words long")
    seeds = spark.createDataFrame([(d, 7) for d in range(500)] + [(3, 1101), (3, 1102)], "doc_id long, run long")
    assert [tuple(r) for r in candidate_pairs(seeds, item_runs, 0.5, 5).collect()] == [(3, 1)]
