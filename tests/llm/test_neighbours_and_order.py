"""Nearest neighbours against a full comparison, and token records read back by position."""

import base64
import glob
import os

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from ticklab.llm.neighbours import nearest
from ticklab.llm.training_order import END_OF_TEXT, PATTERN, slots, write_training_order


def exact(rows, queries, k):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float64)
    out = {}
    for q in queries:
        away = np.sqrt(((vectors - vectors[ids == q][0]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, away)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(away[i])) for i in order]
    return out


def test_recall_and_distances(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16)) * 4
    vectors = (centres[rng.integers(12, size=3000)] + rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] * 16), (9400, [float("inf")] * 16), (9500, [1.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, shard int")
    got = {}
    for r in nearest(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    want = exact(rows, range(0, 3000, 100), 10)
    assert got.keys() == want.keys()
    assert got[100] == want[100]  # copies: the smallest ids
    assert sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want) >= 0.95 * 10 * len(want)
    assert all(abs(s - np.sqrt(((vectors[q].astype(float) - vectors[i]) ** 2).sum())) < 1e-12 for q in got for i, s in got[q])
    assert nearest(frame.where("vec_id = 0"), F.lit(True)).collect() == []
    assert nearest(frame.limit(0), F.lit(True)).collect() == []


def test_slots_are_a_keyed_permutation():
    for size in (1, 2, 5, 1000, 4097):
        for key in (0, 7):
            assert sorted(slots(np.arange(size), size, key)) == list(range(size))
    assert (slots(np.arange(1000), 1000, 0) != slots(np.arange(1000), 1000, 7)).any()


def test_shards_hold_every_document_once(spark, scratch_dir):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [f"text number {i} " * (i % 40) for i in range(200)] + [None, "", "é 日本 " * 3000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, slot int").repartition(3)
    folder = f"{scratch_dir}/order"
    index = write_training_order(docs, ranks, folder, key=5, length=64, shard=50).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    files = {int(os.path.dirname(f).rpartition("=")[2]): f for f in glob.glob(f"{folder}/shard=*/part-*")}
    assert sorted(files) == list(range(-(-len(index) // 50)))
    records = np.concatenate([np.fromfile(files[s], dtype="<u2").reshape(-1, 65) for s in sorted(files)])
    assert len(records) == len(index) and not records[:, 64].any()
    vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(ranks, "rb"))}
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    for r in index:
        own = records[r.slot, :64]
        inner = [p for i, p in enumerate(np.split(own, np.flatnonzero(own == END_OF_TEXT) + 1)) if len(p) and (p[0] != END_OF_TEXT or not i)]
        assert len(inner) == len(r.doc_ids)
        for piece, doc_id in zip(inner, r.doc_ids):
            tokens = encoding.encode_ordinary(texts[doc_id]) + [END_OF_TEXT]
            assert any(tokens[i : i + len(piece)] == piece.tolist() for i in range(len(tokens)) if tokens[i] == piece[0])
    assert sum(int((r[:64] != END_OF_TEXT).sum()) for r in records) == sum(len(encoding.encode_ordinary(t or "")) for t in texts)
    assert write_training_order(docs.limit(0), ranks, f"{scratch_dir}/none").collect() == []
