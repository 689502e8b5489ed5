"""Near-duplicate groups against a comparison of all pairs of sets."""

import random
import re

import pytest

from ticklab.llm.near_duplicates import near_duplicate_documents, near_duplicates


def brute_force(rows, size, percent=80):
    """Group rows (doc_id, text) by comparing all pairs of distinct shingle sets."""
    groups = {}
    for doc_id, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        runs = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        groups.setdefault(frozenset(runs) if runs else doc_id, []).append(doc_id)
    sets = [(min(ids), runs) for runs, ids in groups.items() if isinstance(runs, frozenset)]
    parent = {node: node for node, _ in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            both = len(x & y)
            if 100 * both >= percent * (len(x) + len(y) - both):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    out = {}
    for runs, ids in groups.items():
        for doc_id in ids:
            full = isinstance(runs, frozenset)
            out[doc_id] = (len(runs) if full else 0, root(min(ids)) if full else doc_id)
    return out


def as_dict(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


@pytest.fixture(scope="module")
def made_up_texts():
    """Made-up texts: a large group of edited copies, chains of copies, and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    original = [rng.choice(words) for _ in range(120)]
    texts = []
    for _ in range(150):
        copy = list(original)
        for _ in range(rng.randrange(0, 9)):
            copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
        texts.append(" ".join(copy))
    chain = [rng.choice(words) for _ in range(200)]
    for i in range(12):
        chain[i * 15] = f"step{i}"
        texts.append("\t".join(chain))
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 90))) for _ in range(60)]
    texts += ["", None, " \n ", "one", "ONE", "one two", "one two three four five", "É a b c d e", "é a b c d e", "x" * 50_000]
    texts += ["same text for many rows here"] * 30
    rng.shuffle(texts)
    return [(i * 3, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, made_up_texts, size):
    docs = spark.createDataFrame(made_up_texts, "doc_id long, text string").repartition(5)
    assert as_dict(near_duplicates(docs, shingle_words=size)) == brute_force(made_up_texts, size)


def test_crowded_buckets_are_compared_in_blocks(spark, made_up_texts, monkeypatch):
    monkeypatch.setattr("ticklab.llm.near_duplicates.BLOCK", 7)
    docs = spark.createDataFrame(made_up_texts, "doc_id long, text string")
    assert as_dict(near_duplicates(docs, shingle_words=4)) == brute_force(made_up_texts, 4)


def test_groups_of_the_documents_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = near_duplicate_documents(spark, sf001)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert as_dict(got) == brute_force(rows, 4)


def test_empty_table_and_extra_columns(spark):
    docs = spark.createDataFrame([], "text string, doc_id long, component_id string, keys int")
    assert near_duplicates(docs).collect() == []
    docs = spark.createDataFrame([("a b", 4, "x", 1), ("a b", None, "y", 2)], docs.schema)
    rows = sorted(near_duplicates(docs).collect(), key=lambda r: r.doc_id or 0)
    assert [tuple(r) for r in rows] == [(None, 1, 4, False), (4, 1, 4, True)]
