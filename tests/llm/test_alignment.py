"""Alignment against a plain reading of the whole texts. All texts are made up here."""

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ticklab.llm.alignment import align, aligned_documents, byte_level_vocabulary, combine, fragment, piece_vocabulary

TEXTS = [
    "the cat sat on the mat", "The  Cat\n\n sat \t on the mat , isn't it ? ", None, "", " ", "   two   spaces   ", "naïve café — 北京 大学。 好 　 x",
    "a piece mark ▁ in the text", "<|endoftext|> and <0x41> and <s>", "é à\x00\x85 b", "for(i=0;i<10;i++){ x[i] = 2**i; }\r\n\t  y", "🙂🙂 ok   done", "the cat sat on the mat",
]


def plain(text, a, b, a_bytes, b_bytes):
    """Groups of a text, as lists of ids, from encoding it whole."""
    if not text:
        return []
    want = (" " + text).encode()
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    sides = [[table(i) for i in x] for table, x in zip((a_bytes, b_bytes), ids)]
    if any(b"".join(s) != want for s in sides):
        return []
    ends = [np.cumsum([len(t) for t in s]).tolist() for s in sides]
    groups, group = [], ([], [])
    events = sorted([(e, 0, i) for e, i in zip(ends[0], ids[0])] + [(e, 1, i) for e, i in zip(ends[1], ids[1])])
    common = set(ends[0]) & set(ends[1])
    for end, side, i in events:
        group[side].append(i)
        if side and end in common:
            groups.append(group)
            group = ([], [])
    return groups


@pytest.fixture(scope="module")
def reader():
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    known = byte_level_vocabulary(f"{folder}/byte_bpe_50k.json")

    def a_bytes(i):
        return known.letters[known.starts[i] : known.starts[i] + known.sizes[i]].tobytes()

    def b_bytes(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    return lambda text: plain(text, a, b, a_bytes, b_bytes)


def as_text(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def long_texts():
    rng = random.Random(4)
    usable = [t for t in TEXTS if t and "▁" not in t]
    return [" ".join(rng.choice(usable) for _ in range(60)), "unspaced" * 300, " ".join(TEXTS[7:9] * 40)]


def test_groups_equal_a_plain_reading_for_any_range_size(spark, reader):
    folder = os.environ["TOKENIZER_DIR"]
    a, b = byte_level_vocabulary(f"{folder}/byte_bpe_50k.json"), piece_vocabulary(f"{folder}/piece_bpe_32k.model")
    texts = TEXTS + long_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for size in (29, 1 << 16):
        got = {r.doc_id: r for r in align(docs, a, b, size).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            groups = reader(text)
            assert got[i].groups == as_text(groups), text
            assert [tuple(x) for x in got[i].links] == [(x[-1], y[-1]) for x, y in groups]
            assert (got[i].n_a, got[i].n_b) == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups))


def test_fragments_combine_in_any_order():
    rng = np.random.default_rng(1)
    for _ in range(30):
        total = 40
        sides = []
        for _ in range(2):
            ends = np.union1d(rng.choice(np.arange(1, total), rng.integers(1, 20), replace=False), [total])
            sides.append((rng.integers(0, 100, len(ends)), ends))
        cuts = [0, *sorted(rng.choice(np.arange(1, total), 4, replace=False)), total]
        parts = []
        for lo, hi in zip(cuts, cuts[1:]):
            inside = [(ids[(ends > lo) & (ends <= hi)], ends[(ends > lo) & (ends <= hi)]) for ids, ends in sides]
            parts.append(fragment(*inside[0], *inside[1]))
        whole = fragment(*sides[0], *sides[1])
        assert reduce(combine, parts) == whole
        assert combine(parts[0], combine(combine(parts[1], parts[2]), combine(parts[3], parts[4]))) == whole


def test_documents_of_the_query(spark, reader, scratch_dir):
    texts = TEXTS + long_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    groups = [reader(t) for t in texts]
    counts = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    got = {r.doc_id: r for r in aligned_documents(spark, scratch_dir).collect()}
    assert len(got) == len(texts)
    for i, g in enumerate(groups):
        links = [(a[-1], b[-1]) for a, b in g]
        assert got[i].n_groups == got[i].n_links == len(g)
        assert got[i].count_sum == sum(counts[x] for x in links)
        assert got[i].n_best == sum(counts[x] == most[x[1]] for x in links)
        assert got[i].groups_sha256 == (hashlib.sha256(as_text(g).encode()).hexdigest() if g else "")


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert aligned_documents(spark, scratch_dir).isEmpty()
