"""Languages on held-out and code-switched text, and licence notices with small changes."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklab.llm.languages import document_languages, fit_languages, marginals, pair_marginals, predict_languages
from ticklab.llm.licenses import TEXTS, license_notices, winnow


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf01)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    right = found.where("held_out").join(docs.where("lang is not null"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    want, pairs = np.zeros((5, 3)), np.zeros((5, 3, 3))
    for begin, end in ((0, 4), (4, 5)):
        for labels in np.ndindex(*[3] * (end - begin)):
            weight = np.exp(sum(scores[begin + i, y] for i, y in enumerate(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
            for i, y in enumerate(labels):
                want[begin + i, y] += weight
                if i:
                    pairs[begin + i, labels[i - 1], y] += weight
    want /= want.sum(axis=1, keepdims=True)
    assert np.allclose(marginals(scores, moves, np.array([0, 4, 4, 5])), want)
    inner, got = pair_marginals(scores, moves, np.array([0, 4, 4, 5]))
    assert inner.tolist() == [1, 2, 3] and np.allclose(got, pairs[inner] / pairs[inner].sum(axis=(1, 2), keepdims=True))


def test_odd_texts_have_a_defined_language(spark):
    """The words are made up for the test."""
    rng = random.Random(2)
    word = {"xx": "abcdef", "yy": "uvwxyz"}
    rows = [(i, " ".join("".join(rng.choices(word[lang], k=5)) for _ in range(40)), lang, "s") for i, lang in enumerate(["xx", "yy"] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    field = fit_languages(docs)
    odd = [(1, None), (2, ""), (3, "12 !?"), (4, "ABCDE! fedcb"), (5, "uvwxy " * 30_000), (6, "abcde " * 60 + "uvwxy " * 40), (7, "日本"), (7, "日本")]
    got = [tuple(r) for r in predict_languages(spark.createDataFrame(odd, "doc_id long, text string"), field).orderBy("doc_id").collect()]
    assert got[:3] == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
    assert [r[1] for r in got[3:6]] == ["xx", "yy", "xx"] and len(got) == 8
    assert got[5][2] == pytest.approx(0.6, abs=0.05)
    none = fit_languages(docs.where("lang is null"))
    assert predict_languages(docs.limit(1), none).first().lang_pred == "und"
    assert predict_languages(docs.limit(0), field).collect() == []


def test_notices_are_found_with_their_spans(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    long_ = "permission to use copy modify and or distribute this software for any PURPOSE at all with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"
    docs = [(1, f"É words. {notice} More."), (2, "the Apache License is mentioned"), (3, long_), (4, None), (5, ""), (6, f"{notice}\n" * 2), (7, "w " * 50_000 + notice)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, license string")
    rows = license_notices(frame).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in rows] == [(1, "Apache-2.0"), (3, "ISC"), (6, "Apache-2.0"), (6, "Apache-2.0"), (7, "Apache-2.0")]
    assert docs[0][1][rows[0].start : rows[0].end] == notice[:-1]
    assert rows[1].coverage == 1.0 and rows[1].start == 0 and rows[1].end == len(long_)
    assert license_notices(frame.limit(0)).collect() == []


def test_whole_licences_are_found_and_told_apart(spark):
    notices = [
        ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
        ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
        ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ]
    known = [(name, text.rstrip(".!/>)\n")) for name, text in [*TEXTS, *notices]]
    docs = spark.createDataFrame([(i, f"Some words. {text}. More words.") for i, (_, text) in enumerate(known)], "doc_id long, text string")
    got = [tuple(r) for r in license_notices(docs).select("doc_id", "license", "coverage", "start", "end").orderBy("doc_id", "start").collect()]
    assert got == [(i, name, 1.0, 12, 12 + len(text)) for i, (name, text) in enumerate(known)]


def test_every_window_keeps_a_fingerprint():
    runs = np.random.default_rng(4).integers(0, 9, 200).astype(np.uint64)
    kept = set(winnow(runs, 4).tolist())
    assert all(kept & set(range(i, i + 4)) for i in range(197))
