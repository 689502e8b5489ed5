"""Language of each document, from a conditional random field over its words.

Every word gets a score for each language from its letters: n-grams, which at the ends of
the word are its affixes, and the word itself, the learned lexicon. Learned transitions tie
neighbouring words together, so that single foreign or ambiguous words follow their
surroundings while longer passages in another language are recognised as such.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklab.llm.tables import in_small_batches, written
from ticklab.llm.words import PUNCTUATION, find_words, spans, text_slices

#: The field is fitted on this many documents of each language at most, and on a run of
#: this many words of each.
SAMPLE_DOCUMENTS, SAMPLE_WORDS = 800, 120

#: Result for texts without a letter.
UNDETERMINED = "und"

_NGRAMS = (2, 3, 4)
_NGRAM_WEIGHTS, _WORD_WEIGHTS = 1 << 16, 1 << 17
_SEQUENCE, _MEAN_RUN = 64, 24

#: Words held at a time while predicting.
_GROUP_WORDS = 1_500_000

_SEPARATORS = PUNCTUATION.copy()
_SEPARATORS[ord("0") : ord("9") + 1] = True


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all words of a slice, where each word's features begin, and each text's words.

    Every text must end in a separator. A word's n-grams include the space on either side.
    """
    words = find_words(data, offsets, _SEPARATORS)
    padded = np.concatenate(([32], np.where(_SEPARATORS[data], 32, data), [32] * max(_NGRAMS))).astype(np.uint32)
    length = words.end - words.start
    counts = np.stack([np.maximum(length + 3 - n, 1) for n in _NGRAMS] + [np.ones_like(length)], axis=1)
    begins = np.concatenate(([0], np.cumsum(counts.sum(axis=1))))
    out = np.empty(begins[-1], dtype=np.int32)
    place = begins[:-1].copy()
    for column, n in enumerate(_NGRAMS):
        at, to = spans(words.start, counts[:, column]), spans(place, counts[:, column])
        code = np.full(len(at), n, dtype=np.uint32)
        for i in range(n):
            code = (code ^ padded[at + i]) * np.uint32(0x01000193)
            code ^= code >> np.uint32(15)
        out[to] = code & np.uint32(_NGRAM_WEIGHTS - 1)
        place += counts[:, column]
    out[place] = _NGRAM_WEIGHTS + (words.hashes & np.uint64(_WORD_WEIGHTS - 1)).astype(np.int32)
    return out, begins, words.bounds


@dataclass
class Field:
    """Weights of a fitted field: features x languages, and languages x languages."""

    languages: list[str]
    emission: np.ndarray
    transition: np.ndarray


def forward_backward(scores: np.ndarray, transition: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of each language for each word, by the words up to it and by those after it.

    Sequences are runs of rows of `scores`, delimited by `bounds`, and advance together.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = bounds[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    potential = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transition)
    forward = potential.copy()
    state = None
    for t in range(steps):
        rows = begins[: active[t]] + t
        if t:
            state = (state[: active[t]] @ move) * potential[rows]
        else:
            state = potential[rows]
        state /= state.sum(axis=1, keepdims=True)
        forward[rows] = state
    backward = np.ones_like(forward)
    back = np.ones((len(lengths), scores.shape[1]), dtype=scores.dtype)
    for t in range(steps - 2, -1, -1):
        n = active[t + 1]
        rows = begins[:n] + t + 1
        state = (potential[rows] * back[:n]) @ move.T
        back[:n] = state / state.sum(axis=1, keepdims=True)
        backward[rows - 1] = back[:n]
    return forward, backward


def marginals(scores: np.ndarray, transition: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Probability of each language for each word, given all words of its sequence."""
    forward, backward = forward_backward(scores, transition, bounds)
    forward *= backward
    return forward / forward.sum(axis=1, keepdims=True)


def pair_marginals(scores: np.ndarray, transition: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that follow another one of their sequence, and the probability of each pair of languages there."""
    forward, backward = forward_backward(scores, transition, bounds)
    inner = np.setdiff1d(np.arange(len(scores)), bounds[:-1])
    after = np.exp(scores[inner] - scores[inner].max(axis=1, keepdims=True)) * backward[inner]
    pairs = forward[inner - 1][:, :, None] * np.exp(transition)[None] * after[:, None, :]
    return inner, pairs / pairs.sum(axis=(1, 2), keepdims=True)


def _fit(texts: list[str], labels: list[str], epochs: int = 4, batch: int = 96, rate: float = 0.15) -> Field:
    """Fit a field on runs of words in known languages, spliced into mixed sequences."""
    languages = sorted(set(labels))
    k = len(languages)
    features, begins, bounds = [], [np.zeros(1, dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
    for _, data, offsets in text_slices(pa.array([t + " " for t in texts], pa.string())):
        f, b, words = word_features(data, offsets)
        features.append(f)
        begins.append(b[1:] + begins[-1][-1])
        bounds.append(words[1:] + bounds[-1][-1])
    features, begins, bounds = (np.concatenate(x) if x else np.zeros(0, int) for x in (features, begins, bounds))
    truth = np.repeat(np.searchsorted(languages, labels), np.diff(bounds)) if k else np.zeros(0, int)
    emission = np.zeros((_NGRAM_WEIGHTS + _WORD_WEIGHTS, k), dtype=np.float32)
    transition = np.zeros((k, k), dtype=np.float32)
    usable = np.flatnonzero(np.diff(bounds))
    if k < 2 or not len(usable):
        return Field(languages, emission, transition)

    random = np.random.default_rng(0)
    by_language = [usable[truth[bounds[usable]] == i] for i in range(k)]
    by_language = [rows for rows in by_language if len(rows)]
    seen_e, seen_t = np.full_like(emission, 1e-2), np.full_like(transition, 1e-2)
    rows_of = np.arange(batch + 1) * _SEQUENCE
    for _ in range(max(1, epochs * len(truth) // (batch * _SEQUENCE))):
        words = np.empty(0, dtype=np.int64)
        pieces, filled = [], 0
        while filled < batch * _SEQUENCE:
            text = random.choice(by_language[random.integers(len(by_language))])
            start = random.integers(bounds[text], bounds[text + 1])
            run = np.arange(start, min(bounds[text + 1], start + random.geometric(1 / _MEAN_RUN)))
            pieces.append(run)
            filled += len(run)
        words = np.concatenate(pieces)[: batch * _SEQUENCE]
        counts = begins[words + 1] - begins[words]
        own = features[spans(begins[words], counts)]
        scores = np.add.reduceat(emission[own], np.cumsum(counts) - counts)
        expected = marginals(scores, transition, rows_of)
        wanted = np.eye(k, dtype=np.float32)[truth[words]]
        error = np.repeat(wanted - expected, counts, axis=0)
        step = np.stack([np.bincount(own, weights=error[:, i], minlength=len(emission)) for i in range(k)], axis=1) / batch
        step -= 1e-4 * emission
        seen_e += step**2
        emission += (rate * step / np.sqrt(seen_e)).astype(np.float32)
        inner, pairs = pair_marginals(scores, transition, rows_of)
        step = (wanted[inner - 1].T @ wanted[inner] - pairs.sum(axis=0)) / batch
        seen_t += step**2
        transition += (rate * step / np.sqrt(seen_t)).astype(np.float32)
    return Field(languages, emission, transition)


def fit_languages(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, words: int = SAMPLE_WORDS) -> Field:
    """Fit a field on labelled documents (doc_id, text, lang).

    It learns from `documents` documents of each language, chosen by a hash of doc_id, and
    from `words` words of each, from a random place. Rows with a null lang or text don't count.
    """
    labelled = labelled.where("lang is not null and text is not null")
    # Hashes are spread evenly, so the lowest ones of a language lie within twice their share
    # of all values; only those are ranked. There are as few counts as languages.
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    low = F.xxhash64("doc_id") / 2.0**64 + 0.5 <= 2.0 * documents / F.col("n")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ranked = labelled.select("doc_id", "lang").join(F.broadcast(counts), "lang").where(low)
    ids = ranked.select("doc_id", place.alias("place")).where(F.col("place") <= documents)
    chosen = labelled.join(F.broadcast(written(ids.select("doc_id").distinct(), "sample")), "doc_id", "left_semi")
    parts = F.split(F.lower("text"), r"\s+")
    start = F.pmod(F.xxhash64("doc_id", "lang"), F.greatest(F.size("parts") - words, F.lit(0)) + 1).cast("int") + 1
    rows = (
        chosen.select("doc_id", "lang", parts.alias("parts"))
        .select("lang", F.array_join(F.slice("parts", start, words), " ").alias("text"))
        .orderBy("lang", "text")
        .collect()
    )
    return _fit([r.text for r in rows], [r.lang for r in rows])


def _predict(field: Field):
    k = len(field.languages)

    def finish(held, ids):
        scores = np.concatenate([s for s, _ in held])
        counts = np.concatenate([c for _, c in held])
        bounds = np.concatenate(([0], np.cumsum(counts)))
        shares = np.zeros((len(counts), k))
        full = counts > 0
        if full.any():
            shares[full] = np.add.reduceat(marginals(scores, field.transition, bounds), bounds[:-1][full]) / counts[full, None]
        shares[~full] = 1 / k
        best = shares.argmax(axis=1)
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(ids), pa.array(np.array(field.languages, dtype=object)[best], pa.string()), pa.array(np.clip(shares.max(axis=1), 0, 1))],
            ["doc_id", "lang_pred", "score"],
        )

    def run(batches):
        held, ids, n = [], [], 0
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                features, begins, bounds = word_features(data, offsets)
                scores = np.zeros((len(begins) - 1, k), dtype=np.float32)
                if len(scores):
                    scores = np.add.reduceat(field.emission[features], begins[:-1])
                held.append((scores, np.diff(bounds)))
                ids.append(batch.column(0).slice(row, len(offsets) - 1))
                n += len(scores)
                if n >= _GROUP_WORDS:
                    yield finish(held, ids)
                    held, ids, n = [], [], 0
        if held:
            yield finish(held, ids)

    return run


def predict_languages(docs: DataFrame, field: Field) -> DataFrame:
    """Predict the language of every document (doc_id, text) from its whole text.

    Returns doc_id, lang_pred and score, the average share of that language over all words.
    A null text, or one without a letter, is `und` with a score of 0, as is every text if
    the field has learnt no language.
    """
    if not field.languages:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    told = in_small_batches(docs.where(letters).select("doc_id", F.concat(F.lower("text"), F.lit(" ")).alias("text")))
    told = told.mapInArrow(_predict(field), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
    return told.union(docs.where(~letters).select("doc_id", F.lit(UNDETERMINED), F.lit(0.0)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents, having learnt from three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
