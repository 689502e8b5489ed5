"""SentencePiece encoding against the library, a whole-text search and exact round trips."""

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as proto

from ticklab.llm.sentencepiece import decode, encode, encoded_documents


@pytest.fixture(scope="module")
def unigram_model(tmp_path_factory):
    """A made-up unigram model: all short strings of a few letters, with random scores."""
    rng = random.Random(3)
    model = proto.ModelProto()
    model.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = True
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    kinds = proto.ModelProto.SentencePiece
    for piece, kind in (("<unk>", kinds.UNKNOWN), ("<s>", kinds.CONTROL), ("</s>", kinds.CONTROL)):
        model.pieces.add(piece=piece, score=0, type=kind)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=kinds.BYTE)
    pieces = {"▁", "a", "b", "c", "é"}
    while len(pieces) < 300:
        pieces.add(rng.choice(["", "▁"]) + "".join(rng.choice("abcé") for _ in range(rng.randrange(1, 7))))
    for piece in sorted(pieces):
        model.pieces.add(piece=piece, score=-rng.uniform(2, 14), type=kinds.NORMAL)
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.fixture(scope="module")
def made_up_texts():
    rng = random.Random(8)
    texts = ["".join(rng.choice("aaabbccé  ") for _ in range(rng.randrange(1, 400))) for _ in range(80)]
    texts += ["".join(rng.choice("abcé") for _ in range(500)), "", None, " ", "   a", "a\n\tb", "x😀y", "a", "abc" * 90]
    return texts


@pytest.mark.parametrize("chunk", [20, 64, 1 << 15])
def test_ids_equal_those_of_the_library(spark, unigram_model, made_up_texts, chunk):
    docs = spark.createDataFrame(list(enumerate(made_up_texts)), "doc_id long, text string")
    got = {r.doc_id: r.token_ids for r in encode(docs, unigram_model, chunk).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=unigram_model)
    known = {i: library.encode(text or "") for i, text in enumerate(made_up_texts)}
    total = lambda ids: sum(library.get_score(i) for i in ids)
    other = {i for i in known if got[i] != known[i]}
    assert got.keys() == known.keys() and len(other) < 5
    # Sequences of the same pieces in another order score the same up to rounding.
    assert all(sorted(got[i]) == sorted(known[i]) and total(got[i]) == pytest.approx(total(known[i])) for i in other)


@pytest.mark.parametrize("chunk", [20, 1 << 15])
def test_ids_of_a_bpe_model_equal_those_of_the_library(spark, made_up_texts, sf001, chunk):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    given = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(100).collect()]
    texts = [*made_up_texts, *given, "les amis  de l'été\x00\n x", "日本語 😀😀 text " * 9, "    return  x" * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert {r.doc_id: r.token_ids for r in encode(docs, model, chunk).collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}


def test_decoding_restores_every_text(spark, made_up_texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*made_up_texts, "a ▁ mark", "▁▁", "日本語 text", "long word " + "ab" * 400]
    docs = spark.createDataFrame([(t, i, 1) for i, t in enumerate(texts)] + [("a", 0, 2)], "text string, doc_id int, token_ids int")
    got = sorted((r.doc_id, r.text) for r in decode(encode(docs, model, 100), model).collect())
    assert got == sorted([*((i, t or "") for i, t in enumerate(texts)), (0, "a")])


def test_documents_survive_encoding_and_decoding(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert {r.doc_id: r.text for r in encoded_documents(spark, sf001).collect()} == docs


def test_empty_table(spark, unigram_model):
    assert encode(spark.createDataFrame([], "doc_id long, text string"), unigram_model).collect() == []
