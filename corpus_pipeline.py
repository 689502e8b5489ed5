"""From the documents table to token ids of clean, distinct documents.

Each stage takes all documents that the one before it kept. Every stage but the last returns
them with the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.llm.decontamination import contaminated
from ticklab.llm.languages import UNDETERMINED, fit_languages, predict_languages
from ticklab.llm.near_duplicates import near_duplicates
from ticklab.llm.sentencepiece import encode
from ticklab.llm.tables import join_ids, written

#: A document is rejected if no language has at least this share of its words.
MIN_LANGUAGE_SHARE = 0.3


#: Numbers the rows of a stage's documents, as their ids may be repeated or missing.
ROW = "_row_number"


def _numbered(docs: DataFrame) -> DataFrame:
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def _without(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """Numbered rows other than those listed by the one column of `numbers`."""
    dropped = written(numbers.toDF(ROW).distinct(), "dropped")
    return join_ids(rows, dropped, ROW, "left_anti").drop(ROW)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no recognisable language."""
    rows = _numbered(docs)
    found = predict_languages(rows.withColumn("doc_id", F.col(ROW)), fit_languages(docs))
    return _without(rows, found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < MIN_LANGUAGE_SHARE)).select("doc_id"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id."""
    rows = _numbered(docs)
    groups = written(near_duplicates(rows, id_column=ROW).select(F.col("doc_id").alias(ROW), "component_id"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias(ROW)
    kept = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first)
    return _without(rows, groups.select(ROW).join(kept.select(ROW), ROW, "left_anti"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = _numbered(docs)
    found = contaminated(rows.withColumn("doc_id", F.col(ROW)), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(rows, found.select("doc_id"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode whole documents with the model that TOKENIZER_DIR offers: doc_id and token_ids."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the written result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "documents")
    return docs
