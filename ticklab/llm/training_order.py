"""Token sequences written in a random training order, as shards of fixed-size records."""

from __future__ import annotations

import base64
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ticklab.llm.tables import in_small_batches, written
from ticklab.llm.words import mix
from ticklab.session import run_dir

#: How a text is split before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The id between documents, which the vocabulary leaves free.
END_OF_TEXT = 50256

#: Tokens in a sequence, and sequences in a shard.
SEQUENCE, SHARD = 2048, 4096

#: Each record ends in two zero bytes, the "line end" of Spark's text writer.
_RECORD_END = "\0\0"

_ROUNDS = 6


def slots(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of the numbers 0 to size - 1.

    A Feistel network permutes the numbers of the next even count of bits; those that fall
    outside go through it again until they are inside (cycle-walking).
    """
    half = np.uint64(max(1, (max(1, size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(key * 0x9E3779B97F4A7C15 % (1 << 64)))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def _sequences(ranks_file: str, length: int):
    """Tokenize documents and lay them end to end in sequences; each task fills its own."""

    def run(batches):
        lines = (line.split() for line in open(ranks_file, "rb"))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        task, place, held, ids = TaskContext.get().partitionId(), 0, np.zeros(0, dtype="<u2"), []
        for batch in batches:
            parts, begins, at = [held], [], len(held)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encoding.encode_to_numpy(text.as_py()) if text.is_valid else []
                if len(tokens):
                    begins.append((at, doc_id))
                    parts += [np.asarray(tokens, dtype="<u2"), np.array([END_OF_TEXT], dtype="<u2")]
                    at += len(tokens) + 1
            tokens, begins = np.concatenate(parts), [*ids, *begins]
            full = len(tokens) // length
            yield _rows(task, place, tokens[: full * length], begins, length)
            held = tokens[full * length :]
            place += full
            last = [b for b in begins if b[0] <= full * length][-1:]
            ids = [(max(0, a - full * length), d) for a, d in (last if len(held) and last else []) + [b for b in begins if b[0] > full * length]]
        if len(held):
            yield _rows(task, place, np.append(held, np.full(length - len(held), END_OF_TEXT, dtype="<u2")), ids, length)

    return run


def _rows(task: int, place: int, tokens: np.ndarray, begins: list[tuple[int, int]], length: int) -> pa.RecordBatch:
    n = len(tokens) // length
    starts = np.array([b for b, _ in begins], dtype=np.int64)
    docs = []
    for i in range(n):
        low = max(0, int(np.searchsorted(starts, i * length, side="right")) - 1)
        docs.append([d for _, d in begins[low : int(np.searchsorted(starts, (i + 1) * length))]])
    records = [tokens[i * length : (i + 1) * length].tobytes() for i in range(n)]
    return pa.RecordBatch.from_arrays(
        [pa.array([task] * n, pa.int32()), pa.array(range(place, place + n), pa.int64()), pa.array(docs, pa.list_(pa.int64())), pa.array(records, pa.binary())],
        ["task", "place", "doc_ids", "tokens"],
    )


def write_training_order(docs: DataFrame, ranks_file: str, folder: str, key: int = 0, length: int = SEQUENCE, shard: int = SHARD) -> DataFrame:
    """Tokenize documents (doc_id, text) and write them to `folder` in a random order.

    Documents are laid end to end, an end-of-text id after each, and cut into sequences of
    `length` tokens; only the last sequence of each task is filled up. A permutation with
    `key` gives every sequence its slot. Slots s * shard to (s + 1) * shard - 1 form the file
    in shard=s. A record has 2 * length + 2 bytes: little-endian 16-bit ids, then two zero
    bytes. So slot x starts at byte (x % shard) * (2 * length + 2) of its file, and a reader
    that stopped there goes on from there.

    Returns a row for each sequence: slot, shard and doc_ids, the documents it holds tokens of.
    Null and empty texts have no tokens. No documents, no files.
    """
    staged = in_small_batches(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        _sequences(ranks_file, length), "task int, place long, doc_ids array<long>, tokens binary"
    )
    staged = written(staged, "sequences")
    counts = staged.groupBy("task").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = written(counts.select("task", "n", before.alias("before")), "sequence-counts")
    size = counts.agg(F.sum("n")).first()[0] or 0

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(slots(number.to_numpy(), size, key))

    placed = staged.join(counts, "task").withColumn("slot", slot(F.col("before") + F.col("place")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / shard))
    if size:
        records = placed.select("shard", "slot", F.col("tokens").cast("string").alias("value")).repartitionByRange("shard")
        (
            records.sortWithinPartitions("shard", "slot")
            .select("shard", "value")
            .write.partitionBy("shard")
            .option("lineSep", _RECORD_END)
            .text(folder)
        )
    return placed.select("slot", "shard", "doc_ids")


def ordered_documents(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Write all documents in training order and say which slots hold them.

    The default vocabulary is byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return write_training_order(docs, ranks_file, run_dir(spark, "training-order"))
