"""Benchmark passages in documents, found by greedy string tiling.

Tiling covers a benchmark item with the longest runs of words it has in common with a
document, each word used once. As tiles may stand in any order, a passage whose sentences
were moved about is still covered.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklab.llm.tables import in_small_batches, join_ids, written
from ticklab.llm.words import PUNCTUATION, find_words, shingle_hashes, text_slices

#: Shortest tile, in words.
MIN_MATCH = 5

#: Items of fewer words say too little to be looked for within longer texts.
SHORTEST_ITEM = 3

#: Scripts without spaces between words; each of their characters counts as a word.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"

#: Characters beyond ASCII that are no letters, digits or marks: white space, punctuation and signs.
_WIDE_SEPARATORS = r"[^\x00-\x7F\p{L}\p{N}\p{M}]+"

#: Part of an item's words that tiles must cover for the document to count as contaminated.
COVERAGE = 0.5

#: Bits of the table that tells which runs of words can belong to an item. With millions of
#: items it fills up and lets more runs through to the join, which settles them exactly.
FILTER_BITS = 1 << 23

_MULTIPLIER = np.uint64(0x2127599BF4325C37)


def _runs(batches, sizes: list[int], wanted: np.ndarray | None):
    """Rows (id, position, run, n_words) for the word runs of each text, or for those in the filter.

    A text with fewer words than a size has one run of that size, all of its words.
    """
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            words = find_words(data, offsets, PUNCTUATION)
            for size in sizes:
                runs, first = shingle_hashes(words, size)
                if wanted is not None:
                    bit = runs % np.uint64(FILTER_BITS)
                    hit = wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
                    runs, first = runs[hit], first[hit]
                text = words.text[first]
                columns = [
                    batch.column(0).take(pa.array(text + row)),
                    pa.array(first - words.bounds[text]),
                    pa.array(runs.view(np.int64)),
                    pa.array(np.diff(words.bounds)[text]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "position", "run", "n_words"])


def _filter(runs: DataFrame) -> np.ndarray:
    """A bit for each hash value that occurs; at most FILTER_BITS / 32 rows reach the driver."""
    bit = F.pmod(F.conv(F.hex("run"), 16, 10).cast("decimal(20)"), F.lit(FILTER_BITS)).cast("int")
    rows = (
        runs.select(bit.alias("bit"))
        .groupBy(F.shiftright("bit", 5).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit & 31)")).alias("bits"))
        .collect()
    )
    out = np.zeros(FILTER_BITS // 32, dtype="<u4")
    for row in rows:
        out[row["at"]] = row["bits"]
    return out.view(np.uint8)


def _window_hashes(words: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Karp-Rabin hashes of all windows of `size` free words, and where those begin."""
    if len(words) < size:
        return words[:0], np.zeros(0, dtype=np.int64)
    hashes = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        hashes = hashes * _MULTIPLIER + words[i : len(words) - size + 1 + i]
    taken = np.concatenate(([0], np.cumsum(~free)))
    start = np.flatnonzero(taken[size:] == taken[:-size])
    return hashes[start], start


def tile(document: np.ndarray, item: np.ndarray, min_match: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """Cover an item with runs of a document: tiles (document position, item position, length).

    Both are arrays of word hashes. Each round marks the longest runs of words that both
    have unmarked, from left to right and without overlap, until none of `min_match` words
    is left. Windows of `min_match` words that match are found by their Karp-Rabin hash and
    lengthened word by word.
    """
    free_d, free_i = np.ones(len(document), dtype=bool), np.ones(len(item), dtype=bool)
    tiles: list[tuple[int, int, int]] = []
    while True:
        hashes, at = _window_hashes(item, free_i, min_match)
        places: dict[int, list[int]] = {}
        for h, j in zip(hashes.tolist(), at.tolist()):
            places.setdefault(h, []).append(j)
        hashes, at = _window_hashes(document, free_d, min_match)
        hit = np.isin(hashes, np.fromiter(places, np.uint64, len(places)))
        longest, found, seen = min_match, [], {}
        for h, i in zip(hashes[hit].tolist(), at[hit].tolist()):
            for j in places[h]:
                if seen.get(i - j, -1) > i:
                    continue
                n = min_match
                while i + n < len(document) and j + n < len(item) and free_d[i + n] and free_i[j + n] and document[i + n] == item[j + n]:
                    n += 1
                seen[i - j] = i + n - min_match + 1
                if n > longest:
                    longest, found = n, []
                if n == longest:
                    found.append((i, j))
        if not found:
            return tiles
        for i, j in found:
            if free_d[i : i + longest].all() and free_i[j : j + longest].all():
                free_d[i : i + longest] = free_i[j : j + longest] = False
                tiles.append((i, j, longest))


def _word_hashes(text: pa.Scalar) -> np.ndarray:
    _, data, offsets = next(text_slices(pa.array([text.as_py()], pa.string())))
    return find_words(data, offsets, PUNCTUATION).hashes


def _tile_pairs(min_match: int):
    def run(batches):
        for batch in batches:
            out = []
            for document, item in zip(batch.column("text"), batch.column("item_text")):
                words = _word_hashes(item)
                tiles = tile(_word_hashes(document), words, min(min_match, max(1, len(words))))
                covered = sum(n for _, _, n in tiles) / max(1, len(words))
                out.append((covered, [{"doc_word": i, "item_word": j, "words": n} for i, j, n in sorted(tiles)]))
            kind = pa.list_(pa.struct([("doc_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array([c for c, _ in out], pa.float64()), pa.array([t for _, t in out], kind)],
                ["doc_id", "item_id", "coverage", "tiles"],
            )

    return run


def _normal(frame: DataFrame, key: str) -> DataFrame:
    """id and text in lower case, in which spaces part all words."""
    text = F.regexp_replace(F.regexp_replace(F.lower("text"), _WIDE_SEPARATORS, " "), f"({_UNSPACED})", " $1 ")
    return frame.select(F.col(key).cast("long").alias("id"), text.alias("text")).where("id is not null")


def candidate_pairs(seeds: DataFrame, item_runs: DataFrame, coverage: float, min_match: int) -> DataFrame:
    """Pairs (doc_id, item_id) with enough runs in common for tiles to reach the coverage.

    seeds holds the runs of documents (doc_id, run), item_runs those of items (item_id, position,
    run, n_words). If a document must share t of an item's n runs, it shares one of the n - t + 1
    rarest. So documents and items meet on rare runs only, and the other runs, however common, are
    counted just for the pairs found.
    """
    needed = F.greatest(F.lit(1), F.ceil(F.col("n_words") * coverage / min_match))
    item = Window.partitionBy("item_id")
    known = item_runs.join(seeds.groupBy("run").agg(F.count("*").alias("documents")), "run", "left")
    rarest = F.row_number().over(item.orderBy(F.col("documents").asc_nulls_first(), "position"))
    ranked = known.select("item_id", "run", "documents", rarest.alias("rarest"), (F.count("*").over(item) - needed + 1).alias("enough"))
    rare = ranked.where((F.col("rarest") <= F.col("enough")) & F.col("documents").isNotNull()).select("item_id", "run").distinct()
    found = seeds.join(rare, "run").select("doc_id", "item_id").distinct()
    shared = found.join(item_runs, "item_id").join(seeds, ["doc_id", "run"], "left_semi")
    counts = shared.groupBy("doc_id", "item_id").agg(F.count("*").alias("shared"), F.first(needed).alias("needed"))
    return counts.where("shared >= needed").select("doc_id", "item_id")


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    coverage: float = COVERAGE,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Find documents that hold benchmark items, whole or cut up and reordered.

    docs has doc_id and text, benchmark item_id and text. Words are runs of letters and
    digits in lower case, and single characters in scripts without spaces; punctuation and white
    space don't count. Returns a row for each document and item of which tiles of `min_match` words
    or more cover at least the part `coverage`: doc_id, item_id, coverage and tiles (positions and
    lengths in words).

    An item of fewer than `min_match` words is found where all of it stands in one piece, one of
    fewer than SHORTEST_ITEM only in documents that consist of just its words. Null and empty
    texts match nothing. Rows that repeat an id with the same text count once; rows with a null id
    are left out.
    """
    texts, items = in_small_batches(_normal(docs, "doc_id")), _normal(benchmark, "item_id").distinct()
    schema = "id long, position long, run long, n_words long"
    item_runs = written(items.mapInArrow(lambda b: _runs(b, [min_match], None), schema), "item-runs")
    short = item_runs.where(F.col("n_words").between(SHORTEST_ITEM, min_match - 1)).select("n_words").distinct()
    sizes = [min_match, *(r["n_words"] for r in short.collect())]
    wanted = _filter(item_runs)
    seeds = texts.mapInArrow(lambda b: _runs(b, sizes, wanted), schema).select(F.col("id").alias("doc_id"), "run")
    seeds = written(seeds.distinct(), "seeds")
    pairs = written(candidate_pairs(seeds, item_runs.withColumnRenamed("id", "item_id"), coverage, min_match), "candidate-pairs")
    ids = written(pairs.select(F.col("doc_id").alias("id")).distinct(), "candidate-documents")
    hit = join_ids(texts, ids, "id", "left_semi").distinct().withColumnRenamed("id", "doc_id")
    both = pairs.join(hit, "doc_id").join(items.select(F.col("id").alias("item_id"), F.col("text").alias("item_text")), "item_id")
    return both.mapInArrow(
        _tile_pairs(min_match),
        "doc_id long, item_id long, coverage double, tiles array<struct<doc_word: long, item_word: long, words: long>>",
    ).where(F.col("coverage") >= coverage)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its tiles."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated(docs, benchmark)
