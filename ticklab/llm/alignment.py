"""Alignment of two tokenizers over whole documents.

Wherever a token of each tokenizer ends at the same byte, the text is cut, so a document falls
into groups of tokens of both kinds that spell the same bytes. The two tokens that end a group
are linked; how often they are linked in the whole corpus says how well they match.

Tokens that end within a stretch of bytes make a fragment: an open head up to the first common
end, closed groups, and an open tail after the last common end. Putting neighbouring fragments
together closes the group between them, and the order in which that is done makes no difference.
So giant documents are dealt to many tasks by byte range and put together again in a tree.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from ticklab.llm.tables import BROADCAST_IDS, in_small_batches, written
from ticklab.llm.words import spans, text_slices

#: Documents longer than this many characters are aligned in ranges of as many bytes.
RANGE = 1 << 16

#: Fragments that one task puts together.
FAN = 16

#: Bytes of text encoded in one go; each distinct word among them is encoded once.
SLICE = 1 << 21

#: Splits of a text that byte-level merges don't cross.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ASCII_SPACE = np.array([chr(b).isspace() for b in range(128)] + [False] * 128)

LINKS = "array<struct<a_id:int,b_id:int>>"


@dataclass
class Vocabulary:
    """A tokenizer as a function from words to ids, and the bytes of every id."""

    encode: Callable[[list[str]], list[list[int]]]
    letters: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def _vocabulary(encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]) -> Vocabulary:
    sizes = np.array([len(t) for t in tokens])
    return Vocabulary(encode, np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes)


@dataclass
class _Merges:
    """Byte-level BPE; made anew in each task, as it can't be sent as it is."""

    ranks: dict[bytes, int]

    def __call__(self, words: list[str]) -> list[list[int]]:
        if not hasattr(self, "encoding"):
            self.encoding = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return list(map(self.encoding.encode_ordinary, words))

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}


@dataclass
class _Pieces:
    model: sentencepiece.SentencePieceProcessor

    def __call__(self, words: list[str]) -> list[list[int]]:
        return self.model.encode(words, num_threads=1)


def byte_level_vocabulary(tokenizer_file: str) -> Vocabulary:
    """A byte-level BPE tokenizer (tokenizer.json) that splits texts by the usual pattern.

    Its tokens must be numbered in the order of its merges. Special tokens in a text are plain text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = json.load(file)["model"]
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"tokens of {tokenizer_file} aren't numbered in the order of its merges")
    # Such vocabularies write printable bytes as themselves and number the others from 256.
    shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in model["vocab"].items()}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return _vocabulary(_Merges(ranks), tokens)


def piece_vocabulary(model_file: str) -> Vocabulary:
    """A SentencePiece model that leaves texts as they are but for the space it puts before them."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    spec = proto.ModelProto.FromString(model.serialized_model_proto())
    # The space is part of the first word here.
    spec.normalizer_spec.add_dummy_prefix = False
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return _vocabulary(_Pieces(sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())), tokens)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of texts, and spaces that no white space precedes: there, both kinds of tokenizers begin a token.

    All texts begin with a space. A few characters that only share their first bytes with white
    space count as such.
    """
    at = np.flatnonzero(data == 32)
    one, two, three = (data[np.maximum(at - back, 0)] for back in (1, 2, 3))
    first = (one < 0x80) & ~_ASCII_SPACE[one]
    wide = np.flatnonzero(one >= 0x80)
    one, two, three = one[wide], two[wide], three[wide]
    space = (two == 0xC2) & ((one == 0x85) | (one == 0xA0))
    for lead, second in ((0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80)):
        space |= (three == lead) & (two == second)
    first[wide] = ~space
    first[np.searchsorted(at, offsets[:-1][np.diff(offsets) > 0])] = True
    return at[first]


@dataclass
class Tokens:
    """Tokens of consecutive texts: ids, the bytes after which they end, and where each text's begin."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass
class Encoded:
    """Texts as sequences of distinct words. Word w of them all is word `which[w]` and begins at `starts[w]`.

    `bounds` delimits the words of each text, and `tokens` holds those of the distinct words, one
    word after another. Texts that some tokenizer alters are not `spelt` and have no words.
    """

    which: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    spelt: np.ndarray
    tokens: list[Tokens]


def encode_words(vocabularies: tuple[Vocabulary, ...], data: np.ndarray, offsets: np.ndarray) -> Encoded:
    """Encode each distinct word of a slice by each vocabulary."""
    starts = word_starts(data, offsets)
    edges = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, edges, pa.py_buffer(data)]).dictionary_encode()
    which, words = words.indices.to_numpy(), words.dictionary
    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    letters, begins = np.frombuffer(words.buffers()[2] or b"", np.uint8), np.cumsum(lengths) - lengths
    texts = words.to_pylist()
    right = np.ones(len(texts), dtype=bool)
    tokens = []
    for vocabulary in vocabularies:
        lists = vocabulary.encode(texts) if texts else []
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.fromiter(chain.from_iterable(lists), np.int32, counts.sum())
        bounds = np.concatenate(([0], np.cumsum(counts)))
        ends = np.cumsum(vocabulary.sizes[ids])
        edges = np.concatenate(([0], ends))[bounds]
        right &= np.diff(edges) == lengths
        same = np.flatnonzero(right)
        spelt = vocabulary.letters[spans(vocabulary.starts[ids], vocabulary.sizes[ids])]
        wrong = spelt[spans(edges[same], lengths[same])] != letters[spans(begins[same], lengths[same])]
        right[same[np.searchsorted(np.cumsum(lengths[same]), np.flatnonzero(wrong), side="right")]] = False
        tokens.append(Tokens(ids, ends + np.repeat(begins - edges[:-1], counts), bounds))
    bounds = np.searchsorted(starts, offsets)
    spelt = np.ones(len(offsets) - 1, dtype=bool)
    if not right.all():
        text = np.repeat(np.arange(len(spelt)), np.diff(bounds))
        spelt[text[~right[which]]] = False
        kept = spelt[text]
        which, starts, bounds = which[kept], starts[kept], np.concatenate(([0], np.cumsum(kept)))[bounds]
        for t in tokens:  # words that are altered have no tokens
            counts = np.where(right, np.diff(t.bounds), 0)
            good = np.repeat(right, np.diff(t.bounds))
            t.ids, t.ends, t.bounds = t.ids[good], t.ends[good], np.concatenate(([0], np.cumsum(counts)))
    return Encoded(which, starts, bounds, spelt, tokens)


def _numbers(n: int, kept: dict[int, tuple] = {}) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers below n in digits, each followed by a comma."""
    if n not in kept:
        texts = [b"%d," % i for i in range(n)]
        sizes = np.array([len(t) for t in texts])
        kept[n] = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes
    return kept[n]


def write_groups(a: np.ndarray, a_last: np.ndarray, b: np.ndarray, b_last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups as text, like ``12,7|903;5|44,8;``, and where each ends. The last flags mark the ends of groups."""
    a_after = np.append(np.flatnonzero(a_last) + 1, len(a))
    b_after = np.concatenate(([0], np.flatnonzero(b_last) + 1))
    a_place = np.arange(len(a)) + b_after[np.cumsum(a_last) - a_last]
    b_place = np.arange(len(b)) + a_after[np.cumsum(b_last) - b_last]
    ids = np.empty(len(a) + len(b), dtype=np.int64)
    ids[a_place], ids[b_place] = a, b
    digits, starts, sizes = _numbers(1 << max(16, int(ids.max(initial=0)).bit_length()))
    out = digits[spans(starts[ids], sizes[ids])]
    ends = np.cumsum(sizes[ids])
    out[ends[a_place[a_last]] - 1] = ord("|")
    out[ends[b_place[b_last]] - 1] = ord(";")
    return out, ends[b_place[b_last]]


def _common(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens end where one of the other kind does."""
    if not len(a_ends) or not len(b_ends):
        return np.zeros(len(a_ends), dtype=bool), np.zeros(len(b_ends), dtype=bool)
    first, last = min(a_ends[0], b_ends[0]), max(a_ends[-1], b_ends[-1])
    ends = np.zeros((2, last - first + 1), dtype=bool)
    ends[0, a_ends - first] = ends[1, b_ends - first] = True
    return ends[1, a_ends - first], ends[0, b_ends - first]


def _link_lists(a: np.ndarray, b: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    pairs = pa.StructArray.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32())], ["a_id", "b_id"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pairs)


def _align(vocabularies: tuple[Vocabulary, ...]):
    """Align whole texts: the last column of each batch, beside which the others are kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.select(batch.schema.names[:-1])
            for row, data, offsets in text_slices(batch.column(batch.num_columns - 1), SLICE):
                # Words begin and end with common ends, so each distinct one is aligned once.
                words = encode_words(vocabularies, data, offsets)
                a, b = words.tokens
                a_last, b_last = _common(a.ends, b.ends)
                text, ends = write_groups(a.ids, a_last, b.ids, b_last)
                groups = np.concatenate(([0], np.cumsum(b_last)))[b.bounds]
                bounds = np.concatenate(([0], ends))[groups]

                def per_text(bounds: np.ndarray) -> np.ndarray:
                    """Where what the distinct words have from `bounds` on ends in each text, if laid out."""
                    return np.concatenate(([0], np.cumsum(np.diff(bounds)[words.which])))[words.bounds]

                text = text[spans(bounds[words.which], np.diff(bounds)[words.which])]
                links = spans(groups[words.which], np.diff(groups)[words.which])
                bounds = per_text(bounds)
                final = bounds[1:][np.diff(bounds) > 0] - 1
                text, bounds = np.delete(text, final), bounds - np.searchsorted(final, bounds)
                strings = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text))
                columns = [pa.array(np.diff(per_text(t.bounds))) for t in (a, b)]
                columns += [strings, _link_lists(a.ids[a_last][links], b.ids[b_last][links], per_text(groups))]
                part = keys.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, "n_a", "n_b", "groups", "links"])

    return run


# --- fragments of giant documents ---------------------------------------------------------


@dataclass(frozen=True)
class Fragment:
    """Tokens that end within a stretch of bytes.

    ``head_a`` and ``head_b`` reach up to the first common end. If there is none, ``closed`` is
    false and they are all there is. ``groups`` and ``links`` hold what lies between the common
    ends, without the link of the head; the tail is what follows the last one.
    """

    closed: bool
    head_a: list[int]
    head_b: list[int]
    groups: str
    links: list[dict[str, int]]
    tail_a: list[int]
    tail_b: list[int]
    n_a: int
    n_b: int
    spelt: bool


_LIST = pa.list_(pa.int32())
FRAGMENT = pa.schema(
    [("row", pa.int64()), ("place", pa.int64()), ("closed", pa.bool_()), ("head_a", _LIST), ("head_b", _LIST), ("groups", pa.string()),
     ("links", pa.list_(pa.struct([("a_id", pa.int32()), ("b_id", pa.int32())]))), ("tail_a", _LIST), ("tail_b", _LIST),
     ("n_a", pa.int64()), ("n_b", pa.int64()), ("spelt", pa.bool_())]
)
FRAGMENT_COLUMNS = (
    "row long, place long, closed boolean, head_a array<int>, head_b array<int>, groups string, "
    f"links {LINKS}, tail_a array<int>, tail_b array<int>, n_a long, n_b long, spelt boolean"
)


def fragment(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, spelt: bool = True) -> Fragment:
    """The fragment of the tokens that end within a stretch of bytes."""
    a_last, b_last = _common(a_ends, b_ends)
    if not a_last.any():
        return Fragment(False, a.tolist(), b.tolist(), "", [], [], [], len(a), len(b), spelt)
    a_cut, b_cut = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
    inner_a, inner_b = slice(a_cut[0], a_cut[-1]), slice(b_cut[0], b_cut[-1])
    text, _ = write_groups(a[inner_a], a_last[inner_a], b[inner_b], b_last[inner_b])
    links = [{"a_id": int(x), "b_id": int(y)} for x, y in zip(a[a_cut[1:] - 1], b[b_cut[1:] - 1])]
    head, tail = (a[: a_cut[0]].tolist(), b[: b_cut[0]].tolist()), (a[a_cut[-1] :].tolist(), b[b_cut[-1] :].tolist())
    return Fragment(True, *head, text.tobytes().decode().rstrip(";"), links, *tail, len(a), len(b), spelt)


def _group(a: list[int], b: list[int]) -> str:
    return f"{','.join(map(str, a))}|{','.join(map(str, b))}"


def combine(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring stretches. This is associative."""
    totals = {"n_a": left.n_a + right.n_a, "n_b": left.n_b + right.n_b, "spelt": left.spelt and right.spelt}
    if not left.closed:
        return replace(right, head_a=left.head_a + right.head_a, head_b=left.head_b + right.head_b, **totals)
    between = left.tail_a + right.head_a, left.tail_b + right.head_b
    if not right.closed:
        return replace(left, tail_a=between[0], tail_b=between[1], **totals)
    groups = ";".join(filter(None, (left.groups, _group(*between), right.groups)))
    links = [*left.links, {"a_id": between[0][-1], "b_id": between[1][-1]}, *right.links]
    return Fragment(True, left.head_a, left.head_b, groups, links, right.tail_a, right.tail_b, **totals)


def _row(row: int, place: int, value: Fragment) -> pa.Table:
    return pa.Table.from_pylist([{"row": row, "place": place, **vars(value)}], FRAGMENT)


def _laid_out(words: Encoded, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Ids and ends of all tokens of a single text in its order."""
    counts = np.diff(tokens.bounds)[words.which]
    at = spans(tokens.bounds[words.which], counts)
    return tokens.ids[at], np.cumsum(np.diff(tokens.ends, prepend=0)[at])


def _deal(vocabularies: tuple[Vocabulary, ...], size: int):
    """Tokenize pieces of documents and deal their tokens to the byte ranges that they end in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row, start = batch.column("row")[i].as_py(), batch.column("start")[i].as_py()
                data = np.frombuffer(batch.column("text")[i].as_buffer(), np.uint8)
                words = encode_words(vocabularies, data, np.array([0, len(data)]))
                tokens = [_laid_out(words, t) for t in words.tokens]
                out = {"row": [], "place": [], "spelt": [], "a": [], "a_ends": [], "b": [], "b_ends": []}
                for place in range(start // size, (start + len(data) - 1) // size + 1):
                    out["row"].append(row)
                    out["place"].append(place)
                    out["spelt"].append(bool(words.spelt[0]))
                    for name, (ids, ends) in zip("ab", tokens):
                        here = (ends + start - 1) // size == place
                        out[name].append(ids[here])
                        out[f"{name}_ends"].append(ends[here] + start)
                yield pa.RecordBatch.from_pydict(out, _DEALT)

    return run


_DEALT = pa.schema(
    [("row", pa.int64()), ("place", pa.int64()), ("spelt", pa.bool_()), ("a", pa.list_(pa.int64())), ("a_ends", pa.list_(pa.int64())),
     ("b", pa.list_(pa.int64())), ("b_ends", pa.list_(pa.int64()))]
)


def _range_fragment(table: pa.Table) -> pa.Table:
    """One fragment from all tokens that end within a byte range."""
    sides = []
    for name in "ab":
        ids, ends = (table[c].combine_chunks().flatten().to_numpy() for c in (name, f"{name}_ends"))
        order = np.argsort(ends)
        sides += [ids[order], ends[order]]
    return _row(table["row"][0].as_py(), table["place"][0].as_py(), fragment(*sides, spelt=all(table["spelt"].to_pylist())))


def _combined(table: pa.Table) -> pa.Table:
    """One fragment from up to FAN neighbouring ones."""
    rows = table.sort_by("place").to_pylist()
    parts = [Fragment(**{k: v for k, v in r.items() if k not in ("row", "place")}) for r in rows]
    return _row(rows[0]["row"], rows[0]["place"] // FAN, reduce(combine, parts))


def _pieces(giants: DataFrame, size: int) -> DataFrame:
    """Giant texts cut at the first word start of every `size` characters that hold one: row, start (in bytes), text."""

    def cut(part):
        # From the character before the chunk up to the first space that follows no white space.
        before = F.regexp_extract(F.substring("text", part * size, F.lit(size + 1)), r"(?sU)^.*?\S(?= )", 0)
        return F.when(part == 0, 0).when(before != "", part * size - 1 + F.length(before))

    parts = F.sequence(F.lit(0), F.ceil(F.length("text") / size).cast("int") - 1)
    cuts = giants.withColumn("cuts", F.array_compact(F.transform(parts, cut)))
    after = F.concat(F.slice("cuts", F.lit(2), F.size("cuts")), F.array(F.length("text")))
    texts = F.transform(F.arrays_zip("cuts", after.alias("after")), lambda c: F.substring("text", c["cuts"] + 1, c["after"] - c["cuts"]))
    sizes = F.transform("texts", lambda t: F.octet_length(t).cast("long"))
    starts = F.aggregate(sizes, F.array(F.lit(0).cast("long")), lambda all, n: F.array_append(all, F.element_at(all, -1) + n))
    pieces = cuts.select("row", texts.alias("texts")).select("row", "texts", starts.alias("starts"))
    return pieces.select("row", F.posexplode("texts").alias("part", "text"), "starts").select("row", F.get("starts", "part").alias("start"), "text")


def _align_giants(giants: DataFrame, vocabularies: tuple[Vocabulary, ...], size: int) -> DataFrame:
    """row, n_a, n_b, groups and links of written documents (row, text), by way of fragments."""
    dealt = _pieces(giants, size).mapInArrow(
        _deal(vocabularies, size), "row long, place long, spelt boolean, a array<long>, a_ends array<long>, b array<long>, b_ends array<long>"
    )
    fragments = written(dealt.groupBy("row", "place").applyInArrow(_range_fragment, FRAGMENT_COLUMNS), "fragments")
    while fragments.agg(F.max("place")).first()[0]:
        node = F.floor(F.col("place") / FAN).alias("node")
        fragments = written(fragments.groupBy("row", node).applyInArrow(_combined, FRAGMENT_COLUMNS), "fragments")
    # A document starts and ends with a common end, so its head is a group and its tail is empty.
    first = F.concat_ws("|", F.concat_ws(",", F.col("head_a").cast("array<string>")), F.concat_ws(",", F.col("head_b").cast("array<string>")))
    link = F.struct(F.element_at("head_a", -1).alias("a_id"), F.element_at("head_b", -1).alias("b_id"))
    groups = F.concat_ws(";", first, F.when(F.col("groups") != "", F.col("groups")))
    return fragments.select(
        "row",
        *[F.when(F.col("spelt"), F.col(c)).otherwise(0).alias(c) for c in ("n_a", "n_b")],
        F.when(F.col("spelt"), groups).otherwise("").alias("groups"),
        F.when(F.col("spelt"), F.concat(F.array(link), "links")).otherwise(F.array().cast(LINKS)).alias("links"),
    )


def align(docs: DataFrame, a: Vocabulary, b: Vocabulary, size: int = RANGE) -> DataFrame:
    """Align the tokens of every document (doc_id, text), with a space put before the text.

    Returns doc_id, the numbers of tokens n_a and n_b, ``groups`` as text (like ``12,7|903;5|44,8``,
    ids of `a` before the bar) and ``links``, the pairs of ids that end each group. Null and empty
    texts, and texts that a tokenizer doesn't spell as they are, have no tokens. Repeated rows
    are kept, and other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    spaced = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).otherwise("")
    docs = in_small_batches(docs.select("doc_id", spaced.alias("text")))
    giant = F.length("text") > size
    short = docs.where(~giant).mapInArrow(_align((a, b)), f"doc_id {kind}, n_a long, n_b long, groups string, links {LINKS}")
    giants = written(docs.where(giant).withColumn("row", F.monotonically_increasing_id()), "giant-documents")
    aligned = _align_giants(giants.select("row", "text"), (a, b), size)
    return short.union(giants.select("row", "doc_id").join(aligned, "row").drop("row"))


def pair_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: a_id, b_id, n, and whether no id of `a` is linked with b_id more often."""
    counts = links.groupBy("a_id", "b_id").agg(F.count("*").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b_id")))


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Per document, how its tokens by byte_bpe_50k.json and piece_bpe_32k.model align.

    n_links counts its links, n_best those that are the most frequent of their piece in the
    corpus, and count_sum adds up how often each link occurs there. groups_sha256 is the digest of
    its groups. The tokenizers lie in the folder that TOKENIZER_DIR names unless another is given.
    """
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    a, b = byte_level_vocabulary(f"{folder}/byte_bpe_50k.json"), piece_vocabulary(f"{folder}/piece_bpe_32k.model")
    aligned = align(spark.read.parquet(f"{tables_dir}/documents.parquet"), a, b)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    # Written, as the links serve twice; the groups themselves aren't kept.
    aligned = written(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "links", digest.alias("groups_sha256")), "aligned")
    links = aligned.select("row", F.inline("links"))
    pairs = written(pair_counts(links), "pairs")
    pairs = F.broadcast(pairs) if pairs.count() <= BROADCAST_IDS else pairs
    scores = links.join(pairs, ["a_id", "b_id"]).groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    n_links = F.size("links").cast("long")
    zero = F.lit(0).cast("long")
    return aligned.withColumn("n_links", n_links).drop("links").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )
