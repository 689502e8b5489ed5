"""SentencePiece encoding and decoding of whole documents.

With a model of the BPE kind, a text's encoding is what the model's merges leave of it. Merges
never cross the start of a word, so giant documents are cut there.

With a unigram model it is the sequence of pieces with the highest sum of scores. In max-plus algebra a stretch of text is a matrix: entry (a, b) is the best sum over the pieces
from `a` characters after its start to `b` characters after its end. Giant documents are cut
into chunks whose matrices are computed side by side and combined, as their product is
associative. That fixes where a piece ends near each cut, and the parts between these places
are then encoded independently, like short documents.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from ticklab.llm.tables import in_small_batches, written
from ticklab.llm.words import mix, powers, spans, text_slices

#: Documents longer than this many characters are cut into chunks of this length.
CHUNK = 1 << 15

#: Numbers beyond the last character stand for marks in the text, and for gaps.
_SPACE, _OWN_MARK, _GAP = 0x2581, 0x110000, 0x110001
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SEEN_BITS = 1 << 22

#: Bytes of text encoded in one go; each distinct word among them is encoded once.
SLICE = 1 << 20


@dataclass
class Vocabulary:
    """Pieces of a model: hashes in order with their ids and scores; texts and byte ids by id.

    `merges` applies the merges of a BPE model to a word as it is; unigram models have none.
    """

    hashes: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    seen: np.ndarray
    longest: int
    fallback: float
    byte_ids: np.ndarray
    texts: list[bytes]
    merges: sentencepiece.SentencePieceProcessor | None

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are pieces, and the places of those in the tables."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        right = self.hashes[place] == hashes[maybe]
        return maybe[right], place[right]


def _window_hashes(sums: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    inverse = powers(len(sums), _INVERSE)
    return mix((sums[start + length] - sums[start]) * inverse[start])


def _sums(characters: np.ndarray) -> np.ndarray:
    out = np.zeros(len(characters) + 1, dtype=np.uint64)
    np.cumsum(mix(characters.astype(np.uint64) + np.uint64(1)) * powers(len(characters), _BASE), out=out[1:])
    return out


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model's pieces, and its merges if it is of the BPE kind."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(n)]
    scores = np.array([model.get_score(i) for i in range(n)])
    normal = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    byte_ids = np.zeros(256, dtype=np.int64) + model.unk_id()
    texts = [p.replace("▁", " ").encode() for p in pieces]
    for i in range(n):
        if model.is_byte(i):
            byte_ids[int(pieces[i][3:5], 16)] = i
            texts[i] = bytes([int(pieces[i][3:5], 16)])
        elif model.is_control(i):
            texts[i] = b""
    hashes = np.array([int(_window_hashes(_sums(_characters(pieces[i])), np.zeros(1, int), len(pieces[i]))[0]) for i in normal], dtype=np.uint64)
    order = np.argsort(hashes)
    seen = np.zeros(_SEEN_BITS, dtype=bool)
    seen[hashes >> np.uint64(42)] = True
    ids = np.array(normal)[order]
    return Vocabulary(hashes[order], ids, scores[ids], seen, max(len(pieces[i]) for i in normal), float(scores[normal].min()) - 10, byte_ids, texts, _merges(model))


def _merges(model: sentencepiece.SentencePieceProcessor) -> sentencepiece.SentencePieceProcessor | None:
    spec = proto.ModelProto.FromString(model.serialized_model_proto())
    if spec.trainer_spec.model_type != proto.TrainerSpec.BPE:
        return None
    spec.normalizer_spec.CopyFrom(proto.NormalizerSpec(name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False))
    return sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _marked(data: np.ndarray) -> np.ndarray:
    """Characters of a slice with spaces as piece marks.

    A mark that the text itself holds becomes a character that no piece has, so that it is
    spelt in bytes and decoding restores it.
    """
    characters = _characters(data.tobytes().decode("utf-8", "replace"))
    return np.where(characters == _SPACE, _OWN_MARK, np.where(characters == 32, _SPACE, characters))


def _edges(vocabulary: Vocabulary, characters: np.ndarray, end_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score and id of the piece of each length that ends after each character; -inf for none.

    end_of says where the stretch of each character ends; pieces don't cross that place.
    Characters that are no piece themselves are spelt in bytes, shown as negative ids.
    """
    n = len(characters)
    sums = _sums(characters)
    scores = np.full((n + 1, vocabulary.longest), -np.inf, dtype=np.float32)
    ids = np.zeros((n + 1, vocabulary.longest), dtype=np.int32)
    scores[1:, 0], ids[1:, 0] = vocabulary.fallback, -1 - characters.astype(np.int32)
    start = np.arange(n)
    for length in range(1, vocabulary.longest + 1):
        start = start[start + length <= end_of[start]]
        if not len(start):
            break
        hit, place = vocabulary.find(_window_hashes(sums, start, length))
        to = start[hit] + length
        scores[to, length - 1], ids[to, length - 1] = vocabulary.scores[place], vocabulary.ids[place]
    return scores, ids


def _best_pieces(vocabulary: Vocabulary, characters: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of each stretch of characters, and how many they are; all stretches advance together.

    Of equally good sequences, that with the longer last piece wins.
    """
    length = np.diff(bounds)
    scores, ids = _edges(vocabulary, characters, np.repeat(bounds[1:], length))
    order = np.argsort(-length, kind="stable")
    begin, length = bounds[:-1][order], length[order]
    active = np.searchsorted(-length, -np.arange(1, length[0] + 1), side="right") if len(length) else []
    best = np.zeros(len(characters) + len(order) + 1, dtype=np.float64)
    choice = np.zeros(len(characters) + 1, dtype=np.int32)
    table = begin + order
    for t, n in enumerate(active, 1):
        reach = min(t, vocabulary.longest)
        back = np.arange(reach, 0, -1)
        sums = best[(table[:n] + t)[:, None] - back] + scores[begin[:n] + t, reach - 1 :: -1]
        chosen = reach - 1 - sums.argmax(axis=1)
        best[table[:n] + t] = sums.max(axis=1)
        choice[begin[:n] + t] = chosen
    at, rows, found, counts = length.copy(), np.arange(len(order)), [], np.zeros(len(order), dtype=np.int64)
    while len(rows := rows[at[rows] > 0]):
        end = begin[rows] + at[rows]
        found.append((order[rows], counts[rows].copy(), ids[end, choice[end]]))
        counts[rows] += 1
        at[rows] -= choice[end] + 1
    total = np.zeros(len(order), dtype=np.int64)
    total[order] = counts
    pieces = np.empty(total.sum(), dtype=np.int32)
    ends = np.cumsum(total)
    for row, place, piece in found:
        pieces[ends[row] - 1 - place] = piece
    return pieces, total


def _merged_pieces(vocabulary: Vocabulary, characters: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces that a BPE model's merges make of each word, and how many they are.

    Marks that the text itself holds are words of their own, shown as negative ids.
    """
    own = characters[bounds[:-1]] == _OWN_MARK
    text = np.where(characters == _OWN_MARK, _SPACE, characters).astype(np.uint32).tobytes().decode("utf-32-le")
    edges = bounds.tolist()
    ids = vocabulary.merges.encode([text[a:b] for a, b in zip(edges, edges[1:])], num_threads=1)
    for word in np.flatnonzero(own):
        ids[word] = [-1 - _OWN_MARK]
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int32, counts.sum()), counts


def encode_slice(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts of a slice, one after another, and their number in each text.

    No piece has a mark behind another character, so words can be encoded on their own, and
    each distinct word of the slice is encoded once.
    """
    characters = _marked(data)
    bounds = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    n = len(characters)
    if not n:
        return np.zeros(0, dtype=np.int32), np.zeros(len(offsets) - 1, dtype=np.int64)
    begins = np.zeros(n, dtype=bool)
    begins[1:] = (characters[1:] == _SPACE) & (characters[:-1] != _SPACE)
    begins[1:] |= (characters[1:] == _OWN_MARK) | (characters[:-1] == _OWN_MARK)
    begins[bounds[:-1][bounds[:-1] < n]] = True
    word = np.append(np.flatnonzero(begins), n)
    length = np.diff(word)
    sums = _sums(characters)
    hashes = mix((sums[word[1:]] - sums[word[:-1]]) * powers(n + 1, _INVERSE)[word[:-1]])
    _, kept, which = np.unique(hashes, return_index=True, return_inverse=True)
    own = np.concatenate(([0], np.cumsum(length[kept])))
    pieces_of = _merged_pieces if vocabulary.merges else _best_pieces
    pieces, counts = pieces_of(vocabulary, characters[spans(word[kept], length[kept])], own)
    begin = np.cumsum(counts) - counts
    out = pieces[spans(begin[which], counts[which])]
    ends = np.concatenate(([0], np.cumsum(counts[which])))[np.searchsorted(word[:-1], bounds)]

    spelt = np.flatnonzero(out < 0)
    if len(spelt):
        units = [chr(c if c != _OWN_MARK else _SPACE).encode("utf-8", "replace") for c in (-1 - out[spelt]).tolist()]
        sizes = np.ones(len(out), dtype=np.int64)
        sizes[spelt] = [len(u) for u in units]
        places = np.concatenate(([0], np.cumsum(sizes)))
        wide = np.repeat(out, sizes)
        wide[spans(places[spelt], sizes[spelt])] = vocabulary.byte_ids[np.frombuffer(b"".join(units), np.uint8)]
        out, ends = wide, places[ends]
    return out, np.diff(ends)


def _ends_only(characters: np.ndarray, length: int, wide: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last word of a chunk, the last with what follows the chunk.

    What lies between starts and ends with a word whatever the chunk's surroundings, so it
    adds the same sum to every entry of the chunk's matrix.
    """
    begins = np.flatnonzero((characters[1:length] == _SPACE) & (characters[: length - 1] != _SPACE)) + 1
    inner = begins[begins >= wide]
    if not len(inner):
        return characters[:0], characters
    return characters[: inner[0]], characters[inner[-1] :]


def transfer_matrices(vocabulary: Vocabulary, chunks: list[np.ndarray], length: int) -> np.ndarray:
    """Max-plus matrices of chunks of `length` marked characters, each with what follows it.

    Entry (a, b) is the best sum of scores from `a` characters after the chunk's start to `b`
    after its end, less a constant, where the last piece starts inside the chunk. Chunks at the end of a document may be shorter.
    """
    wide = vocabulary.longest
    full = length + wide - 1
    parts = [_ends_only(np.concatenate((c[:full], np.full(max(0, full - len(c)), _GAP))), length, wide) for c in chunks]
    order = np.argsort([len(head) + len(tail) for head, tail in parts], kind="stable")
    out = np.empty((len(parts), wide, wide))
    for rows in np.array_split(order, -(-len(order) // 16)):
        out[rows] = _advance(vocabulary, [parts[i] for i in rows])
    return out


def _advance(vocabulary: Vocabulary, parts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Matrices of chunks given by their first and last words."""
    wide = vocabulary.longest
    size = max(len(head) + len(tail) for head, tail in parts)
    characters = np.full((len(parts), size), _GAP, dtype=np.int64)
    for row, (head, tail) in zip(characters, parts):
        row[: len(head)] = head
        row[size - len(tail) :] = tail
    length = size - wide + 1
    scores, _ = _edges(vocabulary, characters.ravel(), np.repeat(np.arange(1, len(parts) + 1) * size, size))
    scores = scores[1:].reshape(len(parts), size, wide)
    recent = np.full((len(parts), wide, wide), -np.inf)  # best sums up to 1, 2, ... characters back, by start
    out = np.full((len(parts), wide, wide), -np.inf)
    for end in range(size + 1):
        now = np.full((len(parts), wide), -np.inf)
        if end:
            steps = scores[:, end - 1].astype(np.float64)
            steps[:, : max(0, end - length)] = -np.inf
            now = (recent + steps[:, :, None]).max(axis=1)
        if end < wide:
            now[:, end] = 0
        if end >= length:
            out[:, :, end - length] = now
        recent = np.concatenate((now[:, None], recent[:, :-1]), axis=1)
    return out


def overhangs(matrices: list[np.ndarray]) -> list[int]:
    """How far the best sequence of pieces reaches over the start of each chunk of a document."""
    sums, back = [np.where(np.arange(len(matrices[0])) == 0, 0.0, -np.inf)], []
    for matrix in matrices:
        paths = sums[-1][:, None] + matrix
        back.append(paths.argmax(axis=0))
        sums.append(paths.max(axis=0))
    at, out = 0, []
    for choice in reversed(back):
        at = int(choice[at])
        out.append(at)
    return out[::-1]


def _encode(vocabulary: Vocabulary):
    def run(batches):
        for batch in batches:
            keys = batch.select(batch.schema.names[:-1])
            for row, data, offsets in text_slices(batch.column(batch.num_columns - 1), SLICE):
                pieces, counts = encode_slice(vocabulary, data, offsets)
                ids = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32), pieces.astype(np.int32))
                yield pa.RecordBatch.from_arrays([*keys.slice(row, len(counts)).columns, ids], [*keys.schema.names, "token_ids"])

    return run


def _matrices(vocabulary: Vocabulary, length: int):
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                chunks = [_marked(np.frombuffer(t.as_buffer(), np.uint8)) for t in part.column("chunk")]
                out = [m.tobytes() for m in transfer_matrices(vocabulary, chunks, length)]
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("part"), pa.array(out, pa.binary())], ["row", "part", "matrix"])

    return run


def _cuts(length: int, wide: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        starts = overhangs([np.frombuffer(m.as_buffer()).reshape(wide, wide) for m in table["matrix"]])
        cuts = [i * length + over for i, over in enumerate(starts)]
        return pa.table({"row": table["row"][:1], "cuts": pa.array([cuts], pa.list_(pa.int32()))})

    return run


def _word_cuts(giants: DataFrame, chunk: int) -> DataFrame:
    """Places at which to cut each document: its start, and the first start of a word in each later chunk that has one."""

    def cut(part):
        # From the character before the chunk up to the first space that follows another character.
        before = F.regexp_extract(F.substring("text", part * chunk, F.lit(chunk + 1)), "^ *+[^ ]++(?= )", 0)
        return F.when(part == 0, 0).when(before != "", part * chunk - 1 + F.length(before))

    parts = F.sequence(F.lit(0), F.ceil(F.length("text") / chunk).cast("int") - 1)
    return giants.select("row", F.array_compact(F.transform(parts, cut)).alias("cuts"))


def _path_cuts(giants: DataFrame, vocabulary: Vocabulary, chunk: int) -> DataFrame:
    """Places at which to cut each document: where a piece of its best sequence ends near each chunk's start."""
    parts = F.sequence(F.lit(0), F.ceil(F.length("text") / chunk).cast("int") - 1)
    chunks = giants.select("row", "text", F.explode(parts).alias("part"))
    chunks = chunks.select("row", "part", F.substring("text", F.col("part") * chunk + 1, F.lit(chunk + vocabulary.longest - 1)).alias("chunk"))
    matrices = chunks.mapInArrow(_matrices(vocabulary, chunk), "row long, part int, matrix binary")
    return matrices.groupBy("row").applyInArrow(_cuts(chunk, vocabulary.longest), "row long, cuts array<int>")


def encode(docs: DataFrame, model_file: str, chunk: int = CHUNK) -> DataFrame:
    """Encode every document (doc_id, text) whole: doc_id and token_ids, the ids that the model itself gives.

    As usual for these models, a space is put before the text. Null and empty texts have no
    ids. Characters without a piece are spelt in bytes. Other columns are ignored.
    """
    vocabulary = load_vocabulary(model_file)
    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).otherwise("")
    docs = in_small_batches(docs.select("doc_id", marked.alias("text")))
    giant = F.length("text") > chunk
    short = docs.where(~giant).mapInArrow(_encode(vocabulary), f"doc_id {kind}, token_ids array<int>")

    giants = written(docs.where(giant).withColumn("row", F.monotonically_increasing_id()), "giant-documents")
    cuts = _word_cuts(giants, chunk) if vocabulary.merges else _path_cuts(giants, vocabulary, chunk)
    cuts = written(cuts, "cuts")
    pieces = giants.join(cuts, "row").select("row", "doc_id", "text", "cuts", F.posexplode("cuts").alias("part", "cut"))
    after = F.coalesce(F.try_element_at("cuts", F.col("part") + 2), F.length("text"))
    pieces = pieces.select("row", "doc_id", "part", F.substring("text", F.col("cut") + 1, after - F.col("cut")).alias("text"))
    encoded = pieces.mapInArrow(_encode(vocabulary), f"row long, doc_id {kind}, part int, token_ids array<int>")
    whole = encoded.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("part", "token_ids"))).alias("parts"))
    return short.union(whole.select("doc_id", F.flatten("parts.token_ids")))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Turn the token_ids of every row back into text; null ids give a null text."""
    texts = load_vocabulary(model_file).texts
    letters = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes

    def run(batches):
        for batch in batches:
            column = batch.column("token_ids").fill_null([])
            ids = column.flatten().to_numpy(zero_copy_only=False)
            data = letters[spans(starts[ids], sizes[ids])]
            bounds = np.concatenate(([0], np.cumsum(sizes[ids])))[np.concatenate(([0], np.cumsum(column.value_lengths())))]
            spaced = bounds[:-1][np.diff(bounds) > 0]
            spaced = spaced[data[spaced] == 32]
            data, bounds = np.delete(data, spaced), bounds - np.searchsorted(spaced, bounds)
            text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
            try:
                text = text.cast(pa.string())
            except pa.ArrowInvalid:  # ids that spell no whole character
                text = pa.array([t.as_py().decode("utf-8", "replace") for t in text], pa.string())
            text = pc.if_else(batch.column("token_ids").is_valid(), text, None)
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "text"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, text string")


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: doc_id, token_ids, text and n_tokens.

    The default model is piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Written in between, so that no task feeds one Python worker from another.
    encoded = written(encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), model_file), "token-ids")
    return decode(encoded, model_file).withColumn("n_tokens", F.size("token_ids"))
