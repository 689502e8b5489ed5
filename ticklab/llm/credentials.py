"""Secrets in texts: known forms, and values that stand where credentials stand and are hard to guess.

The known forms are found by patterns. Beside them, whatever a text calls a password, key or
login is a candidate, and the number of guesses that it would take decides: `changeme`,
`<password>` or `2024-01-01` are no secrets. A value is cut into words, dates, repeats, keyboard
walks and single characters such that the product of their guesses is least. Words are guessed
in the order of how common they are in the corpus itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklab.llm.tables import in_small_batches, written

ASSIGN, ACCESS, HEX, GUESS = "assign", "access", "hex", "guess"
KINDS = (ASSIGN, ACCESS, HEX, GUESS)

#: Known forms. An assigned value counts from 8 characters.
_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_DIGITS = re.compile(r"[0-9a-f]{32,}")

#: Words that say that a credential follows, in the languages of the corpora this was made for.
_CREDENTIAL = (
    r"(?:pass(?:word|wd|phrase|code|wort)?|pwd|secret|token|credentials?|login|kennwort|contraseña|clave|mot de passe"
    r"|(?:api|access|private|secret)[ _-]?key)"
)
_CONTEXT = re.compile(
    rf"""{_CREDENTIAL}["'`]?\s{{0,3}}(?::=|=>|[:=])\s{{0,3}}(?:"([^"\n]+)"|'([^'\n]+)'|`([^`\n]+)`|([^\s"'`]+))"""
    rf"""|{_CREDENTIAL}\s(?:is|was|ist|war|est|es)\s(?:"([^"\n]+)"|'([^'\n]+)'|`([^`\n]+)`)"""
    r"""|://[^\s/:@]+:([^\s/@]+)@""",
    re.IGNORECASE,
)
_CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "credential", "login", "kennwort", "contraseña", "clave", "key", "://")

#: Values that take at least 10 to this power guesses are secrets.
HARD_TO_GUESS = 8.0

#: A guesser tries this many of the most common words.
DICTIONARY_WORDS = 1 << 16
LONGEST_WORD = 24

#: Keys of a keyboard, each row half a key further right than the one above it.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_KEYS = {c: (row, 2 * i + row) for row, keys in enumerate(_KEY_ROWS) for i, c in enumerate(keys)}

#: Characters written for letters.
_LETTERS = str.maketrans("4@3015$7", "aaeoisst")

_YEAR = re.compile(r"(?:19|20)\d\d")
_DATE = re.compile(
    r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d"
)


def _step(a: str, b: str) -> tuple[int, int] | None:
    """The move from one key to a neighbouring one, or from a character to the next or the previous one."""
    if a in _KEYS and b in _KEYS:
        down, right = _KEYS[b][0] - _KEYS[a][0], _KEYS[b][1] - _KEYS[a][1]
        if abs(down) <= 1 and abs(right) <= 2 and (down or right):
            return down, right
    return (9, ord(b) - ord(a)) if abs(ord(b) - ord(a)) == 1 else None


def _casings(word: str) -> float:
    """Ways (log 10) to write a word with as many capitals as it has."""
    capitals = sum(c.isupper() for c in word)
    if not capitals:
        return 0.0
    if capitals == len(word) or (capitals == 1 and word[0].isupper()):
        return math.log10(2)
    return math.log10(sum(math.comb(len(word), k) for k in range(1, min(capitals, len(word) - capitals) + 1)) + 1)


def guessable_spans(value: str, ranks: dict[str, int]) -> Iterator[tuple[int, int, float, str]]:
    """Spans of a value that a guesser may try as one: start, end, guesses (log 10) and kind, by end.

    `ranks` numbers the known words from 1, the most common first.
    """
    low = value.lower() if len(value.lower()) == len(value) else value
    plain = low.translate(_LETTERS)
    dates: dict[int, list[int]] = {}
    for start in range(len(value)):
        for pattern in (_YEAR, _DATE):
            if date := pattern.match(value, start):
                dates.setdefault(date.end(), []).append(start)
    same = [0] * (LONGEST_WORD + 1)  # characters up to here that equal those `period` places before
    walk, turns, last = 0, 0, None
    for end in range(1, len(value) + 1):
        yield end - 1, end, 1.0, "character"
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            if rank := ranks.get(plain[start:end]):
                swaps = sum(a != b for a, b in zip(low[start:end], plain[start:end]))
                yield start, end, math.log10(rank) + _casings(value[start:end]) + swaps * math.log10(2), "word"
        for start in dates.get(end, ()):
            yield start, end, math.log10(365 * 100 if end - start > 4 else 100), "date"
        for period in range(1, min(end, LONGEST_WORD + 1)):
            same[period] = same[period] + 1 if value[end - 1] == value[end - 1 - period] else 0
            if times := same[period] // period:
                yield end - times * period, end, math.log10(times + 1), "repeat"
        step = _step(low[end - 2], low[end - 1]) if end > 1 else None
        if step is None:
            walk, turns, last = end - 1, 0, None
        else:
            turns, last = turns + (step != last), step
            if end - walk >= 3:
                yield walk, end, math.log10(len(_KEYS) * (end - walk)) + (turns - 1) * math.log10(6), "walk"


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """The least number of guesses (log 10) over all ways to cut a value into guessable spans."""
    best = [0.0] + [math.inf] * len(value)
    for start, end, cost, _ in guessable_spans(value, ranks):
        best[end] = min(best[end], best[start] + cost)
    return best[-1]


def known_forms(text: str) -> list[tuple[int, int, str]]:
    """Assigned secrets, access keys and long runs of hexadecimal digits: start, end and kind."""
    found = [(m.start(), m.end(), HEX) for m in _HEX_DIGITS.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), m.end(), ACCESS) for m in _ACCESS_KEY.finditer(text)]
    low = text.lower()
    if any(w in low for w in _ASSIGNED_WORDS):
        found += [(m.start(), m.end(), ASSIGN) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 8]
    return found


def hard_values(text: str, ranks: dict[str, int], known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Values in the place of credentials that are hard to guess and don't lie within a known form."""
    low = text.lower()
    if not any(w in low for w in _CONTEXT_WORDS):
        return []
    found = []
    for m in _CONTEXT.finditer(text):
        group = m.lastindex
        value = m[group] if group in (1, 2, 3, 5, 6, 7) else m[group].rstrip(".,;:!?)]}>")
        start, end = m.start(group), m.start(group) + len(value)
        if value and not any(a <= start and end <= b for a, b, _ in known) and guess_cost(value, ranks) >= HARD_TO_GUESS:
            found.append((start, end, GUESS))
    return found


def common_words(docs: DataFrame, words: int = DICTIONARY_WORDS) -> dict[str, int]:
    """The most common words of all texts with their ranks from 1; ties by spelling.

    There are `words` at most: of equally common words, either all are taken or none. Words directly
    behind a colon or an equals sign don't count, as they may be values.
    """
    word = r"""(?<![\p{L}\p{N}_@$]|[:=]|[:=]["' ]|[:=] ["'])\p{L}{3,24}(?![\p{L}\p{N}_@$])"""
    found = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(word), F.lit(0))).alias("word"))
    counts = written(found.groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    # One row for each number of occurrences: few, however many words there are.
    taken = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("words", F.sum("words").over(Window.orderBy(F.desc("n"))))
    least = taken.where(F.col("words") <= words).agg(F.min("n")).first()[0]
    top = counts.where(F.col("n") >= F.lit(least)).orderBy(F.desc("n"), "word")
    return {r["word"]: i for i, r in enumerate(top.collect(), 1)}


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def find_secrets(docs: DataFrame, ranks: dict[str, int] | None = None) -> DataFrame:
    """Every document's secrets: doc_id and spans (start, end, kind), in code points, by start, then as KINDS lists them.

    Kinds are `assign`, `access`, `hex` and, for hard values in the place of credentials, `guess`.
    `ranks` are the guessable words, by default the most common ones of the documents. Null
    and empty texts have no spans; repeated rows are kept, and other columns are ignored.
    """
    ranks = common_words(docs) if ranks is None else ranks
    words = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        for batch in batches:
            out = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                known = known_forms(text)
                spans = sorted(known + hard_values(text, words.value, known), key=lambda s: (s[0], KINDS.index(s[2])))
                out.append([{"start": a, "end": b, "kind": kind} for a, b, kind in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, _SPANS)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = in_small_batches(docs.select("doc_id", "text"))
    return texts.mapInArrow(run, f"doc_id {kind}, spans array<struct<start:int,end:int,kind:string>>")


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many secrets of each known form it holds, a digest of their spans, and all spans.

    Spans are written as kind:start:end and joined by commas.
    """
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = joined(F.filter("spans", lambda s: s["kind"] != GUESS))
    return found.select("doc_id", count(ASSIGN), count(ACCESS), count(HEX), F.sha2(known, 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
