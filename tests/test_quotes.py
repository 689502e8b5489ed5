"""Quote payloads: readability, exact keys, numbers, repeats and the brute-force reading."""

import duckdb
import pandas as pd
import pytest

import quote_reference as ref
import support
from builders import utc, write_tables
from ticklab import queries as q

WATCH = [("bitcoin", "usd", utc("2026-01-01")), ("ethereum", "usd", utc("2026-01-01")),
         ("made-up-coin", "usd", utc("2026-01-01")), ("bitcoin", "usd", utc("2026-02-01")),
         ("solana", "eur", utc("2026-01-01"))]

# Made-up poll bodies covering the readable and unreadable shapes.
BODIES = [
    (1, '{"bitcoin": {"usd": 50000.0}, "ethereum": {"usd": 3000}}'),
    (2, '{"bitcoin": {"usd": "5.5"}, "ethereum": {"usd": null}}'),
    (3, '{"bitcoin": {}, "ethereum": {"USD": 1.0}, "solana": {"usd": 2.0}}'),
    (4, '{oops'),
    (5, "[]"),
    (6, "null"),
    (7, '"error"'),
    (8, "<html>rate limited</html>"),
    (9, None),
    (10, ""),
    (11, "{}"),
    (12, '{"bitcoin": {"usd": 1.0}, "bitcoin": {"usd": 2.0}}'),
    (13, '{"\\u0062itcoin": {"usd": 1e3, "eur": -2}}'),
    (14, '{"bitcoin": {"usd": "n/a"}, "ethereum": {"usd": {"x": 1}}}'),
    (15, '{"bitcoin": {"usd": true}, "ethereum": "oops"}'),
    (16, '{"bitcoin": {"usd": 0}, "ethereum": {"usd": -1.25E-2}}'),
]


@pytest.fixture()
def polls(spark, scratch_dir):
    rows = [(pid, utc(f"2026-05-01T00:{pid:02d}:00"), body) for pid, body in BODIES]
    rows += [rows[0], rows[3]]  # replayed copies land again
    folder = write_tables(spark, scratch_dir, quote_payloads=rows, watchlist=WATCH)
    return folder, rows


def test_parse_missing_and_rejects_match_brute_force(spark, polls):
    folder, rows = polls
    ticks, missing, rejected = ref.parse(rows, WATCH)
    support.assert_same(q.quote_parse(spark, folder), pd.DataFrame(ticks, columns=["id", "asset", "price_usd", "observed_at"]))
    support.assert_same(q.missing_quotes(spark, folder), pd.DataFrame(missing, columns=["poll_id", "fetched_at", "asset"]))
    support.assert_same(q.rejected_payloads(spark, folder), pd.DataFrame(rejected, columns=["poll_id", "fetched_at", "body"]))
    support.assert_same(
        q.quote_flatten(spark, folder),
        pd.DataFrame(ref.flatten(rows), columns=["poll_id", "fetched_at", "asset", "currency", "price"]),
    )
    support.assert_same(q.quote_ingest_batch(spark, folder), pd.DataFrame(ticks, columns=["id", "asset", "price_usd", "observed_at"]))


def test_specific_shapes(spark, polls):
    folder, _ = polls
    got = {(r.id, r.asset): r.price_usd for r in q.quote_parse(spark, folder).collect()}
    assert got[(2, "bitcoin")] == 5.5
    assert got[(12, "bitcoin")] == 2.0
    assert got[(13, "bitcoin")] == 1000.0
    assert got[(16, "bitcoin")] == 0.0 and got[(16, "ethereum")] == -0.0125
    assert (3, "bitcoin") not in got and (14, "bitcoin") not in got and (15, "bitcoin") not in got
    rejected = {r.poll_id for r in q.rejected_payloads(spark, folder).collect()}
    assert rejected == {4, 5, 6, 7, 8, 9, 10}


def test_missing_counts(spark, polls):
    folder, rows = polls
    got = {r.asset: (r.readable_polls, r.missing) for r in q.missing_quote_counts(spark, folder).collect()}
    readable = 16 - 7
    assert got["made-up-coin"] == (readable, readable)
    _, missing, _ = ref.parse(rows, WATCH)
    assert got["bitcoin"] == (readable, sum(1 for m in missing if m[2] == "bitcoin"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_test_tables_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    pay = duckdb.sql(f"select poll_id, fetched_at, body from '{folder}/quote_payloads.parquet'").fetchall()
    wl = duckdb.sql(f"select asset, vs_currency, added_at from '{folder}/watchlist.parquet'").fetchall()
    ticks, missing, rejected = ref.parse(pay, wl)
    support.assert_same(q.quote_parse(spark, folder), pd.DataFrame(ticks, columns=["id", "asset", "price_usd", "observed_at"]))
    support.assert_same(q.missing_quotes(spark, folder), pd.DataFrame(missing, columns=["poll_id", "fetched_at", "asset"]))
    support.assert_same(q.rejected_payloads(spark, folder), pd.DataFrame(rejected, columns=["poll_id", "fetched_at", "body"]))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_streams_and_counts_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    pay = duckdb.sql(f"select poll_id, fetched_at, body from '{folder}/quote_payloads.parquet'").fetchall()
    wl = duckdb.sql(f"select asset, vs_currency, added_at from '{folder}/watchlist.parquet'").fetchall()
    ticks, missing, _ = ref.parse(pay, wl)
    support.assert_same(q.stream_ingest(spark, folder), pd.DataFrame(ticks, columns=["id", "asset", "price_usd", "observed_at"]))
    support.assert_same(q.stream_missing_quotes(spark, folder), pd.DataFrame(missing, columns=["poll_id", "fetched_at", "asset"]))
    readable = len({p for p, _, b in ref.polls(pay) if ref.decode(b) is not None})
    counts = {r.asset: (r.readable_polls, r.missing) for r in q.missing_quote_counts(spark, folder).collect()}
    assert counts == {a: (readable, sum(1 for m in missing if m[2] == a)) for a in ref.watched(wl)}


def test_only_a_body_that_is_one_object_is_readable(spark):
    """The damaged bodies are made up for the test."""
    from ticklab.functions.quotes import body_entries, number_value

    good = ['{}', ' {"a":{"usd":1}}\n', '{"a":{"usd":1}}']
    bad = ['{"a":{"usd":1}} x', '{"a":1}{"a":2}', '{"a":1}]', '{"a":1}}', '{"a":1},"end"', '{"a":1},{"b":2}', '[]', '', '"end"', None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(good + bad)], "i int, body string")
    readable = {r.i for r in rows.where(body_entries("body").isNotNull()).collect()}
    assert readable == set(range(len(good)))
    text = spark.createDataFrame([('"5.5"',), ('"5.5\\n"',)], "t string").selectExpr("parse_json(t) v")
    assert [r[0] for r in text.select(number_value(text.v)).collect()] == [5.5, None]
