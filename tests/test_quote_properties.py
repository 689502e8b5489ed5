"""Property: quote parsing equals a brute-force JSON reading on random poll bodies."""

import json
import string

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import quote_reference as ref
import support
from builders import frame, utc
from ticklab.operators import quotes

ASSETS = ["a", "b", "Korvane", "tessaline ", "ðx"]
WATCH = [("a", "usd", utc("2026-01-01")), ("b", "usd", utc("2026-01-01")),
         ("Korvane", "usd", utc("2026-01-01")), ("tessaline ", "usd", utc("2026-01-01")),
         ("a", "eur", utc("2026-01-01"))]

# Made-up JSON values of every kind a quote may hold.
scalar = st.one_of(
    st.integers(min_value=-10**12, max_value=10**12),
    st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False),
    st.sampled_from(["5.5", "-3", "1e3", ".5", "n/a", "NaN", " 5", "5.5.5", "", "np.float64(1.0)"]),
    st.none(),
    st.booleans(),
)
member = st.one_of(scalar, st.dictionaries(st.sampled_from(["x", "usd"]), scalar, max_size=2))
currency = st.sampled_from(["usd", "USD", "eur"])


def _object(pairs):
    """JSON text of an object, keeping repeated keys (json.dumps would merge them)."""
    return "{" + ",".join(f"{json.dumps(k)}:{v}" for k, v in pairs) + "}"


entry = st.lists(st.tuples(currency, member.map(json.dumps)), max_size=4).map(_object)
entry_or_other = st.one_of(entry, scalar.map(json.dumps))
body = st.one_of(
    st.lists(st.tuples(st.sampled_from(ASSETS), entry_or_other), max_size=5).map(_object),
    st.sampled_from(["[]", "null", '"error"', "{oops", "<html>x</html>", ""]),
    st.none(),
    st.text(alphabet=string.printable, max_size=8),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies=st.lists(body, min_size=1, max_size=12), replays=st.integers(min_value=0, max_value=3))
def test_quote_parsing_matches_brute_force(spark, bodies, replays):
    rows = [(i, utc(f"2026-05-01T00:{i:02d}:00"), b) for i, b in enumerate(bodies)]
    rows += rows[:replays]
    payloads = frame(spark, "quote_payloads", rows)
    watchlist = frame(spark, "watchlist", WATCH)
    ticks, missing, rejected = ref.parse(rows, WATCH)
    support.assert_same(quotes.quote_ticks(payloads, watchlist),
                        pd.DataFrame(ticks, columns=["id", "asset", "price_usd", "observed_at"]))
    support.assert_same(quotes.missing_quotes(payloads, watchlist),
                        pd.DataFrame(missing, columns=["poll_id", "fetched_at", "asset"]))
    support.assert_same(quotes.rejected_payloads(payloads),
                        pd.DataFrame(rejected, columns=["poll_id", "fetched_at", "body"]))
    support.assert_same(quotes.quote_flatten(payloads),
                        pd.DataFrame(ref.flatten(rows), columns=["poll_id", "fetched_at", "asset", "currency", "price"]))
