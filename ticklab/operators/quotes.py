"""Quote payloads to ticks.

A poll lands as ``(poll_id, fetched_at, body)``; replays land again as exact
copies and count once. A body is readable only if it is one JSON object. For each
watched asset (distinct watchlist assets whose currency is exactly ``usd``) a
readable poll gives either a tick (``body[asset].usd`` holds a usable number) or a
missing-quote row; unreadable polls are set aside whole.

The watched list is a small configuration table. It is gathered into one array
(no larger than the rows each poll yields), attached to every poll as a scalar subquery
(computed once, no join) and looked up per poll, so unwatched entries of a large
body are never exploded into rows.

Replays are removed *after* parsing: every landed row is parsed where it lies
(no shuffle), and only the compact parsed rows (watched prices, and the body only
for unreadable polls) are shuffled to drop repeated poll ids. Bodies, the bulk of
the bytes, never cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.functions.quotes import QUOTE_CURRENCY, body_entries, number_value, quote_price
from ticklab.session import configure


def distinct_polls(payloads: DataFrame) -> DataFrame:
    """One row per poll_id (replayed copies are identical, so any copy will do)."""
    return payloads.dropDuplicates(["poll_id"])


def with_entries(polls: DataFrame) -> DataFrame:
    """Polls plus ``entries``: the body as ``map<string, variant>``, NULL if unreadable.

    Applies the session settings parsing relies on (repeated keys keep the last value).
    """
    configure(polls.sparkSession)
    return polls.withColumn("entries", body_entries("body"))


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Distinct polls whose body is not one JSON object: ``poll_id, fetched_at, body``.

    Readability is decided per landed row; only rejected rows are deduplicated.
    """
    return distinct_polls(
        with_entries(payloads).where(F.col("entries").isNull()).select("poll_id", "fetched_at", "body")
    )


def readable_polls(payloads: DataFrame) -> DataFrame:
    return with_entries(payloads).where(F.col("entries").isNotNull())


def watched_assets(watchlist: DataFrame, currency: str = QUOTE_CURRENCY) -> DataFrame:
    """Distinct watchlist assets asking for ``currency`` exactly."""
    return (
        watchlist.where(F.col("vs_currency") == F.lit(currency))
        .select("asset")
        .where(F.col("asset").isNotNull())
        .distinct()
    )


def watched_array(watchlist: DataFrame, currency: str = QUOTE_CURRENCY) -> DataFrame:
    """One row ``watched``: the sorted distinct watched assets."""
    return watched_assets(watchlist, currency).agg(F.array_sort(F.collect_set("asset")).alias("watched"))


def lookups_column(watched: str = "watched", entries: str = "entries") -> F.Column:
    """Per watched asset, ``struct(asset, price)`` looked up in the parsed body."""
    return F.transform(
        watched,
        lambda a: F.struct(
            a.alias("asset"), quote_price(F.try_element_at(F.col(entries), a)).alias("price")
        ),
    )


def watched_lookups(payloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``(poll_id, fetched_at, asset, price)`` for every readable poll and watched asset.

    ``price`` is NULL when the poll has no usable quote for the asset. Replayed
    polls are dropped on the compact lookups, not on the bodies.
    """
    # No filter on the parsed body: a filter would be pushed below the projection and
    # parse every body twice. Unreadable polls get NULL lookups, which explode to nothing.
    pairs = with_entries(payloads).withColumn("watched", watched_array(watchlist).scalar())
    compact = pairs.select(
        "poll_id",
        "fetched_at",
        F.when(F.col("entries").isNotNull(), lookups_column()).alias("lookups"),
    )
    return distinct_polls(compact).select(
        "poll_id", "fetched_at", F.explode("lookups").alias("q")
    ).select("poll_id", "fetched_at", "q.asset", "q.price")


def quote_ticks(payloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Ticks ``(id = poll_id, asset, price_usd, observed_at = fetched_at)``."""
    return watched_lookups(payloads, watchlist).where(F.col("price").isNotNull()).select(
        F.col("poll_id").alias("id"),
        "asset",
        F.col("price").alias("price_usd"),
        F.col("fetched_at").alias("observed_at"),
    )


def missing_quotes(payloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``(poll_id, fetched_at, asset)`` per readable poll and watched asset without a quote."""
    return watched_lookups(payloads, watchlist).where(F.col("price").isNull()).select(
        "poll_id", "fetched_at", "asset"
    )


def missing_quote_counts(payloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watched asset: readable polls and how many of them lacked its quote.

    Only quotes are counted; what an asset lacks is the number of readable polls less its
    quotes. A NULL asset stands for the poll itself.
    """
    polls = with_entries(payloads).withColumn("watched", watched_array(watchlist).scalar())
    quoted = F.filter(lookups_column(), lambda q: q["price"].isNotNull())["asset"]
    compact = polls.select(
        "poll_id", F.when(F.col("entries").isNotNull(), F.array_append(quoted, F.lit(None))).alias("assets")
    )
    counts = distinct_polls(compact).select(F.explode("assets").alias("asset")).groupBy("asset").agg(
        F.count(F.lit(1)).alias("n")
    )
    # One row, with an entry for each watched asset at most.
    totals = counts.agg(
        F.coalesce(F.max(F.when(F.col("asset").isNull(), F.col("n"))), F.lit(0).cast("long")).alias("readable_polls"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("asset").isNotNull(), F.struct("asset", "n")))
        ).alias("quotes"),
    ).withColumn("watched", watched_array(watchlist).scalar())
    return totals.select("readable_polls", "quotes", F.explode("watched").alias("asset")).select(
        "asset",
        "readable_polls",
        (F.col("readable_polls") - F.coalesce(F.try_element_at("quotes", "asset"), F.lit(0))).alias("missing"),
    )


QUOTE_ARRAY = "array<struct<asset:string,currency:string,price:double>>"


def quote_flatten(payloads: DataFrame) -> DataFrame:
    """Every usable number in every readable poll: one row per asset and currency."""

    def numbers(entry: F.Column) -> F.Column:
        members = F.try_variant_get(entry["value"], "$", "map<string,variant>")
        quoted = F.transform(
            F.map_entries(members),
            lambda m: F.struct(
                entry["key"].alias("asset"),
                m["key"].alias("currency"),
                number_value(m["value"]).alias("price"),
            ),
        )
        # An entry that is not an object holds no quotes.
        return F.coalesce(F.filter(quoted, lambda q: q["price"].isNotNull()), F.array().cast(QUOTE_ARRAY))

    # Unreadable polls have NULL entries and so NULL quotes (no filter: see above).
    compact = with_entries(payloads).select(
        "poll_id",
        "fetched_at",
        F.flatten(F.transform(F.map_entries("entries"), numbers)).alias("quotes"),
    )
    return distinct_polls(compact).select(
        "poll_id", "fetched_at", F.explode("quotes").alias("q")
    ).select("poll_id", "fetched_at", "q.asset", "q.currency", "q.price")


# Reference SQL (DuckDB): polls whose body is not one JSON object, once per poll.
REJECTED_PAYLOADS_SQL = """
SELECT DISTINCT ON (poll_id) poll_id, fetched_at, body FROM quote_payloads
WHERE body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'"""
