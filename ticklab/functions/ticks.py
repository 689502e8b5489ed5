"""Column expressions for ticks: time text, validity, labels and UTC days.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
are shared by batch and streaming jobs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four layouts that denote a tick time, all UTC:
#   2026-05-04T10:00:00.123456+00:00
#   2026-05-04T10:00:00+00:00
#   2026-05-04T10:00:00
#   2026-05-04 10:00:00
TICK_TIME_LAYOUT = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(T\d{2}:\d{2}:\d{2}\.\d{6}\+00:00"
    r"|T\d{2}:\d{2}:\d{2}\+00:00"
    r"|T\d{2}:\d{2}:\d{2}"
    r"| \d{2}:\d{2}:\d{2})$"
)

# Direction label threshold, in percent of momentum (strict on both sides).
FLAT_THRESHOLD = 0.05
LABELS = ("up", "down", "flat")

_MICROS_PER_DAY = 86_400_000_000


def tick_time(text: Column | str) -> Column:
    """The UTC instant an ``observed_at`` text denotes, or NULL.

    Only the four layouts count; any other text, an impossible date or time, empty
    text or NULL gives NULL. Each layout is recognised by its length and fixed
    marks and parsed by a strict formatter (fixed-width digits, real calendar
    dates); layouts without an offset get ``+00:00`` appended, so the result does
    not depend on the session time zone.
    """
    s = F.col(text) if isinstance(text, str) else text
    n = F.length(s)
    t_mark = F.substring(s, 11, 1) == F.lit("T")
    utc = s.endswith("+00:00")
    with_offset = "yyyy-MM-dd'T'HH:mm:ssXXX"
    return (
        F.when(
            (n == 32) & t_mark & utc & (F.substring(s, 20, 1) == F.lit(".")),
            F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        )
        .when((n == 25) & t_mark & utc, F.try_to_timestamp(s, F.lit(with_offset)))
        .when((n == 19) & t_mark, F.try_to_timestamp(F.concat(s, F.lit("+00:00")), F.lit(with_offset)))
        .when(
            (n == 19) & (F.substring(s, 11, 1) == F.lit(" ")),
            F.try_to_timestamp(F.concat(s, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
        )
    )


def tick_time_text(time: Column | str) -> Column:
    """An instant as ``observed_at`` text in the first layout, whatever the session time zone."""
    t = F.col(time) if isinstance(time, str) else time
    second = F.pmod(F.floor(F.unix_micros(t) / F.lit(1_000_000)), F.lit(86_400))
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        utc_day(t).cast("string"),
        F.floor(second / 3600),
        F.floor(second / 60) % 60,
        second % 60,
        F.pmod(F.unix_micros(t), F.lit(1_000_000)),
    )


def tick_time_reference(text: Column | str) -> Column:
    """The same rule written with a regular expression; slower, kept for tests."""
    s = F.col(text) if isinstance(text, str) else text
    fraction = F.when(F.substring(s, 20, 1) == ".", F.substring(s, 21, 6)).otherwise(
        F.lit("000000")
    )
    canonical = F.concat(
        F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 8), F.lit("."), fraction, F.lit("+00:00")
    )
    parsed = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(s.rlike(TICK_TIME_LAYOUT), parsed)


def blank_or_null_asset(asset: Column | str) -> Column:
    """Asset missing or empty after trimming U+0020 spaces (a tab is content)."""
    a = F.col(asset) if isinstance(asset, str) else asset
    return a.isNull() | (F.trim(a) == F.lit(""))


def bad_price(price: Column | str) -> Column:
    """Price missing, NaN or not above zero."""
    p = F.col(price) if isinstance(price, str) else price
    return p.isNull() | F.isnan(p) | (p <= F.lit(0.0))


def invalid_tick(asset: Column | str, price: Column | str, time: Column | str) -> Column:
    """A tick that fails basic sanity: bad asset, bad price or no tick time.

    ``time`` is the parsed instant (NULL when the text had no valid layout).
    """
    t = F.col(time) if isinstance(time, str) else time
    return blank_or_null_asset(asset) | bad_price(price) | t.isNull()


def windowable_tick(asset: Column | str, price: Column | str, time: Column | str) -> Column:
    """Ticks that enter rolling windows: asset, price (not NaN) and time present.

    Zero or negative prices and blank assets stay; they are reported by the
    quality checks, not silently dropped from the series.
    """
    a = F.col(asset) if isinstance(asset, str) else asset
    p = F.col(price) if isinstance(price, str) else price
    t = F.col(time) if isinstance(time, str) else time
    return a.isNotNull() & p.isNotNull() & ~F.isnan(p) & t.isNotNull()


def trend_label(momentum: Column | str, threshold: float = FLAT_THRESHOLD) -> Column:
    """'up' above +threshold, 'down' below -threshold, else 'flat' (NaN/NULL too)."""
    m = F.col(momentum) if isinstance(momentum, str) else momentum
    return (
        F.when(m.isNull() | F.isnan(m), F.lit("flat"))
        .when(m > F.lit(threshold), F.lit("up"))
        .when(m < F.lit(-threshold), F.lit("down"))
        .otherwise(F.lit("flat"))
    )


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_timestamp(value: datetime | str) -> Column:
    """A timestamp literal for a UTC wall time (``datetime`` or ISO text)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


# The same rules in DuckDB SQL, used by tests to state expected results.
# The tick time of observed_at text: the four UTC layouts, anything else NULL.
TICK_TIME_SQL = r"""
CASE WHEN regexp_full_match(observed_at,
  '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}\.\d{6}\+00:00|T\d{2}:\d{2}:\d{2}\+00:00|T\d{2}:\d{2}:\d{2}| \d{2}:\d{2}:\d{2})')
THEN timezone('UTC', try_strptime(substr(observed_at, 1, 10) || ' ' || substr(observed_at, 12, 8),
                                  '%Y-%m-%d %H:%M:%S')
     + to_microseconds(CASE WHEN substr(observed_at, 20, 1) = '.'
                            THEN CAST(substr(observed_at, 21, 6) AS BIGINT) ELSE 0 END))
END"""

TICKS_CTE = f"""
ticks AS (SELECT id, asset, price_usd, {TICK_TIME_SQL} AS observed_at FROM raw_prices)"""

WINDOWABLE_CTE = f"""{TICKS_CTE},
windowable AS (
  SELECT * FROM ticks
  WHERE asset IS NOT NULL AND price_usd IS NOT NULL AND NOT isnan(price_usd)
    AND observed_at IS NOT NULL)"""

INVALID_TICK_SQL = """(asset IS NULL OR trim(asset, ' ') = '' OR price_usd IS NULL
   OR isnan(price_usd) OR price_usd <= 0 OR observed_at IS NULL)"""

LABEL_SQL = """CASE WHEN {m} IS NULL OR isnan({m}) THEN 'flat'
     WHEN {m} > 0.05 THEN 'up' WHEN {m} < -0.05 THEN 'down' ELSE 'flat' END"""
