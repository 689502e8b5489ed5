"""A brute-force, driver-side reading of quote payloads for tests.

Python's json module decodes each body; duplicate keys keep their last value as
a dict does. Only for small test tables.
"""

from __future__ import annotations

import json
import re

DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def decode(body):
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def number(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and DECIMAL_TEXT.fullmatch(value):
        return float(value)
    return None


def polls(payload_rows):
    seen = {}
    for poll_id, fetched_at, body in payload_rows:
        seen.setdefault(poll_id, (poll_id, fetched_at, body))
    return list(seen.values())


def watched(watch_rows):
    return sorted({a for a, cur, _ in watch_rows if cur == "usd" and a is not None})


def parse(payload_rows, watch_rows):
    ticks, missing, rejected = [], [], []
    assets = watched(watch_rows)
    for poll_id, fetched_at, body in polls(payload_rows):
        obj = decode(body)
        if obj is None:
            rejected.append((poll_id, fetched_at, body))
            continue
        for a in assets:
            entry = obj.get(a)
            price = number(entry.get("usd")) if isinstance(entry, dict) else None
            if price is None:
                missing.append((poll_id, fetched_at, a))
            else:
                ticks.append((poll_id, a, price, fetched_at))
    return ticks, missing, rejected


def flatten(payload_rows):
    out = []
    for poll_id, fetched_at, body in polls(payload_rows):
        obj = decode(body)
        if obj is None:
            continue
        for asset, entry in obj.items():
            if not isinstance(entry, dict):
                continue
            for currency, value in entry.items():
                price = number(value)
                if price is not None:
                    out.append((poll_id, fetched_at, asset, currency, price))
    return out
