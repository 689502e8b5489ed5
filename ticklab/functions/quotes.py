"""Column expressions for quote payloads.

A poll body is parsed once into a VARIANT (JVM-side, no Python) and cast to a
``map<string, variant>``: NULL unless the whole body is one JSON object. Repeated
keys keep their last value (``spark.sql.variant.allowDuplicateKeys``, set by
``ticklab.session.configure``). ``\\u`` escapes in keys are decoded by the parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted price given as text counts only when the text is exactly a decimal
# number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

QUOTE_CURRENCY = "usd"


def body_entries(body: Column | str) -> Column:
    """``map<string, variant>`` of a body that is one JSON object, else NULL."""
    b = F.col(body) if isinstance(body, str) else body
    # The parser stops after the first value. As the first element of an array that also
    # has a known last one, a body is read to its end, and anything after the object shows.
    framed = F.try_parse_json(F.concat(F.lit("["), b, F.lit(',"end"]')))
    alone = (F.try_variant_get(framed, "$[1]", "string") == "end") & F.try_variant_get(framed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(framed, "$[0]", "map<string,variant>"))


def number_value(value: Column) -> Column:
    """A variant holding a JSON number, or text that is exactly a decimal number,
    as a double; NULL for null, other text, booleans, objects and arrays."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def quote_price(entry: Column, currency: str = QUOTE_CURRENCY) -> Column:
    """Price of ``entry[currency]`` for one asset entry of a body, or NULL.

    NULL when the entry is not an object, lacks the currency (keys are
    case-sensitive) or holds no usable number there.
    """
    member = F.try_variant_get(entry, "$", "map<string,variant>")
    return number_value(F.try_element_at(member, F.lit(currency)))
