"""Code lists of the taxi trip model and the column expressions that decode them."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rate codes and their names; any other code, NULL included, is labelled as the fallback.
RATE_CODE_NAMES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
RATE_CODE_FALLBACK = "Group ride"

# Payment codes and their names; any other code, NULL included, is labelled as the fallback.
PAYMENT_TYPE_NAMES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_TYPE_FALLBACK = "Dispute"

# Fixed passenger-count dimension ids: surrogate id -> passenger count.
PASSENGER_COUNT_BY_ID = {0: 1, 1: 2, 2: 3, 3: 5, 4: 6, 5: 4, 6: 0}
# The same table read the other way: passenger count -> pinned surrogate id.
PASSENGER_ID_BY_COUNT = {count: pid for pid, count in PASSENGER_COUNT_BY_ID.items()}

# Codes outside these sets are reported as unknown.
KNOWN_RATE_CODES = tuple(RATE_CODE_NAMES)
KNOWN_PAYMENT_TYPES = tuple(PAYMENT_TYPE_NAMES)
KNOWN_PASSENGER_COUNTS = tuple(sorted(PASSENGER_ID_BY_COUNT))


def decode(code: Column | str, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """A ``CASE`` over ``mapping``; values not in it (NULL too) get ``default``.

    Built as a ``when`` chain so it stays inside whole-stage code generation.
    """
    code = F.col(code) if isinstance(code, str) else code
    items = list(mapping.items())
    expr = F.when(code == F.lit(items[0][0]), F.lit(items[0][1]))
    for key, value in items[1:]:
        expr = expr.when(code == F.lit(key), F.lit(value))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def rate_code_label(code: Column | str, default: str = RATE_CODE_FALLBACK) -> Column:
    return decode(code, RATE_CODE_NAMES, default)


def payment_type_label(code: Column | str, default: str = PAYMENT_TYPE_FALLBACK) -> Column:
    return decode(code, PAYMENT_TYPE_NAMES, default)


def passenger_count_for_id(passenger_count_id: Column | str) -> Column:
    """The passenger count the fixed table gives an id; NULL for ids outside it."""
    return decode(passenger_count_id, PASSENGER_COUNT_BY_ID).cast("int")


def pinned_passenger_id(passenger_count: Column | str) -> Column:
    """The fixed id of a passenger count 0-6; NULL for any other count."""
    return decode(passenger_count, PASSENGER_ID_BY_COUNT).cast("long")
