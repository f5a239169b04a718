"""Payload decoding helpers.

Landed responses hold vendor JSON as text.  ``from_json`` with an explicit
schema decodes the fields; ``json_object_keys`` tells a missing key from a
null value, which ``from_json`` cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number, or text holding a decimal number such as "12.50" or "-3e2".
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def object_keys(payload: Column) -> Column:
    """Top-level keys of a JSON object; NULL when the text is not a JSON object."""
    return F.json_object_keys(payload)


def has_key(keys: Column, key: str) -> Column:
    """True when ``key`` is among ``keys`` (false when ``keys`` is NULL)."""
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))


def decimal_or_null(text: Column) -> Column:
    """The decimal value of number text as a double, NULL when it is not one."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def first_element_decimal(arr: Column) -> Column:
    """Element 0 of an array of number texts as a double, NULL if absent or bad."""
    return decimal_or_null(F.get(arr, 0))
