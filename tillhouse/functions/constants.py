"""Array and map literals.

``lit`` sends a list to Spark one element at a time, which can take seconds in a large plan. These
helpers send a single JSON string, which Spark constant-folds into a literal during planning.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a literal of the given array, map or struct type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def text_array(values: Iterable[str]) -> Column:
    """Return the values as an ``array<string>`` literal."""
    return typed_literal(list(values), "array<string>")


def text_map(entries: Mapping[str, str]) -> Column:
    """Return the entries as a ``map<string,string>`` literal."""
    return typed_literal(dict(entries), "map<string,string>")
