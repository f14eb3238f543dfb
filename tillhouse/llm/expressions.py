"""Column expressions for text and word arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_columns_evaluated_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, replacing existing columns with the same names.

    Unlike with ``withColumns``, a downstream filter reuses the values instead of recomputing them.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    other_columns = (
        f"`{name.replace('`', '``')}`" for name in input_df.drop(*columns).columns
    )
    return input_df.select(*other_columns, F.inline(F.array(record)))


def encode_utf8(text: Column | str) -> Column:
    """Encode the text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def find_all_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of ``pattern`` in the text, treating null as an empty string."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def map_sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each window of ``width`` elements. Bind ``items`` with ``let`` first."""
    first_elements = F.slice(
        items, 1, F.greatest(F.size(items) - (width - 1), F.lit(0))
    )
    return F.transform(
        first_elements,
        lambda first, i: combine(first, *(items[i + k] for k in range(1, width))),
    )


def map_adjacent_pairs(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine`` to each pair of adjacent elements. Bind ``items`` with ``let`` first."""
    n_pairs = F.greatest(F.size(items) - 1, F.lit(0))
    return F.zip_with(F.slice(items, 1, n_pairs), F.slice(items, 2, n_pairs), combine)


def phrase(*words: Column) -> Column:
    """Join the words with single spaces."""
    return F.concat_ws(" ", *words)
