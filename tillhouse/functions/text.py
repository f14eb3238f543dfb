"""Cleaning rules for names, addresses and statuses."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
# Marks and punctuation that Unicode ignores when applying the final sigma rule.
_CASE_IGNORABLE_CHARS = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}'.:··‘’"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return F.regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def title_case(text: Column) -> Column:
    """Capitalize every run of cased letters, so that ``o'KEL-vry`` becomes ``O'Kel-Vry``.

    ``initcap`` only treats spaces as word boundaries, so it is applied to each run separately.
    Sigmas that end a run but not a word are lowercased first so they do not become final sigmas.
    """
    normalized = F.regexp_replace(
        text, rf"Σ(?=[{_CASE_IGNORABLE_CHARS}]++[{_CASED_CHARS}])", "σ"
    )
    runs = F.regexp_extract_all(
        normalized, F.lit(f"[{_CASED_CHARS}]++|[^{_CASED_CHARS}]++"), 0
    )
    return F.array_join(F.transform(runs, F.initcap), "")


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    first = F.substring(text, 1, 1)
    rest = F.substr(F.lower(text), F.length(F.lower(first)) + 1)
    return F.concat(F.upper(first), rest)


def full_name(first_name: Column, last_name: Column) -> Column:
    """Strip and title-case the first and last names, then join them with a space."""
    return F.concat(_clean_name(first_name), F.lit(" "), _clean_name(last_name))


def _clean_name(name: Column) -> Column:
    """Strip and title-case a name.

    Most names are a single ASCII word and take a fast path that skips the slow Unicode rules.
    """
    ascii_name = F.concat(
        F.upper(F.substring(name, 1, 1)), F.lower(F.substr(name, F.lit(2)))
    )
    return F.when(name.rlike(r"\A[A-Za-z]++\z"), ascii_name).otherwise(
        title_case(strip(name))
    )


def clean_email(email: Column) -> Column:
    """Strip and lowercase an email address."""
    return F.lower(strip(email))


def one_line(address: Column) -> Column:
    """Replace each line feed with a comma and a space."""
    return F.replace(address, F.lit("\n"), F.lit(", "))


def status_key(status: Column) -> Column:
    """Normalize an order status by trimming spaces and lowercasing ASCII letters."""
    return F.translate(F.trim(status), string.ascii_uppercase, string.ascii_lowercase)


def distinct_words(text: Column) -> Column:
    """Extract the distinct lowercase words from text in any Unicode script."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]++"), 0)
    )
