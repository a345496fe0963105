"""String matching and normalization helpers."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_DANGLING_ESCAPE = r"(?s)\A(?:[^\\]|\\.)*+\\\z"
_ESCAPED_CHARACTER = r"(?s)(\\[_%\\])|\\(.)"
# No code point at or above this value decomposes into a Latin letter.
_END_OF_LATIN_LETTERS = 0x2200


def matches_pattern(text: Column, pattern: Column) -> Column:
    """Apply SQL ``LIKE`` with a per-row pattern, without failing on malformed patterns.

    A backslash may escape any character, and a pattern that ends in a dangling backslash matches
    nothing. Patterns without wildcards are compared directly, which avoids compiling a regular
    expression for each row.
    """
    sanitized_pattern = F.regexp_replace(pattern, _ESCAPED_CHARACTER, "$1$2")
    return (
        F.when(~pattern.rlike(r"[_%\\]"), text == pattern)
        .when(pattern.rlike(_DANGLING_ESCAPE), False)
        .otherwise(F.like(text, sanitized_pattern))
    )


def blank_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def tidy_name(name: Column) -> Column:
    """Normalize a name in any Unicode form to unaccented uppercase A-Z words; null if empty."""
    unaccented = F.translate(
        F.regexp_replace(name, r"\p{M}+", ""), *_build_accent_mapping()
    )
    normalized = F.when(F.octet_length(name) == F.length(name), name).otherwise(
        unaccented
    )
    return blank_to_null(F.regexp_replace(F.upper(normalized), "[^A-Z]+", " "))


def equals_normalized(left: Column, right: Column) -> Column:
    """Compare trimmed names ignoring case and accents; cheaper than ``tidy_name`` on both."""
    return F.collate(F.trim(left), "UNICODE_CI_AI") == F.trim(right)


def lookup_value(mapping: Mapping[str, float], key: Column | str) -> Column:
    """Look up a key in a small string-to-number mapping, returning null if it is missing."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), "map<string, double>"), key
    )


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return precomposed Latin letters and their base letters as aligned ``translate`` strings."""
    base_letters = {}
    for letter in map(chr, range(0x80, _END_OF_LATIN_LETTERS)):
        base = unicodedata.normalize("NFD", letter)[0]
        if base != letter and re.search("[A-Z]", base.upper()):
            base_letters[letter] = base
    return "".join(base_letters), "".join(base_letters.values())
