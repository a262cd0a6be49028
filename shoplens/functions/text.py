"""Tokens for keyword search.

Text is lower-cased; every Han character is a token of its own and every run
of other letters or digits is one token. Punctuation and blanks separate
tokens. Extra dictionary terms, when given, are matched first and kept whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Han character, or a run of letters/digits that are not Han (Java regex syntax).
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def token_pattern(extra_terms: tuple[str, ...] = ()) -> str:
    if not extra_terms:
        return TOKEN_PATTERN
    quoted = "|".join(r"\Q" + t.lower() + r"\E" for t in sorted(extra_terms, key=len, reverse=True))
    return f"{quoted}|{TOKEN_PATTERN}"


def tokens(text: Column, extra_terms: tuple[str, ...] = ()) -> Column:
    """Array of tokens of the text; an empty array for null text."""
    found = F.regexp_extract_all(F.lower(text), F.lit(token_pattern(extra_terms)), 0)
    return F.coalesce(found, F.array().cast("array<string>"))
