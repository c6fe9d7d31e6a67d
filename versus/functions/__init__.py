"""Column-level building blocks: text cleaning, hashing and pair scoring."""

from versus.functions.hashing import seeded_hash
from versus.functions.text import (
    MISSING_WORDS,
    is_missing_word,
    normalize_key,
    null_if_missing,
    parse_int,
    parse_number,
    slugify,
    split_tokens,
    strip_ws,
    token_slugs,
)

__all__ = [
    "MISSING_WORDS",
    "is_missing_word",
    "normalize_key",
    "null_if_missing",
    "parse_int",
    "parse_number",
    "seeded_hash",
    "slugify",
    "split_tokens",
    "strip_ws",
    "token_slugs",
]
