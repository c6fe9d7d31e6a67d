"""Column expressions for cleaning text cells, keys and tag tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four ASCII separators Python's str.strip() also removes.
# Written with \x{..} escapes so that the same class works in Java regex and in RE2.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Cell texts that the spreadsheet export uses for "no value"; matched exactly, case-sensitive.
MISSING_WORDS = ("", "NA", "N/A", "n/a", "NaN", "nan", "None", "null", "NULL", "<NA>")

# Plain decimal numbers: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def is_missing_word(c: Column | str) -> Column:
    """True when the cell is null or exactly one of the missing words."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_WORDS)


def null_if_missing(c: Column | str) -> Column:
    """The cell, or null when it is a missing word."""
    c = _col(c)
    return F.when(~is_missing_word(c), c)


def parse_number(c: Column | str) -> Column:
    """A text cell read as a double when, stripped, it is a plain decimal; else null."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """A text cell read as an int: a plain decimal truncated toward zero; else null."""
    return parse_number(c).try_cast("int")


def normalize_key(c: Column | str) -> Column:
    """The join key of a name: white space stripped, lower-cased; null stays null."""
    return F.lower(strip_ws(c))


def slugify(c: Column | str) -> Column:
    """A tag's catalog key: lower-cased, each space replaced by a hyphen."""
    return F.replace(F.lower(_col(c)), F.lit(" "), F.lit("-"))


def split_tokens(c: Column | str) -> Column:
    """Comma-separated text as an array of stripped tokens, empty tokens kept."""
    return F.transform(F.split(_col(c), ",", -1), lambda t: strip_ws(t))


def token_slugs(c: Column | str) -> Column:
    """Comma-separated text as an array of slugs (stripped, lower-cased, hyphenated)."""
    return F.transform(split_tokens(c), lambda t: slugify(t))
