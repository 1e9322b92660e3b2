"""Text column expressions shared by the word-count, sketch and search jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Splitting rules used across the word-count jobs.
DIALECTS = ("keep_empty", "drop_trailing", "lowercase", "whitespace")

# A term for search: a maximal run of Unicode letters or digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"
# A whitespace token: a maximal run of non-whitespace characters.
NON_SPACE_PATTERN = r"\S+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_empty(c, delimiter: str = " ") -> Column:
    """Split on a literal delimiter, keeping every piece, empty ones included."""
    return F.split(_col(c), _quote(delimiter), -1)


def split_drop_trailing(c) -> Column:
    """Split on single spaces and drop trailing empty pieces.

    An empty string gives one empty token; a string of spaces gives none.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, r" +\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def split_lowercase(c, delimiter: str = " ") -> Column:
    """Split on a literal delimiter, keep empties and lower-case every piece."""
    return F.transform(split_keep_empty(c, delimiter), lambda x: F.lower(x))


def split_whitespace(c) -> Column:
    """Maximal runs of non-whitespace characters; never empty tokens."""
    return F.regexp_extract_all(_col(c), F.lit(NON_SPACE_PATTERN), 0)


def tokens(c, dialect: str, delimiter: str = " ") -> Column:
    """Token array of a sentence under one of the splitting rules."""
    if dialect == "keep_empty":
        return split_keep_empty(c, " ")
    if dialect == "drop_trailing":
        return split_drop_trailing(c)
    if dialect == "lowercase":
        return split_lowercase(c, delimiter)
    if dialect == "whitespace":
        return split_whitespace(c)
    raise ValueError(f"unknown dialect {dialect!r}; expected one of {DIALECTS}")


def normalize(c) -> Column:
    """Delete every character outside [a-zA-Z0-9], then lower-case."""
    return F.lower(F.regexp_replace(_col(c), "[^a-zA-Z0-9]", ""))


def terms(c) -> Column:
    """Search terms: maximal runs of Unicode letters or digits, lower-cased."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(TERM_PATTERN), 0), lambda x: F.lower(x))


def full_match(c, pattern: str) -> Column:
    """True when the whole value matches ``pattern`` (no trailing newline tolerated)."""
    return _col(c).rlike(r"\A(?:" + pattern + r")\z")


def append_suffix(c, suffix: str) -> Column:
    """Append a fixed suffix; a null value stays null."""
    return F.concat(_col(c), F.lit(suffix))


def _quote(delimiter: str) -> str:
    """Regex-quote a literal delimiter for ``split``."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
