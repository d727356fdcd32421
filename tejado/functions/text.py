"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() removes it (spaces, tabs, newlines and the like).
_WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_EDGE_SPACE = f"^{_WS}+|{_WS}+$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space, tabs and newlines included (``trim`` keeps tabs)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    """NULL for NULL or empty text, else the text."""
    return F.when(c == "", None).otherwise(c)


def first_filled(*cols: Column) -> Column:
    """The first value that is neither NULL nor empty text."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def equals_ignore_case(c: Column, value: str) -> Column:
    """lower(c) = lower(value), untrimmed."""
    return F.lower(c) == F.lower(F.lit(value))


def registry_key(source_key: Column, source_name: Column) -> Column:
    """A source's file key: its own key, else its lower-cased name with spaces as '_'."""
    return F.coalesce(source_key, F.replace(F.lower(source_name), F.lit(" "), F.lit("_")))


def file_key(source_file: Column) -> Column:
    """A feed file's key: its name without the final '.json' (earlier dots stay)."""
    return F.regexp_replace(source_file, r"\.json$", "")


def redact_long_digits(c: Column) -> Column:
    """Replace runs of seven or more digits, with single spaces, dots or dashes between, by '[redacted]'."""
    return F.regexp_replace(c, r"\d(?:[ .\-]?\d){6,}", "[redacted]")


def slug_ascii(c: Column, sep: str = "_") -> Column:
    """Lower-case, runs outside a-z0-9 to ``sep``, ``sep`` stripped at the ends, 'all' if empty.

    ``c`` must already be ASCII-folded where folding is wanted.
    """
    s = F.regexp_replace(F.lower(c), r"[^a-z0-9]+", sep)
    s = F.regexp_replace(s, f"^{sep}+|{sep}+$", "")
    return F.when(s == "", F.lit("all")).otherwise(s)
