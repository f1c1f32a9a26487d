"""Text predicates and cleaning."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``clean_ws``: space, tab, line feed, carriage return, form feed,
# vertical tab.
WHITESPACE = " \t\n\r\f\x0b"
# A whole term is bounded by a character that is neither a letter nor a digit, or by an end.
_NOT_ALNUM = r"[^\p{L}\p{N}]"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_ws(col) -> Column:
    """Remove surrounding white space."""
    return F.btrim(_c(col), F.lit(WHITESPACE))


def normalize_code(col) -> Column:
    """Upper case without surrounding white space (state codes)."""
    return F.upper(clean_ws(col))


def normalize_label(col) -> Column:
    """Lower case without surrounding white space (status labels)."""
    return F.lower(clean_ws(col))


def term_pattern(term: str) -> str:
    return f"(?iu)(^|{_NOT_ALNUM}){re.escape(term)}({_NOT_ALNUM}|$)"


def has_term(col, term: str) -> Column:
    """Whole-term match, ignoring case; NULL text gives false."""
    return F.coalesce(_c(col).rlike(term_pattern(term)), F.lit(False))


def contains_ci(col, text: str) -> Column:
    """Substring match ignoring case; NULL text gives false."""
    return F.coalesce(F.lower(_c(col)).contains(text.lower()), F.lit(False))


def matches(col, pattern: str) -> Column:
    """Some part of the text matches the Java regular expression; NULL gives false."""
    return F.coalesce(_c(col).rlike(pattern), F.lit(False))


def search_any(cols, term: str) -> Column:
    """``search``: the whole term appears in any of the given text columns."""
    out = F.lit(False)
    for c in cols:
        out = out | has_term(c, term)
    return out


def substring0(col, start: int, length: int) -> Column:
    """Zero-based substring."""
    return F.substring(_c(col), start + 1, length)


def split_literal(col, delimiter: str) -> Column:
    """Split at every occurrence of a literal delimiter (not a pattern)."""
    return F.split(_c(col), re.escape(delimiter))


def first_line(col) -> Column:
    """Text up to, not including, its first line feed; NULL stays NULL."""
    return F.substring_index(_c(col), "\n", 1)


def replace_literal(col, old: str, new: str) -> Column:
    return F.replace(_c(col), F.lit(old), F.lit(new))
