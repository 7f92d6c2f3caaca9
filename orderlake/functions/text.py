"""Whitespace stripping and text folding as Spark Column expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes (str.isspace() is true):
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java-regex character class of the same whitespace set.
WHITESPACE_CLASS = (
    "[\\x{0009}-\\x{000D}\\x{001C}-\\x{0020}\\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

BOM = "\ufeff"


def strip_ws(col: Column) -> Column:
    """Strip leading and trailing whitespace (the full Unicode set above)."""
    return F.btrim(col, F.lit(WHITESPACE))


def clean_text(col: Column) -> Column:
    """Strip whitespace and lower-case; how every order field is normalised."""
    return F.lower(strip_ws(col))


def collapse_ws(col: Column) -> Column:
    """Strip, and replace each inner run of whitespace by one space."""
    return F.regexp_replace(strip_ws(col), WHITESPACE_CLASS + "+", " ")


def normalize_name(col: Column) -> Column:
    """Strip, collapse inner whitespace and lower-case a person/company name."""
    return F.lower(collapse_ws(col))


def _accent_table() -> tuple[str, str]:
    """Build the (from, to) strings for ``translate`` that drop accents.

    The table is derived by rule rather than listed: every code point whose
    canonical decomposition (NFD), without its combining marks, is a single
    different character. None above U+2FFFF decomposes.
    """
    src, dst = [], []
    for ch in map(chr, range(0x00C0, 0x30000)):
        if not unicodedata.decomposition(ch):
            continue
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENT_FROM, _ACCENT_TO = _accent_table()


def remove_accents(col: Column) -> Column:
    """Map precomposed accented letters to their base letter and drop any
    free-standing combining marks (NFD, then drop the marks)."""
    return F.regexp_replace(F.translate(col, _ACCENT_FROM, _ACCENT_TO), "\\p{M}+", "")


def fold_text(col: Column) -> Column:
    """Accent-free, lower-case, stripped, inner whitespace collapsed."""
    return collapse_ws(F.lower(remove_accents(col)))
