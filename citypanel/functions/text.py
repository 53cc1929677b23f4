"""Text expressions for join keys built from hand-typed names.

Every name-based join (parish, municipality, incident type) goes through
``normalize_key``: edge white space removed, diacritics removed, lower case.
All of it is plain Spark SQL expressions, so it stays inside whole-stage
code generation; there is no Python UDF on this path.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Precomposed Latin letters and their base letters.

    Generated from Unicode canonical decomposition (NFD) over the Latin-1
    Supplement, Latin Extended-A/B and Latin Extended Additional blocks. A
    letter is mapped only when its decomposition is one base letter followed
    by combining marks, so letters without a decomposition (such as ``ß``,
    ``ø``, ``ł``) and compatibility forms (``ª``, ``º``) are kept.
    """
    accented, plain = [], []
    for low, high in ((0x00C0, 0x024F), (0x1E00, 0x1EFF)):
        for code in range(low, high + 1):
            letter = chr(code)
            base = "".join(c for c in unicodedata.normalize("NFD", letter) if not unicodedata.combining(c))
            if base != letter and len(base) == 1:
                accented.append(letter)
                plain.append(base)
    return "".join(accented), "".join(plain)


ACCENTED_LETTERS, BASE_LETTERS = _accent_table()


def _chars_where(test) -> str:
    return "".join(chr(c) for c in range(0x10000) if not 0xD800 <= c <= 0xDFFF and test(chr(c)))


# White space that may pad a typed name: ASCII white space and every Unicode
# space or separator (such as U+00A0), generated from the Unicode categories.
EDGE_SPACE_CHARS = _chars_where(lambda ch: ch.isspace() or unicodedata.category(ch) in ("Zs", "Zl", "Zp"))
# Combining marks (categories Mn, Mc, Me), left by decomposed input such as
# "e" followed by U+0301; deleted together with the accent translation.
COMBINING_MARKS = _chars_where(lambda ch: unicodedata.category(ch) in ("Mn", "Mc", "Me"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edge_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.trim(_col(c), F.lit(EDGE_SPACE_CHARS))


def strip_accents(c: Column | str) -> Column:
    """Remove diacritics from Latin letters, precomposed or decomposed.

    One ``translate`` maps accented letters to their base letters and deletes
    combining marks (they are listed beyond the end of the replacement text).
    """
    return F.translate(_col(c), ACCENTED_LETTERS + COMBINING_MARKS, BASE_LETTERS)


def normalize_key(c: Column | str) -> Column:
    """Join key for a name: trimmed, without diacritics, lower case; NULL stays NULL."""
    return F.lower(strip_accents(strip_edge_spaces(c)))


def trim_lower(c: Column | str) -> Column:
    """Trimmed and lower-cased text with accents kept (schedule rules)."""
    return F.lower(strip_edge_spaces(c))


def contains_any(c: Column | str, needles: list[str] | tuple[str, ...]) -> Column:
    """True when the text contains any needle, ignoring case but not accents.

    Both sides are lower-cased (as SQL ``ILIKE '%needle%'`` does); the
    lower-cased text is one shared subexpression for all needles and flags.
    NULL text gives false, so callers can map the result straight to flags.
    """
    lowered = F.lower(_col(c))
    cond = None
    for needle in needles:
        term = lowered.contains(needle.lower())
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))
