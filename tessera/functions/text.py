"""Text expressions: whitespace, normalisation for matching, tokens, phones, years.

Java regular expressions (Spark's engine) treat ``\\s`` as exactly the six ASCII
whitespace characters, but the class is spelled out here so the intent is explicit and
non-breaking or other Unicode spaces are never touched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, newline, carriage return,
# form feed and vertical tab.
ASCII_WHITESPACE = r" \t\n\r\f\x0B"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only (tabs and other spaces stay)."""
    return F.trim(_col(c))


def collapse_whitespace(c) -> Column:
    """Each run of ASCII whitespace becomes one space, then the ends are trimmed."""
    return F.trim(F.regexp_replace(_col(c), f"[{ASCII_WHITESPACE}]+", " "))


def _ascii_word_chars(c) -> Column:
    """Lower-case, then delete everything but a-z, 0-9 and ASCII whitespace."""
    return F.regexp_replace(F.lower(_col(c)), f"[^a-z0-9{ASCII_WHITESPACE}]", "")


def normalize_text(c) -> Column:
    """Text for matching: lower case, ASCII letters and digits, single spaces, trimmed.

    Punctuation and accented letters vanish inside words ("don't" -> "dont",
    "café" -> "caf"). Null stays null; nothing left gives ''.
    """
    return collapse_whitespace(_ascii_word_chars(c))


def tokens(c) -> Column:
    """Array of the non-empty words of ``normalize_text``'s alphabet, in order."""
    parts = F.split(_ascii_word_chars(c), f"[{ASCII_WHITESPACE}]+")
    return F.filter(parts, lambda w: w != F.lit(""))


def phone_std(c) -> Column:
    """Keep the ASCII digits, then write each block of ten as ``(AAA) BBB-CCCC``.

    Blocks are counted from the left; a remainder of fewer than ten digits follows bare,
    so 11 digits ``15551234567`` give ``(155) 512-34567``. No digits give ''.
    """
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.regexp_replace(digits, "([0-9]{3})([0-9]{3})([0-9]{4})", "($1) $2-$3")


def year_in_parens(c) -> Column:
    """Digits of the first ``(<digits>)`` as a bigint; null if absent or out of range."""
    digits = F.regexp_extract(_col(c), r"\(([0-9]+)\)", 1)
    return F.when(digits != F.lit(""), digits).try_cast("bigint")
