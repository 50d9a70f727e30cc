"""Text helpers for fixed-width fields.

Spark's ``trim`` removes only the space character, and ``rpad`` cuts values
longer than the target width. Fixed-width work needs the Unicode notion of
whitespace and padding that never truncates, so both are expressed here with
built-in functions that stay inside code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Unicode-aware string stripping treats as whitespace
# (the characters for which Python's ``str.isspace`` holds): 29 characters.
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

# The same set as a Java regular-expression character class body.
WHITESPACE_CLASS = "".join(f"\\x{{{ord(c):X}}}" for c in WHITESPACE)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode whitespace from both ends."""
    # Padding is mostly spaces, which go much faster on their own.
    return F.btrim(F.btrim(_col(c)), F.lit(WHITESPACE))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even where ``use`` refers to it for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def pad_right(c: Column | str, width: Column | int) -> Column:
    """Pad with spaces on the right to at least ``width`` characters; never cut."""
    c = _col(c)
    w = F.lit(width) if isinstance(width, int) else width
    return F.rpad(c, F.greatest(F.length(c), w), F.lit(" "))


def has_non_ascii(c: Column | str) -> Column:
    """True when the value holds a character above U+007F."""
    return _col(c).rlike("[^\\x{0}-\\x{7F}]")


def timestamp_text(ts: Column | str, digits: int = 0) -> Column:
    """yyyy-MM-dd HH:mm:ss with 0 to 6 fractional digits.

    ``date_format`` goes through the session's time zone and moves times that
    its daylight saving skips; this stays with the time as stored.
    """
    text = (F.col(ts) if isinstance(ts, str) else ts).cast("timestamp_ntz").cast("string")
    if not digits:
        return F.substring(text, 1, 19)
    padded = F.rpad(F.concat(F.substring(text, 1, 19), F.lit("."), F.substring(text, 21, 6)), 26, "0")
    return F.substring(padded, 1, 20 + digits)
