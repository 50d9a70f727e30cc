"""Charset handling for fixed-width files.

Spark 4 refuses ``windows-1252`` as a charset name in ``decode``/``encode`` and
in the CSV source. Windows-1252 differs from ISO-8859-1 only in 0x80-0x9F, so a
line is decoded as ISO-8859-1 and the 27 defined C1 positions are remapped with
``translate``; writing does the reverse before encoding as ISO-8859-1. UTF-8 is
checked with ``is_valid_utf8``. Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOWS_1252 = "windows-1252"
UTF_8 = "utf-8"
CP037 = "cp037"

# Byte values that Windows-1252 leaves undefined.
CP1252_UNDEFINED_BYTES = (0x81, 0x8D, 0x8F, 0x90, 0x9D)

# For each defined byte in 0x80-0x9F: the ISO-8859-1 character it decodes to
# and the Windows-1252 character it stands for (taken from Python's codec).
_C1_BYTES = [b for b in range(0x80, 0xA0) if b not in CP1252_UNDEFINED_BYTES]
C1_LATIN1 = "".join(chr(b) for b in _C1_BYTES)
C1_CP1252 = "".join(bytes([b]).decode("cp1252") for b in _C1_BYTES)

_UNDEFINED_CLASS = "[" + "".join(f"\\x{{{b:X}}}" for b in CP1252_UNDEFINED_BYTES) + "]"
_CP1252_CHARS_CLASS = "".join(f"\\x{{{ord(c):X}}}" for c in C1_CP1252)
# A character that Windows-1252 cannot encode.
_UNMAPPABLE_CLASS = "[^\\x{0}-\\x{7F}\\x{A0}-\\x{FF}" + _CP1252_CHARS_CLASS + "]"

# The mainframe charset (EBCDIC) gives every byte a character, most of them another than ISO-8859-1 does.
_MOVED = [b for b in range(256) if bytes([b]).decode(CP037) != chr(b)]
_MOVED_LATIN1 = "".join(chr(b) for b in _MOVED)
_MOVED_CP037 = bytes(_MOVED).decode(CP037)


def canonical_charset(name: Column | str) -> Column:
    """Map a charset name as typed by a layout owner to 'windows-1252', 'utf-8' or null.

    windows-1252 and cp1252 are accepted in any case, and utf-8 with or without
    its hyphen. Anything else (cp037, latin-1, null) is unsupported.
    """
    n = F.lower(F.col(name) if isinstance(name, str) else name)
    return (
        F.when(n.isin("windows-1252", "cp1252"), F.lit(WINDOWS_1252))
        .when(n.isin("utf-8", "utf8"), F.lit(UTF_8))
    )


def decode_cp1252(raw: Column) -> Column:
    """Decode Windows-1252 bytes to text (undefined bytes decode to their C1 control)."""
    text = F.decode(raw, "ISO-8859-1")
    return F.when(text.rlike(r"[\x{80}-\x{9F}]"), F.translate(text, C1_LATIN1, C1_CP1252)).otherwise(text)


def cp1252_decodable(raw: Column) -> Column:
    """True when no byte of ``raw`` is undefined in Windows-1252."""
    return ~F.decode(raw, "ISO-8859-1").rlike(_UNDEFINED_CLASS)


def decode_cp037(raw: Column) -> Column:
    """Decode bytes of the mainframe charset cp037."""
    return F.translate(F.decode(raw, "ISO-8859-1"), _MOVED_LATIN1, _MOVED_CP037)


def decode_utf8(raw: Column) -> Column:
    return raw.cast("string")


def utf8_decodable(raw: Column) -> Column:
    return F.is_valid_utf8(raw.cast("string"))


def decode_line(raw: Column, charset: Column) -> tuple[Column, Column]:
    """(text, ok) for a line in the given canonical charset; text is null when not ok."""
    ok = (
        F.when(charset == F.lit(UTF_8), utf8_decodable(raw))
        .when(charset == F.lit(WINDOWS_1252), cp1252_decodable(raw))
    )
    text = F.when(ok, F.when(charset == F.lit(UTF_8), decode_utf8(raw)).otherwise(decode_cp1252(raw)))
    return text, ok


def cp1252_encodable(text: Column) -> Column:
    """True when every character of ``text`` exists in Windows-1252 (null counts as encodable)."""
    return F.coalesce(~text.rlike(_UNMAPPABLE_CLASS), F.lit(True))


def to_latin1_carrier(text: Column) -> Column:
    """Map Windows-1252 text to the ISO-8859-1 characters that encode to the same bytes.

    Writing the result with an ISO-8859-1 writer produces Windows-1252 bytes.
    """
    return F.when(text.rlike(r"[^\x{0}-\x{FF}]"), F.translate(text, C1_CP1252, C1_LATIN1)).otherwise(text)


def encode_cp1252(text: Column) -> Column:
    """Windows-1252 bytes of text already checked with :func:`cp1252_encodable`."""
    return F.encode(to_latin1_carrier(text), "ISO-8859-1")
