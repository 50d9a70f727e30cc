"""Reproducible synthetic values.

Every value is derived from a 64-bit hash of (seed, field tag, row key), so it
depends only on those three and never on partitioning, task order or retries.
One hash feeds several choices through disjoint bit ranges, which keeps the
expressions small enough for whole-stage code generation. Words, streets and
cities are built from a small syllable alphabet: realistic shapes and ranges
without any real personal data.
"""

from __future__ import annotations

from math import gcd, sqrt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Syllables from which words and place names are assembled.
SYLLABLES = (
    "al", "bar", "bel", "cal", "dor", "dun", "el", "fen", "gri", "ish",
    "ker", "lis", "mar", "mi", "nor", "ost", "pel", "qui", "ran", "sen",
    "sil", "tal", "tor", "um", "vel", "wen", "zu", "ath",
)
STREET_SUFFIXES = ("St", "Ave", "Rd", "Lane", "Row", "Way", "Blvd", "Court")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def draw(seed: Column, tag: str, key: Column) -> Column:
    """Non-negative 63-bit draw for (seed, tag, key)."""
    return F.xxhash64(seed, F.lit(tag), key).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def _bits(h: Column, shift: int, n: int) -> Column:
    """A value in [0, n) from the bits of ``h`` above ``shift``."""
    return F.pmod(F.shiftright(h, shift), F.lit(n))


def gen_int(seed: Column, tag: str, key: Column, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi], both included."""
    return (F.lit(lo) + F.pmod(draw(seed, tag, key), F.lit(hi - lo + 1))).cast("bigint")


def _pick(options: tuple[str, ...], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]), (index + 1).cast("int"))


def _word_from(h: Column, max_len: int) -> Column:
    n = _bits(h, 0, 3) + 2
    syl = [_pick(SYLLABLES, _bits(h, 2 + 5 * i, len(SYLLABLES))) for i in range(4)]
    word = F.concat(
        syl[0], syl[1], F.when(n >= 3, syl[2]).otherwise(F.lit("")), F.when(n >= 4, syl[3]).otherwise(F.lit(""))
    )
    return F.substring(word, 1, max_len)


def gen_word(seed: Column, tag: str, key: Column, max_len: int = 12) -> Column:
    """A lower-case word of two to four syllables, at most ``max_len`` letters."""
    return _word_from(draw(seed, tag, key), max_len)


def gen_name(seed: Column, tag: str, key: Column) -> Column:
    """A capitalized name-like word of letters only."""
    return F.initcap(gen_word(seed, tag, key, 14))


def gen_letters(seed: Column, tag: str, key: Column, count: int = 2) -> Column:
    """``count`` upper-case ASCII letters."""
    h = draw(seed, tag, key)
    return F.concat(*[F.substring(F.lit(LETTERS), (_bits(h, 5 * i, 26) + 1).cast("int"), 1) for i in range(count)])


def gen_address(seed: Column, tag: str, key: Column, multiline: bool = True) -> Column:
    """Postal address 'number street suffix', then city, state code and zip.

    With ``multiline`` the city part is on a second line, as a mailing label
    would print it; otherwise it follows after a comma.
    """
    a = draw(seed, tag + ":a", key)
    b = draw(seed, tag + ":b", key)
    sep = F.lit("\n") if multiline else F.lit(", ")
    return F.concat(
        (_bits(a, 0, 9999) + 1).cast("string"),
        F.lit(" "),
        F.initcap(_word_from(F.shiftright(a, 14), 10)),
        F.lit(" "),
        _pick(STREET_SUFFIXES, _bits(a, 42, len(STREET_SUFFIXES))),
        sep,
        F.initcap(_word_from(b, 10)),
        F.lit(", "),
        F.substring(F.lit(LETTERS), (_bits(b, 24, 26) + 1).cast("int"), 1),
        F.substring(F.lit(LETTERS), (_bits(b, 29, 26) + 1).cast("int"), 1),
        F.lit(" "),
        F.lpad(_bits(b, 34, 100000).cast("string"), 5, "0"),
    )


def gen_phone(seed: Column, tag: str, key: Column) -> Column:
    """A phone number in one of four common North American layouts."""
    h = draw(seed, tag, key)
    a = (_bits(h, 0, 800) + 200).cast("string")
    b = F.lpad(_bits(h, 10, 1000).cast("string"), 3, "0")
    c = F.lpad(_bits(h, 20, 10000).cast("string"), 4, "0")
    x = (_bits(h, 34, 900) + 100).cast("string")
    style = _bits(h, 44, 4)
    return (
        F.when(style == 0, F.concat_ws("-", a, b, c))
        .when(style == 1, F.concat(F.lit("("), a, F.lit(")"), b, F.lit("-"), c))
        .when(style == 2, F.concat_ws(".", a, b, c))
        .otherwise(F.concat(F.lit("+1-"), a, F.lit("-"), b, F.lit("-"), c, F.lit("x"), x))
    )


def scattered(seed: Column, i: Column, count: int) -> Column:
    """A different whole number for every ``i`` in [0, count), in no visible order and at most 16 times ``count`` or 3.

    Each round mixes one half of the bits into the other and can be undone, so
    no two numbers meet.
    """
    bits = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask = F.lit((1 << bits) - 1)
    high, low = F.shiftright(i, bits), i.bitwiseAND(mask)
    for k in range(4):
        high, low = low, high.bitwiseXOR(F.xxhash64(seed, F.lit(k), low).bitwiseAND(mask))
    return F.shiftleft(high, bits) + low


# Steps by the fractions of these roots never come near where they were, so what they choose forms no blocks.
_ROOTS = (2, 3, 5, 7, 11, 13, 19, 23, 29, 31, 41, 43, 47)


def exact_share(i: Column, count: int, chosen: int, column: int, seed: int = 0) -> Column:
    """Whether ``i`` in [0, count) is one of exactly ``chosen`` numbers, spread evenly and otherwise for each ``column``."""
    if not count:
        return F.lit(False)
    step = max(1, int(count * (sqrt(_ROOTS[column % len(_ROOTS)]) % 1)))
    while gcd(step, count) > 1:
        step += 1
    offset = (seed * 7919 + column * 104729) % count
    place = (i.cast("decimal(19,0)") * F.lit(step).cast("decimal(18,0)") + F.lit(offset)) % F.lit(count).cast("decimal(19,0)")
    return place < chosen
