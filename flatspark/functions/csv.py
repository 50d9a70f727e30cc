"""Delimited-text expressions: spreadsheet-style quoting and quote-aware splitting.

Records are built and split with built-in string and regular-expression
functions, so CSV work runs in the JVM next to the scan instead of a
Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that force a field to be quoted in spreadsheet-style CSV.
_NEEDS_QUOTE = '[,"\\r\\n]'

# One field of a people CSV line, each token starting at a comma (one is
# prepended to the line). A field opening with a double quote runs to its
# closing quote; inside it both "" and \" stand for a quote. A quoted field
# that never closes runs to the end of the line. Possessive matching keeps a
# \" from being re-read as a closing quote.
_FIELD_TOKEN = r'(?s),("(?:""|\\"|[^"])*+"[^,]*|".*|[^,]*)'
_CLOSED_QUOTED = r'(?s)^"((?:""|\\"|[^"])*+)"(.*)$'
_ESCAPED_QUOTE = r'""|\\"'


def quote_field(c: Column) -> Column:
    """Spreadsheet-style field text: null as empty, quoted only when needed, inner quotes doubled."""
    c = F.coalesce(c.cast("string"), F.lit(""))
    return F.when(
        c.rlike(_NEEDS_QUOTE), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    ).otherwise(c)


def csv_record(*cols: Column) -> Column:
    """One CSV record (without its terminator) from the given columns."""
    if len(cols) == 1:
        q = quote_field(cols[0])
        return F.when(q == F.lit(""), F.lit('""')).otherwise(q)
    return F.concat_ws(",", *[quote_field(c) for c in cols])


def csv_record_from_array(arr: Column) -> Column:
    """One CSV record from an array of string fields; a lone empty field is written as ""."""
    quoted = F.array_join(F.transform(arr, quote_field), ",")
    # Few records need quotes at all; the others are joined as they are.
    joined = F.when(F.array_join(arr, " ").rlike(_NEEDS_QUOTE), quoted).otherwise(F.array_join(arr, ",", ""))
    return F.when((F.size(arr) == 1) & (F.coalesce(arr[0], F.lit("")) == F.lit("")), F.lit('""')).otherwise(
        joined
    )


def csv_tokens(line: Column) -> Column:
    """Raw field tokens of a line (quotes kept), split at commas outside quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_TOKEN), 1)


def _unescape(s: Column) -> Column:
    return F.regexp_replace(s, _ESCAPED_QUOTE, '"')


def _token_value(t: Column) -> Column:
    closed = t.rlike(_CLOSED_QUOTED)
    quoted = F.when(
        closed,
        F.concat(
            _unescape(F.regexp_extract(t, _CLOSED_QUOTED, 1)),
            F.regexp_extract(t, _CLOSED_QUOTED, 2),
        ),
    ).otherwise(_unescape(F.substring(t, 2, 1 << 30)))
    return F.when(t == F.lit(""), F.lit(None).cast("string")).when(t.startswith('"'), quoted).otherwise(t)


def csv_values(tokens: Column) -> Column:
    """Field values of tokenized line: quotes removed and unescaped, an empty field null."""
    return F.transform(tokens, _token_value)


def has_unclosed_quote(tokens: Column) -> Column:
    """True when a quoted field of the line never closes."""
    return F.exists(tokens, lambda t: t.startswith('"') & ~t.rlike(_CLOSED_QUOTED))


def with_csv_values(df, line: str = "line", keep_tokens: bool = False):
    """Add ``values`` (and optionally ``tokens``) of the CSV line in column ``line``.

    The split runs inside one-row generators: Catalyst never pushes a filter
    on a generated column beneath its generator and never copies a generator
    into each expression that uses its output, so each line is split once
    however many fields are read from it.
    """
    cols = df.columns
    t = df.select(*cols, F.inline(F.array(F.struct(csv_tokens(F.col(line)).alias("tokens")))))
    v = t.select(*cols, "tokens", F.inline(F.array(F.struct(csv_values(F.col("tokens")).alias("values")))))
    return v if keep_tokens else v.drop("tokens")
