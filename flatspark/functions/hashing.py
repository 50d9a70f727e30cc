"""SHA-256 pseudonyms.

The digest is unsalted, so it is pseudonymization, not anonymization: anyone
holding a list of candidate names can recompute and match the digests.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns the people anonymizer hides by default.
DEFAULT_PERSONAL_COLUMNS = ("first_name", "last_name", "address")


def sha256_hex(c: Column | str) -> Column:
    """Lowercase 64-hex SHA-256 of the UTF-8 bytes of the value as text; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sha2(c.cast("string"), 256)


def pseudonymize(df: DataFrame, columns: Iterable[str] = DEFAULT_PERSONAL_COLUMNS) -> DataFrame:
    """Replace each named column by its SHA-256 in place; other columns pass through.

    A column that does not exist fails analysis, as it should: silently
    skipping it would leave personal data in clear text.
    """
    return df.withColumns({c: sha256_hex(c) for c in columns})
