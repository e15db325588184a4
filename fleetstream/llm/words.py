"""Words of a text as a column expression."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: All ASCII characters but digits and letters part words.
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Words in order, with A-Z in lower case; a null text has none."""
    column = F.coalesce(F.col(text), F.lit(""))
    lowered = F.when(F.octet_length(column) == F.length(column), F.lower(column)).otherwise(
        F.translate(column, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, _BREAKS), "")
