"""Small column helpers shared by the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind at either end: ASCII controls, Unicode spaces
# (no-break, ideographic, ...) and line breaks.
_OUTER_WHITESPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(as_col(c), _OUTER_WHITESPACE, "")


def typed_null(data_type: str) -> Column:
    return F.lit(None).cast(data_type)
