"""Text normalisation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: Java's \s in Unicode
# mode plus the four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included.

    Spark's ``trim`` removes only the space character.
    """
    return F.regexp_replace(c, _STRIP_RE, "")


def nullif_empty(c: Column) -> Column:
    """Turn the empty string into null."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)
