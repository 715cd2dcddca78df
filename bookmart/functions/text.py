"""Text column expressions shared by silver, enrichment and search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters or digits of the lower-cased text.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# A sentence is a run of characters other than . ! ? and line feed, with the
# run of terminators that follows it.
SENTENCE_PATTERN = r"[^.!?\n]+[.!?]*"


def tokens(c: Column) -> Column:
    """Array of lower-case letter/digit runs of a string, in order; NULL stays NULL."""
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def author_names(c: Column) -> Column:
    """Comma-split author list, each piece trimmed of U+0020 only, empty pieces dropped.

    Names repeated within one cell are kept once; NULL gives NULL.
    """
    pieces = F.transform(F.split(c, ","), lambda x: F.trim(x))
    return F.array_distinct(F.filter(pieces, lambda x: x != F.lit("")))


def preview(c: Column, n: int) -> Column:
    """First n characters (code points) of a string."""
    return F.left(c, F.lit(n))
