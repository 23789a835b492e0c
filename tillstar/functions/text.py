"""String comparison helpers. Values are not trimmed or case-folded unless documented."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def same_prefix(left: str, right: str, length: int) -> Column:
    """Check whether two columns share their first ``length`` characters; null if either is null."""
    return F.substring(left, 1, length) == F.substring(right, 1, length)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def distinct_words(text: str) -> Column:
    """Return an array of the distinct space-separated words in ``text``."""
    return F.array_remove(F.array_distinct(F.split(text, " ")), "")
