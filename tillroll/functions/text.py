"""Text rules of the cleaning layer.

Only the space character (U+0020) counts as padding: a tab or other white
space is data and stays.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts right after any character that is neither a letter nor a digit.
_WORD_START = r"(?<=[^\p{L}\p{N}])"


def space_trim(c: Column) -> Column:
    """Remove leading and trailing spaces (U+0020 only)."""
    return F.trim(c)


def is_blank(c: Column) -> Column:
    """NULL, empty, or made only of spaces."""
    return c.isNull() | (F.trim(c) == F.lit(""))


def is_padded(c: Column) -> Column:
    """Starts or ends with a space; NULL never matches."""
    return F.coalesce(c != F.trim(c), F.lit(False))


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every word and lower-case the rest.

    Unlike ``initcap``, which only splits on white space, a word here starts
    after any character that is neither a letter nor a digit, so
    ``guinea-bissau`` becomes ``Guinea-Bissau`` and ``u.s.a`` becomes ``U.S.A``.
    """
    pieces = F.split(c, _WORD_START)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
