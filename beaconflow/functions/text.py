"""Text helpers with the splitting and blank rules of the beacon format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Found at once in most texts; Unicode white space is Java's Character.isWhitespace.
_NOT_BLANK = r"\P{javaWhitespace}"


def is_blank(c: Column) -> Column:
    """True when the text is null, empty or white space only."""
    return c.isNull() | ~c.rlike(_NOT_BLANK)


def split_keep_inner(c: Column, sep: str) -> Column:
    """Split on a single literal character, dropping trailing empty parts.

    This is how ``String.split`` behaves: ``a|b||`` gives
    ``[a, b]`` while inner and leading empty parts are kept.  Stripping
    the trailing separators before splitting gives exactly that.
    """
    esc = "\\" + sep
    return F.split(F.when(c.endswith(sep), F.regexp_replace(c, rf"(?:{esc})+\z", "")).otherwise(c), esc)
