"""Column expressions for cleaning names and splitting text.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zilex import settings


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_han(c: str | Column, pattern: str = settings.NON_HAN_PATTERN) -> Column:
    """Delete every code point outside the kept Han range (U+4E00 to U+9FA5).

    Positions in later steps index this cleaned string, so ``A红-茶`` has ``茶``
    at position 2. Characters outside the range (``〇``, extension A, U+9FA6 and
    up, emoji, punctuation) are removed, not replaced.
    """
    return F.regexp_replace(_col(c), pattern, "")


def split_chars(c: str | Column) -> Column:
    """The code points of a string as an array; ``''`` gives ``['']``."""
    return F.split(_col(c), "")


def char_at(c: str | Column, position: int | Column) -> Column:
    """The 1-based code point at ``position``, or ``''`` past the end."""
    pos = position if isinstance(position, Column) else F.lit(position)
    return _col(c).substr(pos, F.lit(1))


def strip_bom(value: str | Column, line_no: str | Column, bom: str = settings.BOM) -> Column:
    """Drop a byte-order mark that starts a file's first line; other lines keep theirs."""
    v = _col(value)
    return F.when((_col(line_no) == 1) & v.startswith(bom), v.substr(F.lit(2), F.length(v))).otherwise(v)


def split_on_spaces(c: str | Column) -> Column:
    """Split a line into tokens on single U+0020 spaces, as Java's ``split(" ")`` does.

    Leading and interior empty tokens are kept, trailing ones are dropped; an
    empty line gives one empty token and a line of only spaces gives none. Tabs
    and ideographic spaces are not separators and stay inside tokens.
    """
    v = _col(c)
    trimmed = F.regexp_replace(v, r" +\z", "")
    return F.when(v.rlike(r"^ +\z"), F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def dictionary_tokens(value: str | Column = "value", line_no: str | Column = "line_no") -> Column:
    """The tokens of one dictionary line, its leading byte-order mark removed first."""
    return split_on_spaces(strip_bom(value, line_no))
