"""String tests and splits with the exact rules the log format needs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space: ASCII tab, line feed, vertical tab,
# form feed, carriage return, the four information separators, the space, and
# the Unicode space, line and paragraph separators except the no-break ones
# (U+00A0, U+2007, U+202F).  The same class reads the same in Java and RE2.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}"
)
NOT_BLANK_PATTERN = "[^" + WHITESPACE_CLASS + "]"

# The same white-space characters, listed, for trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \u1680"
    + "".join(chr(c) for c in range(0x2000, 0x2007))
    + "\u2008\u2009\u200a\u2028\u2029\u205f\u3000"
)


def trim_white(c: Column | str) -> Column:
    """The value without leading and trailing white space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(WHITESPACE_CHARS))

# The separators of a "split on white space" over a text line: space, tab,
# line feed, vertical tab, form feed and carriage return.
LINE_WHITESPACE_CLASS = r" \t\n\x0B\f\r"


def not_blank(c: Column | str) -> Column:
    """True when the value holds a character other than white space.

    Null and all-white-space values are blank; the result is never null, so it
    can be used directly in a filter or a ``when``.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(NOT_BLANK_PATTERN), F.lit(False))


def split_keep_inner(c: Column | str, sep_class: str) -> Column:
    """Split at every separator character, keeping inner empty pieces and
    dropping trailing empty ones.

    ``sep_class`` is the body of a regex character class.  A value equal to ''
    gives one empty piece; a value made only of separators gives no piece.
    Null stays null.
    """
    col = F.col(c) if isinstance(c, str) else c
    # Trimming takes time in proportion to the value; a regex for the trailing
    # separators would start again at every separator of a long run.
    separators = "".join(filter(re.compile("[" + sep_class + "]").match, map(chr, range(128))))
    stripped = F.rtrim(col, F.lit(separators))
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, "[" + sep_class + "]", -1))
    )


def split_all(c: Column | str, sep: str) -> Column:
    """Split at every literal ``sep`` keeping every field, trailing empties included."""
    col = F.col(c) if isinstance(c, str) else c
    return F.split(col, _quote(sep), -1)


def _quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def split_pieces(c: Column | str, sep: str) -> Column:
    """Split at every literal ``sep``, dropping trailing empty pieces."""
    return split_keep_inner(c, _quote(sep))
