"""Text helpers with the white-space rules of Python's ``str.strip``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: ASCII controls \t \n \v \f \r, the
# separators \x1c-\x1f, space, NEL, no-break space, Ogham space, the en/em space
# block, line and paragraph separators, narrow no-break, math and ideographic space.
WHITESPACE = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` alone only removes spaces).

    Only the ends of a text are looked at; a pattern would go through all of it.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c) -> Column:
    """True when the text is null or only white space."""
    return F.coalesce(strip(c) == "", F.lit(True))


def norm_query(c) -> Column:
    """Search text as the explorers compare it: stripped, lower-cased, null as ''."""
    return F.lower(F.coalesce(strip(c), F.lit("")))


def contains_literal(haystack, needle) -> Column:
    """Literal substring test; regex characters in ``needle`` are plain."""
    return F.instr(_col(haystack), _col(needle)) > 0
