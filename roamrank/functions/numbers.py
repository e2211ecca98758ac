"""Number parsing and rounding with the exact rules the reports depend on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roamrank.functions.text import _col, strip

# First signed decimal number in a price text (commas removed first).
PRICE_PATTERN = "[-+]?\\d*\\.?\\d+"

# A plain decimal number, optionally with an exponent; no 'nan', 'inf' or type suffixes.
PLAIN_NUMBER_PATTERN = "^[-+]?(\\d+\\.?\\d*|\\.\\d+)([eE][-+]?\\d+)?$"


def round2(c) -> Column:
    """Two places, ties to even on the value x 100 (scale, then round half even)."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def cents_exact(c) -> Column:
    """Two places judged on the exact binary value, as a double.

    ``format_number`` with a pattern rounds the exact value half-even, which is
    what Python's built-in ``round(x, 2)`` does.
    """
    return F.call_function("format_number", _col(c), F.lit("0.00")).try_cast("double")


def cents_text(c) -> Column:
    """Two-place text judged on the exact binary value, no thousands separator."""
    return F.call_function("format_number", _col(c), F.lit("0.00"))


def price_parse(c) -> Column:
    """Drop commas, take the first number (sign and fraction optional); null when none."""
    found = F.regexp_extract(F.replace(_col(c), F.lit(","), F.lit("")), PRICE_PATTERN, 0)
    return F.when(found != "", found.try_cast("double"))


def budget_parse(c) -> Column:
    """Keep only digits, '.' and '-', then read a double; empty, bad or null gives 0."""
    kept = F.regexp_replace(_col(c), "[^0-9.\\-]", "")
    return F.coalesce(F.when(kept.rlike("^-?(\\d+\\.?\\d*|\\.\\d+)$"), kept.try_cast("double")), F.lit(0.0))


def strict_double(c) -> Column:
    """Read stripped text as a double only when it is a plain number, else null."""
    s = strip(_col(c))
    return F.when(s.rlike(PLAIN_NUMBER_PATTERN), s.try_cast("double"))
