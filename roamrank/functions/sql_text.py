"""DuckDB spellings of the text rules in functions.text, for the SQL statements that check the jobs."""

from __future__ import annotations

# Python's str.isspace() characters as an RE2 class (same set as functions.text.WHITESPACE).
WS_RE2 = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def strip_sql(expr: str) -> str:
    """SQL that removes leading and trailing white space from ``expr``."""
    return f"regexp_replace({expr}, '^{WS_RE2}+|{WS_RE2}+$', '', 'g')"
