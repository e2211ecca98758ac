"""Column-level building blocks shared by the jobs (all JVM-side expressions)."""

from roamrank.functions.labels import region_canonical, visa_flag_columns, visa_note
from roamrank.functions.numbers import budget_parse, cents_exact, price_parse, round2, strict_double
from roamrank.functions.text import contains_literal, is_blank, norm_query, strip

__all__ = [
    "budget_parse",
    "cents_exact",
    "contains_literal",
    "is_blank",
    "norm_query",
    "price_parse",
    "region_canonical",
    "round2",
    "strict_double",
    "strip",
    "visa_flag_columns",
    "visa_note",
]
