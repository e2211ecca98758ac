"""Rule tables that map raw labels to the names the reports show."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roamrank.functions.sql_text import strip_sql
from roamrank.functions.text import _col, strip

# Canonical continents: (substring of the lower-cased label, canonical name), first match wins.
REGION_RULES = [
    ("amer", "Americas"),
    ("euro", "Europe"),
    ("asia", "Asia"),
    ("afri", "Africa"),
    ("ocea", "Oceania"),
    ("austral", "Oceania"),
]

# Display label of a visa category: (substrings of the lower-cased category, label), first match wins.
VISA_NOTE_RULES = [
    (("visa-free",), "Visa-free"),
    (("on arrival",), "Visa on arrival"),
    (("electronic", "eta"), "eTA"),
    (("e-visa",), "e-Visa"),
    (("requiring", "require"), "Visa required"),
]

# Independent access flags of a visa category: flag name and the substrings that set it.
VISA_FLAG_RULES = [
    ("visa_free", ("visa-free",)),
    ("visa_on_arrival", ("visa on arrival",)),
    ("eta_required", ("eta", "electronic")),
    ("evisa_required", ("e-visa",)),
    ("visa_required", ("requiring visas",)),
]


def region_canonical(c) -> Column:
    """Canonical continent of a raw region label; the stripped label itself, or 'Other' when empty."""
    s = F.coalesce(strip(_col(c)), F.lit(""))
    t = F.lower(s)
    out = F.when(s == "", F.lit("Other")).otherwise(s)
    for needle, name in reversed(REGION_RULES):
        out = F.when(t.contains(needle), F.lit(name)).otherwise(out)
    return out


def _any_contains(t: Column, needles) -> Column:
    cond = None
    for n in needles:
        cond = t.contains(n) if cond is None else (cond | t.contains(n))
    return cond


def visa_note(category) -> Column:
    """One display label per category, first matching rule wins, else '-'."""
    t = F.lower(_col(category))
    out = F.lit("-")
    for needles, label in reversed(VISA_NOTE_RULES):
        out = F.when(_any_contains(t, needles), F.lit(label)).otherwise(out)
    return out


def visa_flag_columns(category) -> dict[str, Column]:
    """The five independent visa flags of a category (several may be true)."""
    t = F.lower(_col(category))
    return {name: F.coalesce(_any_contains(t, needles), F.lit(False)) for name, needles in VISA_FLAG_RULES}


# DuckDB statement of the canonical region of every country row, used as an independent check.

def _region_case(s: str) -> str:
    t = f"lower({s})"
    whens = " ".join(f"WHEN contains({t}, '{needle}') THEN '{name}'" for needle, name in REGION_RULES)
    return f"CASE {whens} WHEN {s} = '' THEN 'Other' ELSE {s} END"


REGION_CANONICAL_SQL = (
    "SELECT country_id, country, region AS region_raw, "
    + _region_case("coalesce(" + strip_sql("region") + ", '')")
    + " AS region_canonical FROM countries"
)
