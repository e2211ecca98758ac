"""Report text for result rows: fixed two-place numbers, junk text shown as a dash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions.numbers import cents_text
from roamrank.functions.text import strip

# Text values (after stripping and lower-casing) that reports show as a dash.
MISSING_TEXT = ["", "nan", "na", "none"]
NUMBER_COLUMNS = ["nomad_score", "monthly_cost", "avg_internet_mbps"]
TEXT_COLUMNS = ["city", "country"]


def number_text(c: str):
    return F.coalesce(cents_text(F.col(c)), F.lit("-"))


def clean_text(c: str):
    s = strip(F.col(c))
    return F.when(s.isNull() | F.lower(s).isin(*MISSING_TEXT), F.lit("-")).otherwise(s)


def display_format(results: DataFrame) -> DataFrame:
    """(rank, city, country, nomad_score, monthly_cost, avg_internet_mbps) as display text."""
    return results.select(
        "rank", *[clean_text(c).alias(c) for c in TEXT_COLUMNS], *[number_text(c).alias(c) for c in NUMBER_COLUMNS]
    )
