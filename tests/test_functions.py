"""Scalar rules: price and budget parsing, rounding, stripping, region and visa labels."""

import pytest
from pyspark.sql import functions as F

from roamrank.functions import budget_parse, cents_exact, price_parse, region_canonical, round2, strip, visa_note
from roamrank.functions.labels import visa_flag_columns

PRICE_CASES = [
    ("$1,234.56", 1234.56),
    ("1.234,56 €", 1.23456),
    ("?", None),
    ("10-20", 10.0),
    ("-$5", 5.0),
    ("2k", 2.0),
    ("1e3", 1.0),
    (".5", 0.5),
    (None, None),
    ("", None),
]

BUDGET_CASES = [
    ("$1,500", 1500.0),
    ("1.5k", 1.5),
    ("-300", -300.0),
    ("10-20", 0.0),
    ("1e3", 13.0),
    (".5", 0.5),
    ("1.234,56 €", 1.23456),
    ("?", 0.0),
    ("", 0.0),
    (None, 0.0),
    ("1.2.3", 0.0),
]


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_price_parse(spark):
    got = _one(spark, [c for c, _ in PRICE_CASES], price_parse)
    assert got == [e for _, e in PRICE_CASES]


def test_budget_parse(spark):
    got = _one(spark, [c for c, _ in BUDGET_CASES], budget_parse)
    assert got == [e for _, e in BUDGET_CASES]


def test_round2_is_half_even_after_scaling(spark):
    values = [0.125, 0.135, 2.675, 228.835, None]
    got = _one(spark, values, round2, "double")
    assert got == [round(v * 100) / 100 if v is not None else None for v in values]


def test_cents_exact_matches_python_round(spark):
    values = [2.675, 1.005, 0.125, 1150.845, 87.755, 3.14159]
    got = _one(spark, values, cents_exact, "double")
    assert got == [round(v, 2) for v in values]


def test_strip_removes_unicode_white_space(spark):
    values = ["  a b  ", " x　", "\tq\n", "\x1fz\x1c", None]
    assert _one(spark, values, strip) == [v.strip() if v is not None else None for v in values]


def test_region_canonical(spark):
    cases = {
        "Latin America": "Americas",
        "Australasia": "Asia",
        "Australia": "Oceania",
        "MIDDLE EAST": "MIDDLE EAST",
        "  europe ": "Europe",
        "": "Other",
        None: "Other",
        " \t": "Other",
        "South-East Asia": "Asia",
        "N. America": "Americas",
    }
    assert _one(spark, list(cases), region_canonical) == list(cases.values())


def test_visa_note_first_rule_wins(spark):
    cases = {
        "Electronic visa (e-Visa)": "eTA",
        "Visa-free destinations (99)": "Visa-free",
        "Visa on arrival": "Visa on arrival",
        "e-Visa destinations": "e-Visa",
        "Countries requiring visas": "Visa required",
        "Entry details": "eTA",
        "Other": "-",
    }
    assert _one(spark, list(cases), visa_note) == list(cases.values())


def test_visa_flags_are_independent(spark):
    df = spark.createDataFrame([("Entry details and e-Visa",)], "c string")
    row = df.select(*[c.alias(n) for n, c in visa_flag_columns(F.col("c")).items()]).first()
    assert row.asDict() == {
        "visa_free": False,
        "visa_on_arrival": False,
        "eta_required": True,
        "evisa_required": True,
        "visa_required": False,
    }


@pytest.mark.parametrize("text", ["1e3", "25", " 25.5 ", "nan", "inf", "1d", ""])
def test_strict_double(spark, text):
    from roamrank.functions import strict_double

    got = _one(spark, [text], strict_double)[0]
    want = float(text) if text.strip() and text.strip() not in ("nan", "inf", "1d") else None
    assert got == want
