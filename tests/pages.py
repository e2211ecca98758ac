"""Small hand-built fetch rows and pages (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from roamrank.schemas import FETCH_LOG

T0 = dt.datetime(2025, 7, 1, 12, 0, 0)


def fetch_row(attempt_id, run_id, kind, entity, attempt=1, status=200, error=None, html="", minutes=0, url=None):
    url = url or f"https://example.org/{kind}/{entity}"
    return (attempt_id, run_id, kind, entity, url, attempt, status, error, html, T0 + dt.timedelta(minutes=minutes))


def fetch_log(spark, rows):
    return spark.createDataFrame(rows, FETCH_LOG)


def cost_page(rows):
    """rows: list of (label_html, value_html) or single strings for one-cell rows."""
    body = []
    for r in rows:
        if isinstance(r, str):
            body.append(f"<tr><td>{r}</td></tr>")
        else:
            body.append(f"<tr><td>{r[0]}</td><td class='priceValue'>{r[1]}</td><td>1-2</td></tr>")
    return "<html><body><table><tr><th>Item</th><th>Price</th></tr>" + "".join(body) + "</table></body></html>"


FULL_COST_ROWS = [
    ("Apartment, 1 bedroom, city centre", "?"),
    ("Furnished <b>Apartment</b>, 1 bedroom, city core", "1,200.50&nbsp;$"),
    ("Apartment, 1 bedroom, city core (second)", "999"),
    ("Utilities for 85 m2", "150"),
    ("Home internet 60 Mbps", "<span class='cur'>$</span>40"),
    ("Monthly pass for transit", "50"),
    ("Milk (1 liter)", "1"),
    ("Bread (500g)", "1"),
    ("Rice (1kg)", "1"),
    ("Eggs (12)", "1"),
    ("Chicken (1kg)", "1"),
    ("Apples (1kg)", "1"),
    "A one-cell row",
]


def speed_page(mobile_rows, fixed_rows, tables=6):
    def small():
        return "<table><tr><th>Metric</th><th>Value</th></tr><tr><td>Median</td><td>1</td></tr></table>"

    def big(rows):
        head = "<thead><tr><th>#</th><th>#</th><th>Country</th><th>Mbps</th></tr></thead><tbody>"
        return "<table>" + head + "".join(
            "<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows
        ) + "</tbody></table>"

    parts = [small(), small(), big(mobile_rows), small(), big(fixed_rows), small()]
    return "<html><body>" + "".join(parts[:tables]) + "</body></html>"


def visa_page(sections, wrapped=(), missing=()):
    """sections: list of (title, countries); titles in ``wrapped`` sit inside a div; ``missing`` have no list."""
    out = []
    for title, countries in sections:
        h = f'<h2 class="pb-4">{title}</h2>'
        out.append(f'<div class="hdr">{h}</div>' if title in wrapped else h)
        if title not in missing:
            spans = "".join(f'<span class="country-name"> {c}\n</span>' for c in countries)
            out.append(f'<div class="countriesList">{spans}</div>')
    return "<html><body><h1>Passport</h1>" + "".join(out) + "</body></html>"
