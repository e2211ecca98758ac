"""Page extraction on hand-built pages: label rows, prices, metrics, basket, tables, visa sections."""

from pyspark.sql import functions as F

from roamrank.operators import costs, speeds, visa
from roamrank.sources import html as H
from roamrank.sources.tables import good_pages
from tests.pages import FULL_COST_ROWS, cost_page, fetch_log, fetch_row, speed_page, visa_page

RULES = [
    ("rent", ["apartment", "1 bedroom", "city"], None),
    ("utilities", ["utilities", "85"], None),
    ("internet", ["internet", "60"], None),
    ("transport", ["monthly", "pass"], None),
    ("milk", ["milk", "1 liter"], 8),
    ("bread", ["bread", "500"], 8),
    ("rice", ["rice", "1kg"], 3),
    ("eggs", ["eggs", "12"], 2),
    ("chicken", ["chicken", "1kg"], 3),
    ("apples", ["apples", "1kg"], 4),
]


def rules_df(spark):
    return spark.createDataFrame(RULES, "metric string, keywords array<string>, quantity int")


def test_label_rows_text_rules():
    rows = H.label_rows(cost_page(FULL_COST_ROWS))
    assert rows[0] == (1, "apartment, 1 bedroom, city centre", "?")
    assert rows[1] == (2, "furnishedapartment, 1 bedroom, city core", "1,200.50\xa0$")
    assert rows[4] == (5, "home internet 60 mbps", "$40")
    assert len(rows) == 12  # header row (th) and the one-cell row are not label rows


def test_pages_without_tables_give_no_rows():
    # made-up broken page: unclosed tags and a closing tag inside a script
    page = "<html><body><p>one<p>two<script>var a = '</p>';</script><div>open"
    assert H.label_rows(page) == []
    assert H.tables(page) == (0, [])
    assert H.visa_sections(page) == []
    assert H.label_rows(None) == []


def test_metric_match_skips_unparsed_prices_and_takes_first(spark):
    log = fetch_log(spark, [fetch_row(1, 10, "cost", "A", html=cost_page(FULL_COST_ROWS))])
    pages = good_pages(log, "cost")
    matches = costs.metric_match(costs.price_rows(costs.html_label_rows(pages)), rules_df(spark))
    got = {r["metric"]: (r["row_pos"], r["price"]) for r in matches.collect()}
    assert got["rent"] == (2, 1200.5)
    assert got["internet"] == (5, 40.0)
    assert got["milk"] == (7, 1.0)
    assert len(got) == 10


def test_food_basket_examples(spark):
    six = [("Milk (1 liter)", "1"), ("Bread (500g)", "1"), ("Rice (1kg)", "1"), ("Eggs (12)", "1"),
           ("Chicken (1kg)", "1"), ("Apples (1kg)", "1")]
    three = [("Milk (1 liter)", "1"), ("Bread (500g)", "2"), ("Rice (1kg)", "3")]
    two = [("Milk (1 liter)", "1"), ("Bread (500g)", "2")]
    log = fetch_log(spark, [
        fetch_row(1, 10, "cost", "A", html=cost_page(six)),
        fetch_row(2, 10, "cost", "B", html=cost_page(three)),
        fetch_row(3, 10, "cost", "C", html=cost_page(two)),
        fetch_row(4, 10, "cost", "D", html="<html><body>bot check</body></html>"),
    ])
    pages = good_pages(log, "cost")
    matches = costs.metric_match(costs.price_rows(costs.html_label_rows(pages)), rules_df(spark))
    got = {r["attempt_id"]: (r["used"], r["food_estimate_usd"]) for r in costs.food_basket(matches, rules_df(spark), pages).collect()}
    assert got == {1: (6, 28.0), 2: (3, 66.0), 3: (2, None), 4: (0, None)}


def test_cost_table_keeps_failed_cities(spark):
    log = fetch_log(spark, [
        fetch_row(1, 10, "cost", "A", attempt=1, status=500, error="HTTP 500", html=None),
        fetch_row(2, 10, "cost", "A", attempt=2, status=200, html=cost_page(FULL_COST_ROWS)),
        fetch_row(3, 10, "cost", "B", attempt=1, status=None, error="timeout", html=None, url="u"),
        fetch_row(4, 10, "cost", "C", attempt=1, status=429, error=None, html=None, url="v"),
        fetch_row(4, 10, "cost", "C", attempt=1, status=429, error=None, html=None, url="v"),
    ])
    rows = {r["city"]: r for r in costs.cost_table(log, rules_df(spark)).collect()}
    assert rows["A"]["rent_1br_city_center_usd"] == 1200.5 and rows["A"]["src_order"] == 1
    assert rows["A"]["food_estimate_usd"] == 28.0
    assert rows["B"]["source"] == "ERROR: timeout @ u" and rows["B"]["rent_1br_city_center_usd"] is None
    assert rows["C"]["source"] == "ERROR: HTTP 429 @ v"
    assert len(rows) == 3


def test_tables_headers_and_cells():
    page = speed_page([["1", "+2", " North  Land ", "10.5"]], [["1", "", "X", "1"]])
    n, rows = H.tables(page)
    assert n == 6
    big = [r for r in rows if r[0] == 2]
    assert big[0][2] == ["#", "#.1", "Country", "Mbps"]
    assert big[0][3] == ["1", "+2", "North Land", "10.5"]
    small = [r for r in rows if r[0] == 0]
    assert small[0][2] == ["Metric", "Value"] and small[0][3] == ["Median", "1"]


def test_speed_clean_drops_rows_with_a_gap(spark):
    mobile = [["1", "+1", "A", "100"], ["", "", "", ""], ["2", "", "B", "90"], ["3", "-1", "A", "80"], ["4", "0", "C", "n/a"]]
    fixed = [["1", "+1", "A", "300"]]
    log = fetch_log(spark, [
        fetch_row(1, 10, "speed", "global", html=speed_page(mobile, fixed)),
        fetch_row(2, 11, "speed", "global", html=speed_page(mobile, fixed, tables=4)),
    ])
    got = sorted((r["attempt_id"], r["network"], r["country"], r["mbps"]) for r in speeds.network_rows(log).collect())
    assert got == [(1, "fixed", "A", 300.0), (1, "mobile", "A", 80.0), (1, "mobile", "A", 100.0)]


def test_visa_sections_rules():
    page = visa_page(
        [("Visa-free (2)", ["A", "B"]), ("Visa on arrival", ["C"]), ("Orphan heading", []),
         ("eTA required", ["D"]), ("Visa-free (2)", ["E"])],
        wrapped=("Visa on arrival",),
        missing=("Orphan heading",),
    )
    got = H.visa_sections(page)
    assert got == [
        ("Visa-free (2)", 1, ["E"]),
        ("Visa on arrival", 2, ["C"]),
        ("Orphan heading", 3, ["D"]),
        ("eTA required", 4, ["D"]),
    ]
    repeated = visa_page([("A", ["x"]), ("A", ["y"]), ("B", ["z"])])
    assert H.visa_sections(repeated) == [("A", 1, ["y"]), ("B", 3, ["z"])]


def test_visa_ingest_and_free_set(spark):
    page = visa_page([("Visa-free destinations", ["A", "B", "A"]), ("Countries requiring visas", ["C"])])
    log = fetch_log(spark, [
        fetch_row(1, 10, "visa", "United States", html=page),
        fetch_row(2, 10, "visa", "United States", html=visa_page([("Visa-free", ["Z"])])),
        fetch_row(3, 11, "visa", "Other", html="<html></html>"),
    ])
    ing = visa.visa_ingest(log)
    assert sorted(r["country"] for r in visa.visa_free_set(ing).collect()) == ["A", "B"]
    flags = visa.visa_flags(ing).where(F.col("category") == "Visa-free destinations").orderBy("pos").collect()
    assert [(r["pos"], r["country"], r["visa_free"]) for r in flags] == [(1, "A", True), (2, "B", True), (3, "A", True)]


def test_plain_rows_read_like_built_ones():
    cells = "<td>A &amp; b</td><td class='x'>1\u00a0 2</td><td colspan=2> c\n d </td><th></th>"
    plain = '<tr><td>A &amp; b</td><td class="x">1\u00a0 2</td><td colspan="2"> c\n d </td><th></th></tr>'
    built = f"<tr >{cells}</tr>"
    page = "<table><tr><th>H</th></tr>{}</table>"
    assert isinstance(next(H.parse(plain).iter("tr")), H.PlainRow)
    assert H.tables(page.format(plain)) == H.tables(page.format(built)) == (1, [(0, 1, ["H"], ["A & b", "1 2", "c d", "c d", ""])])
    assert H.label_rows(page.format(plain)) == H.label_rows(page.format(built)) == [(1, "a & b", "1\u00a0 2")]
    assert H.parse(plain).text() == H.parse(built).text()
    assert [c.tag for c in H.parse(plain).iter()] == ["tr", "td", "td", "td", "th"]
