"""Tradeoffs, nearby cheaper cities, price estimates and the monthly index, on made-up rows."""

import datetime as dt
import math
import random
import statistics

from pyspark.sql import functions as F
from roamrank.operators import nearby, price_index, tradeoffs, visa


def test_best_below_equals_looking_at_all_lower_places(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.choice([-5.0, 0.0, 1e-9, 2.0, 2.001, 900.0, 1e12]), rng.choice([None, 1.0, 2.0, 3.0, 4.0])) for _ in range(60)]
    got = tradeoffs.best_below(spark.createDataFrame([*rows, ("a", None, 9.0)], "k string, at double, v double"), ["k"], "at", ["v"]).collect()
    assert len(got) == len({r[:2] for r in rows})
    for k, at, here, below in map(tuple, got):
        assert here == max((v for a, b, v in rows if a == k and b == at and v), default=None)
        assert below == max((v for a, b, v in rows if a == k and b < at and v), default=None)


def test_only_unbeaten_destinations_stay(spark):
    rows = [
        ("x", 1, "cheap", "c", 100.0, 10.0, False), ("x", 2, "same", "c", 100.0, 10.0, False), ("x", 3, "slower", "c", 100.0, 9.0, False),
        ("x", 4, "open", "c", 150.0, 10.0, True), ("x", 5, "dear", "c", 200.0, 10.0, True), ("x", 6, "fast", "c", 300.0, 90.0, False),
        ("x", 7, "unknown", "c", None, 99.0, True), ("y", 8, "alone", "c", 999.0, 1.0, False),
    ]
    table = spark.createDataFrame(rows, "region string, src_order long, city string, country string, monthly_cost double, avg_internet_mbps double, visa_free boolean")
    assert {r["city"] for r in tradeoffs.best_tradeoffs(table).collect()} == {"cheap", "same", "open", "fast", "alone"}
    assert tradeoffs.best_tradeoffs(table.limit(0)).isEmpty()


def test_nearby_cheaper_equals_comparing_all_pairs(spark):
    rng = random.Random(8)
    spots = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)] + [(rng.gauss(50, 0.2), rng.gauss(10, 0.2)) for _ in range(150)]
    spots += [(90.0, 0.0), (-90.0, 77.0), (0.0, 180.0), (0.0, -180.0), (0.1, 179.9), (50.0, 10.0), (50.0, 10.0)]
    cities = [(f"c{k:03}", float(rng.choice([5, 5, 6, rng.randint(7, 400)])), *at) for k, at in enumerate(spots)]

    def km(a, b):
        lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[2:], *b[2:]))
        h = math.sin(abs(lat_a - lat_b) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin(abs(lon_a - lon_b) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    table = spark.createDataFrame(cities, "city string, monthly_cost double, lat double, lon double")
    got = {(r["city"], r["pos"]): (r["cheaper_city"], round(r["distance_km"], 5), r["saving_usd"]) for r in nearby.nearby_cheaper(table).collect()}
    want = {}
    for a in cities:
        near = sorted((round(km(a, b), 5), b[0], a[1] - b[1]) for b in cities if b[1] < a[1])[:5]
        want |= {(a[0], k): (name, far, saving) for k, (far, name, saving) in enumerate(near, 1)}
    assert got == want
    assert nearby.nearby_cheaper(table.limit(0)).isEmpty() and nearby.nearby_cheaper(table.where("monthly_cost = 5")).isEmpty()


def test_the_index_compares_a_city_with_itself(spark):
    def rows(city, *prices):
        return [(k, city, "rent", dt.datetime(2024 + (10 + k) // 12, (10 + k) % 12 + 1, 5), p) for k, p in enumerate(prices) if p is not None]

    history = spark.createDataFrame(
        rows("a", 100.0, 110.0, 121.0, None, 50.0, 100.0) + rows("dear", None, None, 9000.0) + rows("nowhere", 1.0, 2.0) + [(1, "a", "food", dt.datetime(2024, 12, 5), 1.0)],
        "run_id long, city string, metric string, fetched_at timestamp_ntz, price double",
    )
    places = spark.createDataFrame([(1, "a", "X"), (2, "dear", "X")], "place_id long, city string, country string")
    got = price_index.cost_index_monthly(history, history.limit(0), places).orderBy("month").collect()
    assert [(r["month"], r["pairs"], round(r["ratio"], 9), round(r["cost_index"], 9)) for r in got] == [
        (dt.date(2024, 12, 1), 1, 1.1, 110.0), (dt.date(2025, 1, 1), 1, 1.1, 121.0), (dt.date(2025, 4, 1), 1, 2.0, 200.0),
    ]


def test_access_changes_skip_pages_without_sections(spark, monkeypatch):
    log = [(k, "visa", 200, passport, dt.datetime(2024, month, 1)) for k, passport, month in ((1, "P", 1), (2, "P", 1), (3, "P", 2), (4, "P", 4), (5, "Q", 1))]
    log = spark.createDataFrame(log, "attempt_id long, kind string, status int, entity string, fetched_at timestamp_ntz")
    lists = [(1, "3 visa-free", 1, ["A", "B"]), (2, "4 visa-free", 1, ["A", "B"]), (4, "e-visa", 2, ["B", "A"]), (4, "visa-free", 1, ["A", "C"]), (5, "visa-free", 1, ["A"])]
    monkeypatch.setattr(visa, "good_pages", lambda log, kind: log)
    monkeypatch.setattr(visa, "visa_sections", lambda pages: spark.createDataFrame(lists, "attempt_id long, category string, section_pos int, countries array<string>"))
    got = visa.visa_access_changes(log).select("attempt_id", "country", "passport", F.month("fetched_at"), "note_before", "note_after")
    assert sorted(map(tuple, got.collect())) == [(4, "B", "P", 4, "Visa-free", "e-Visa"), (4, "C", "P", 4, None, "Visa-free")]
