"""Daily refreshes on following days, stops in between, and the ingest jobs, on small made-up pages."""

import datetime as dt
import os
import tempfile

import pytest

from roamrank.jobs import refresh, snapshot_store
from roamrank.schemas import FETCH_LOG
from tests.pages import FULL_COST_ROWS, cost_page, speed_page, visa_page

DAYS = [dt.date(2025, 7, d) for d in (1, 2, 3, 5)]


def log_of(spark, days, kinds=("cost", "speed", "visa")):
    """One run a day, each with a good page of every kind in ``kinds``."""
    pages = {
        "cost": ("Lisbon", cost_page(FULL_COST_ROWS)),
        "speed": ("global", speed_page([("1", "-", "Portugal", "80")], [("1", "-", "Portugal", "120")])),
        "visa": ("United States", visa_page([("Visa-free access", ["Portugal"])])),
    }
    rows = []
    for run, day in enumerate(days, 1):
        for k, kind in enumerate(("cost", "speed", "visa")):
            if kind in kinds:
                entity, html = pages[kind]
                at = dt.datetime.combine(day, dt.time(9, k))
                rows.append((10 * run + k, run, kind, entity, f"https://example.org/{kind}", 1, 200, None, html, at))
    return spark.createDataFrame(rows, FETCH_LOG)


@pytest.fixture(scope="module")
def lookups(spark):
    rules = [("rent", ["apartment", "city core"], None), ("utilities", ["utilities"], None)]
    return (
        spark.createDataFrame(rules, "metric string, keywords array<string>, quantity int"),
        spark.createDataFrame([(1, "Lisbon", "Portugal", 38.7, -9.1)], "place_id long, city string, country string, lat double, lon double"),
        spark.createDataFrame([(1, "Portugal", "Europe")], "country_id int, country string, region string"),
    )


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def live(spark, folder):
    entries = snapshot_store.last_entries(spark, f"{folder}/snapshots").collect()
    return {r["snapshot_date"] for r in entries if r["event"] == "stored"}


def test_four_refreshes_leave_one_live_day(spark, lookups, folder):
    log = log_of(spark, DAYS)
    for day in DAYS:
        rows = refresh.daily_refresh(spark, log, *lookups, folder, str(day)).collect()
        assert [(r["snapshot_date"], r["city"], r["visa_free"]) for r in rows] == [(day, "Lisbon", True)]
        assert live(spark, folder) == {day}
    assert [name for name in sorted(os.listdir(f"{folder}/snapshots")) if name.startswith("snapshot_date")] == ["snapshot_date=2025-07-05"]
    assert refresh.daily_refresh(spark, log, *lookups, folder, "2025-07-09").isEmpty() and live(spark, folder) == {DAYS[-1]}


@pytest.mark.parametrize("step", ["write_partitions", "log_days", "expire_days"])
def test_a_stop_loses_no_day_and_the_refresh_can_be_repeated(spark, lookups, folder, monkeypatch, step):
    log = log_of(spark, DAYS)
    refresh.daily_refresh(spark, log, *lookups, folder, str(DAYS[0])).collect()

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(snapshot_store, step, stop)
        with pytest.raises(InterruptedError):
            refresh.daily_refresh(spark, log, *lookups, folder, str(DAYS[1]))
    assert live(spark, folder) >= {DAYS[0]} and snapshot_store.live_store(spark, f"{folder}/snapshots").count() >= 1
    assert refresh.daily_refresh(spark, log, *lookups, folder, str(DAYS[1])).count() == 1
    assert live(spark, folder) == {DAYS[1]}
    assert {r["run_id"] for r in spark.read.parquet(f"{folder}/visa_lists").collect()} == {1, 2}


def test_history_expires_each_day_with_the_next(spark, lookups, folder):
    got = {tuple(r) for r in refresh.refresh_history(spark, log_of(spark, DAYS), *lookups, folder).collect()}
    assert got == {(str(run), day, 1, DAYS[run]) for run, day in enumerate(DAYS[:-1], 1)}
    assert live(spark, folder) == {DAYS[-1]}


def test_ingest_returns_current_runs_with_declared_types(spark, lookups, folder):
    assert refresh.cost_ingest(spark, log_of(spark, DAYS), lookups[0], folder).count() == 4
    rerun = refresh.cost_ingest(spark, log_of(spark, DAYS[:1]), lookups[0], folder)
    assert dict(rerun.dtypes)["run_id"] == "bigint" and [(r["run_id"], r["city"]) for r in rerun.collect()] == [(1, "Lisbon")]
    assert refresh.visa_ingest(spark, log_of(spark, DAYS), folder).count() == 4
    rerun = refresh.visa_ingest(spark, log_of(spark, DAYS[:1]), folder)
    assert dict(rerun.dtypes)["run_id"] == "bigint" and rerun.count() == 1


def test_ingest_without_pages_is_empty(spark, lookups, folder):
    assert refresh.visa_ingest(spark, log_of(spark, DAYS, kinds=["cost"]), folder).isEmpty()
    assert refresh.cost_ingest(spark, log_of(spark, DAYS, kinds=["visa"]), lookups[0], folder).isEmpty()


def test_many_runs_share_folders_and_are_replaced_singly(spark, folder):
    def write(runs, city):
        rows = spark.createDataFrame([(run, DAYS[run % 2], city) for run in runs], "run_id long, snapshot_date date, city string")
        snapshot_store.write_partitions(rows, f"{folder}/table", ["run_id", "snapshot_date"])

    write(range(100), "Lisbon")
    days = [name for name in os.listdir(f"{folder}/table") if name.startswith("snapshot_date")]
    assert len(days) == 2 and all(len(os.listdir(f"{folder}/table/{day}")) <= snapshot_store.RUN_FOLDERS for day in days)
    write([3, 4], "Porto")
    stored = {(r["run_id"], r["snapshot_date"], r["city"]) for r in spark.read.parquet(f"{folder}/table").collect()}
    assert stored == {(run, DAYS[run % 2], "Porto" if run in (3, 4) else "Lisbon") for run in range(100)}


def test_backfill_adds_only_missing_runs(spark, lookups, folder):
    def files():
        return {f"{place}/{name}" for place, _, names in os.walk(f"{folder}/backfill") for name in names if name.endswith(".parquet")}

    assert refresh.snapshot_backfill(spark, log_of(spark, DAYS[:2]), *lookups, folder).count() == 2
    before = files()
    rows = refresh.snapshot_backfill(spark, log_of(spark, DAYS), *lookups, folder).collect()
    assert sorted((r["run_id"], r["snapshot_date"]) for r in rows) == list(enumerate(DAYS, 1))
    assert before < files()
    again = files()
    assert refresh.snapshot_backfill(spark, log_of(spark, DAYS), *lookups, folder).count() == 4 and files() == again
