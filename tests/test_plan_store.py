"""The plan store edits against a plain sequential replay, and compare/lookup on small plans.

The small plans and edits built here are made up for the tests.
"""

import datetime as dt

import pytest

from roamrank import queries as q
from roamrank.plans import lookup


def brute_replay(plans, changes, actions=("upsert", "rename", "delete")):
    """Apply edits one by one on a list, exactly as a single-machine store would."""
    store_rows = [dict(r) for r in sorted(plans, key=lambda r: r["plan_pos"])]
    seen = set()
    for c in sorted(changes, key=lambda r: r["change_id"]):
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        act = c["action"].strip().lower()
        if act not in actions:
            continue
        same = [p for p in store_rows if p["id"] == c["plan_id"]]
        if act == "delete":
            store_rows = [p for p in store_rows if p["id"] != c["plan_id"]]
        elif act == "rename":
            if same and c["new_name"] is not None and c["new_name"].strip():
                min(same, key=lambda p: p["plan_pos"])["name"] = c["new_name"]
        else:
            created = c["changed_at"].replace(microsecond=0)
            if same:
                target = min(same, key=lambda p: p["plan_pos"])
                target.update(name=c["new_name"] or "", filters_json=c["filters_json"], created_at=created)
            else:
                store_rows.append(dict(plan_pos=c["change_id"], id=c["plan_id"], name=c["new_name"] or "",
                                       created_at=created, filters_json=c["filters_json"]))
    return sorted((p["plan_pos"], p["id"], p["name"], p["created_at"], p["filters_json"]) for p in store_rows)


def test_plan_compare_defaults_and_order(spark):
    plans = spark.createDataFrame(
        [(1, "a", "First", None, '{"zeta": "z", "region": "Asia", "budget": "1"}'),
         (2, "b", "Second", None, '{"budget": "2", "extra": "e"}')],
        "plan_pos bigint, id string, name string, created_at timestamp_ntz, filters_json string")
    reqs = spark.createDataFrame([(1, None, None), (2, "nope", "First"), (3, "nope", "nada")], "request_id bigint, plan_a string, plan_b string")
    rows = [tuple(r) for r in lookup.plan_compare(reqs, plans).orderBy("request_id", "pos").collect()]
    assert rows[:4] == [(1, 1, "budget", "1", "2"), (1, 2, "region", "Asia", None), (1, 3, "zeta", "z", None), (1, 4, "extra", None, "e")]
    assert [r for r in rows if r[0] == 2] == [(2, 1, "budget", "1", "1"), (2, 2, "region", "Asia", "Asia"), (2, 3, "zeta", "z", "z")]
    assert not [r for r in rows if r[0] == 3]


def test_export_reads_back(spark, sf001):
    import json

    t = q._t(spark, sf001)
    out = {r["plan_pos"]: json.loads(r["json"]) for r in lookup.plans_export_json(t.plans).collect()}
    for p in t.plans.collect():
        obj = out[p["plan_pos"]]
        assert list(obj) == ["id", "name", "created_at", "filters"]
        assert obj["id"] == p["id"] and obj["name"] == p["name"]
        try:
            want = json.loads(p["filters_json"])
        except ValueError:
            want = None
        assert obj["filters"] == (want if isinstance(want, dict) else None)
