"""Per-plan summaries against plain Python over the same plan results."""

from collections import defaultdict
from decimal import Decimal

from roamrank import queries as q
from roamrank.operators import reports
from roamrank.operators.common import materialize


def _mean(values):
    return float(sum(Decimal(v) for v in values)) / len(values)


def test_reports_match_python(spark, sf001):
    results = materialize(q.recommend_for_plans(spark, sf001))
    rows = [r.asDict() for r in results.collect()]
    by_plan = defaultdict(list)
    for r in rows:
        by_plan[r["plan_pos"]].append(r)

    best = {r["plan_pos"]: (r["city"], r["country"]) for r in reports.best_destination(results).collect()}
    assert best == {p: next((x["city"], x["country"]) for x in rs if x["rank"] == 1) for p, rs in by_plan.items()}

    def top(value, descending):
        out = {}
        for p, rs in by_plan.items():
            groups = defaultdict(list)
            for x in rs:
                if x["country"] is not None and x[value] is not None:
                    groups[x["country"]].append(x[value])
            means = [(c, _mean(v)) for c, v in groups.items()]
            means.sort(key=lambda cm: ((-cm[1] if descending else cm[1]), cm[0].encode()))
            out[p] = [c for c, _ in means[:5]]
        return out

    cheap = defaultdict(list)
    for r in reports.cheapest_countries(results).orderBy("plan_pos", "pos").collect():
        cheap[r["plan_pos"]].append(r["country"])
    assert {p: v for p, v in top("monthly_cost", False).items() if v} == dict(cheap)
    fast = defaultdict(list)
    for r in reports.fastest_countries(results).orderBy("plan_pos", "pos").collect():
        fast[r["plan_pos"]].append(r["country"])
    assert {p: v for p, v in top("avg_internet_mbps", True).items() if v} == dict(fast)

    share = {r["plan_pos"]: (r["visa_free_count"], r["visa_count"], r["visa_free_pct"], r["visa_pct"]) for r in reports.visa_share(results).collect()}
    for p, rs in by_plan.items():
        free = sum(1 for x in rs if x["visa_free"])
        assert share[p] == (free, len(rs) - free, round(100 * free / len(rs)), round(100 * (len(rs) - free) / len(rs)))

    dash = {r["plan_pos"]: r for r in reports.plan_dashboard(results).collect()}
    assert set(dash) == set(by_plan)
    for p, r in dash.items():
        assert (r["best_city"], r["best_country"]) == best[p]
        assert list(r["cheapest"]) == cheap.get(p, []) and list(r["fastest"]) == fast.get(p, [])


def test_map_markers_match_python(spark, sf001):
    results = materialize(q.recommend_for_plans(spark, sf001))
    places = q._t(spark, sf001).places.collect()
    first = {}
    for pl in sorted(places, key=lambda x: x["place_id"]):
        first.setdefault(pl["city"], pl)
    got = {(r["plan_pos"], r["rank"]): r for r in reports.map_markers(results, q._t(spark, sf001).places).collect()}
    by_plan = defaultdict(list)
    for r in results.collect():
        by_plan[r["plan_pos"]].append(r)
    want = {}
    for p, rs in by_plan.items():
        scores = [x["nomad_score"] for x in rs if x["nomad_score"] is not None]
        lo, hi = min(scores), max(scores)
        d = 1.0 if hi == lo else hi - lo
        for x in rs:
            pl = first.get(x["city"].strip())
            if pl is None or pl["lat"] is None or pl["lon"] is None:
                continue
            t = (x["nomad_score"] - lo) / d
            want[(p, x["rank"])] = (pl["lat"], pl["lon"], 50 + 300 * t, 0.25 + 0.75 * t, x["rank"] == 1)
    assert set(got) == set(want)
    for k, (lat, lon, size, inten, top) in want.items():
        g = got[k]
        assert (g["lat"], g["lon"], g["is_top"]) == (lat, lon, top)
        assert abs(g["size"] - size) < 1e-9 and abs(g["intensity"] - inten) < 1e-9
