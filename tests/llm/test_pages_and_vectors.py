"""Archives read back as written, and vector searches against brute force, on made-up rows."""

import gzip
import json
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from roamrank.llm import nearest_neighbours as small_worlds
from roamrank.llm import warc
from roamrank.llm.components import components
from roamrank.llm.nearest_neighbours import nearest_neighbours
from roamrank.llm.similar_vectors import similar_vectors


def test_archives_round_trip(spark, tmp_path):
    html = {1: "<p>é</p>", 2: None, 3: "", 4: "<p>é</p>", 5: "WARC/1.1\r\n\r\nnot a record\r\n\r\n", 6: "y" * 3_000_000, 7: "<p>é</p>"}
    pages = spark.createDataFrame([(k, f"http://example.org/a b{k}", v, 0) for k, v in html.items()], "page_id long, url string, html string, refers_to int")
    for part in ("streams", "members"):
        (tmp_path / part).mkdir()
    records = warc.normalise(warc.write_archives(pages, f"{tmp_path}/streams"), f"{tmp_path}/members")
    got = {r["page_id"]: r for r in warc.read_records(records, f"{tmp_path}/members").collect()}
    refers = {3: 2, 4: 1, 7: 1}
    assert {k: r["refers_to"] for k, r in got.items()} == {k: refers.get(k) for k in html}
    for k, text in html.items():
        data = (text or "").encode()
        assert (got[k]["payload_bytes"], got[k]["payload_digest"]) == (len(data), warc.payload_digest(data))
        assert got[k]["payload"] == (None if k in refers else data)
    for index in (tmp_path / "members").glob("*.index"):
        archive = index.with_suffix("").read_bytes()
        for row in map(json.loads, index.read_text().splitlines()):
            assert gzip.decompress(archive[row["offset"] : row["offset"] + row["length"]]).startswith(b"WARC/1.1\r\n")


def _vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 600)] + rng.normal(size=(600, 16)) * rng.choice([0.05, 0.2, 1.0], 600)[:, None]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [None] * 16), (1003, [float("nan")] * 16), (1004, [1.0])]
    return x, spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")


def test_similar_vectors_equal_all_pairs(spark):
    x, table = _vectors(spark)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(len(x))
    for _ in range(len(x)):
        lower = np.minimum(root, np.where(linked, root, len(x)).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in similar_vectors(table).collect()}
    assert got == {k: (int(linked[k].sum()), int(root[k]), root[k] == k) for k in range(len(x))} | {k: (0, k, True) for k in range(1000, 1005)}
    assert similar_vectors(table.limit(0)).count() == 0


def test_nearest_neighbours_find_most_of_the_true_ones(spark):
    x, table = _vectors(spark)
    got = nearest_neighbours(table, F.col("id") % 20 == 0, k=10).collect()
    right = 0
    for query in range(0, len(x), 20):
        scores = x @ x[query]
        scores[query] = -np.inf
        own = sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        np.testing.assert_allclose([r["score"] for r in own], scores[[r["vec_id"] for r in own]])
        right += len({r["vec_id"] for r in own} & set(np.argsort(-scores)[:10].tolist()))
    assert right >= 0.9 * len(got)
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(table.where("vec_id < 3"), F.lit(True)).count() == 6


def test_a_task_passes_on_only_the_nearest_over_all_its_graphs(spark):
    x = np.random.default_rng(5).normal(size=(600, 8))
    longest = float(np.sqrt((x * x).sum(axis=1)).max())
    graphs = [pickle.dumps(small_worlds.build_graph(np.arange(k, 600, 3), x[k::3], longest)) for k in range(3)]
    asked = pickle.dumps({"ids": np.arange(20), "vectors": x[:20]})
    batch = pa.RecordBatch.from_pydict({"graph": graphs, "asked": [0] * 3, "data": [asked] * 3})
    got = [r for b in small_worlds._search(iter([batch]), k=5, width=64) for r in b.to_pylist()]
    assert len(got) == 20 * 5
    scores = x[:20] @ x.T
    scores[np.arange(20), np.arange(20)] = -np.inf
    right = {(q, int(v)) for q in range(20) for v in np.argsort(-scores[q])[:5]}
    assert len(right & {(r["query_id"], r["vec_id"]) for r in got}) >= 0.9 * len(right)


def test_vectors_of_each_length_are_compared_among_themselves(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.01, 0.0]), (5, [0.0, 1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(table).collect()} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5)}
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest_neighbours(table, F.lit(True), k=5).collect()}
    assert got == {(1, 1): 2, (2, 1): 1, (3, 1): 4, (3, 2): 5, (4, 1): 3, (4, 2): 5, (5, 1): 4, (5, 2): 3}


def test_components_of_chains_stars_and_repeats(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(1, 51)} | {k: 100 for k in range(101, 160)} | {201: 200}
