"""Graph operators on hand-worked graphs and against brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from alpenglow.operators import graph as g
from alpenglow.operators.communities import greedy_merges, number_communities


@pytest.fixture(scope="module")
def barbell(spark):
    """Triangles n0-n1-n2 and n3-n4-n5 joined by the edge n2-n3; unit costs and weights."""
    ids = [f"n{i}" for i in range(6)]
    pairs = [(0, 1), (0, 2), (1, 2), (3, 4), (3, 5), (4, 5), (2, 3)]
    v = spark.createDataFrame([(i,) for i in ids], "node_id string")
    e = spark.createDataFrame([(ids[a], ids[b], 1.0, 1.0) for a, b in pairs],
                              "src string, dst string, distance double, weight double")
    return v, e


def _by_id(df, col):
    return {r["node_id"]: r[col] for r in df.collect()}


def test_density_and_paths(spark, barbell):
    v, e = barbell
    d = g.density(v, e).first()
    assert (d["n_nodes"], d["n_edges"]) == (6, 7)
    assert d["density"] == pytest.approx(7 / 15)
    comp = g.connected_components(v, e)
    s = g.hop_path_summary(v, e, comp).first()
    assert s["is_connected"] and s["n_nodes"] == 6
    assert s["diameter"] == 3
    assert s["mean_path_length"] == pytest.approx(1.8)


def test_clustering(spark, barbell):
    v, e = barbell
    c = _by_id(g.clustering(v, e, weighted=False), "clustering")
    assert sum(c.values()) / 6 == pytest.approx(7 / 9)
    cw = _by_id(g.clustering(v, e, weighted=True), "clustering")
    assert cw["n0"] == pytest.approx(1.0) and cw["n2"] == pytest.approx(1 / 3)


def test_centralities(spark, barbell):
    v, e = barbell
    b = _by_id(g.betweenness(v, e), "betweenness")
    assert b["n2"] == pytest.approx(0.6) and b["n3"] == pytest.approx(0.6)
    assert b["n0"] == pytest.approx(0.0)
    c = _by_id(g.closeness(v, e), "closeness")
    assert c["n2"] == pytest.approx(5 / 7) and c["n0"] == pytest.approx(0.5)
    pr = _by_id(g.pagerank(v, e), "pagerank")
    assert pr["n2"] == pytest.approx(0.208029, abs=1e-6)
    assert pr["n0"] == pytest.approx(0.145985, abs=1e-6)
    assert sum(pr.values()) == pytest.approx(1.0)


def test_communities(spark, barbell):
    v, e = barbell
    comm = number_communities(greedy_merges(v, e).labels)
    lab = _by_id(comm, "community")
    assert lab["n0"] == lab["n1"] == lab["n2"] == 0
    assert lab["n3"] == lab["n4"] == lab["n5"] == 1
    q = g.modularity(e, comm).first()
    assert q["n_communities"] == 2 and q["modularity"] == pytest.approx(5 / 14)


def test_isolated_vertex_and_second_component(spark):
    v = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("z",)], "node_id string")
    e = spark.createDataFrame([("a", "b", 1.0, 0.5), ("c", "d", 2.0, 1 / 3)],
                              "src string, dst string, distance double, weight double")
    comp = {r["node_id"]: r for r in g.connected_components(v, e).collect()}
    assert comp["z"]["component"] == "z" and comp["z"]["component_size"] == 1
    assert comp["a"]["in_largest"] and not comp["c"]["in_largest"]
    assert comp["a"]["n_components"] == 3
    pr = _by_id(g.pagerank(v, e), "pagerank")
    assert sum(pr.values()) == pytest.approx(1.0)
    assert pr["a"] == pytest.approx(pr["c"])
    pairs = spark.createDataFrame([(1, "a", "b"), (2, "a", "c"), (3, "a", "q")],
                                  "pair_index int, source string, target string")
    paths = {r["pair_index"]: r for r in g.cheapest_paths(v, e, pairs).collect()}
    assert paths[1]["status"] == "ok" and paths[1]["path"] == ["a", "b"]
    assert paths[2]["status"] == "unreachable" and paths[2]["cost"] is None
    assert paths[3]["status"] == "missing"


def test_weighted_shortest_path_prefers_cheap_detour(spark):
    v = spark.createDataFrame([(x,) for x in "abcd"], "node_id string")
    e = spark.createDataFrame([("a", "d", 5.0, 1.0), ("a", "b", 1.0, 1.0), ("b", "c", 1.0, 1.0),
                               ("c", "d", 1.0, 1.0)],
                              "src string, dst string, distance double, weight double")
    pairs = spark.createDataFrame([(1, "a", "d")], "pair_index int, source string, target string")
    r = g.cheapest_paths(v, e, pairs).first()
    assert r["cost"] == pytest.approx(3.0) and r["hops"] == 3 and r["path"] == ["a", "b", "c", "d"]


def test_exact_knn_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    pts = rng.normal(size=(60, 3))
    pts[10] = pts[11] = pts[12] = pts[13] = pts[14] = pts[15] = pts[16] = pts[3]
    ids = [f"p{i:02d}" for i in range(len(pts))]
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in zip(ids, pts)],
                               "node_id string, x double, y double, z double")
    got = {(r["node_id"], r["rank"]): (r["neighbour_id"], r["distance"])
           for r in g.exact_knn(df, "node_id", ["x", "y", "z"], 5).collect()}
    for i, a in enumerate(ids):
        d = sorted((math.dist(pts[i], pts[j]), b) for j, b in enumerate(ids) if b != a)[:5]
        for rank, (dist, b) in enumerate(d, start=1):
            assert got[(a, rank)][0] == b
            assert got[(a, rank)][1] == pytest.approx(dist, abs=1e-12)


def test_a_tight_cluster_with_one_far_point_makes_few_candidates(spark):
    rng = np.random.default_rng(2)
    pts = np.vstack([rng.normal(size=(1500, 3)) * 1e-6, [[1e6, 0, 0]], [[1e6 + 1, 0, 0]]])
    df = spark.createDataFrame([(f"p{i:04d}", i, *map(float, p)) for i, p in enumerate(pts)],
                               "_id string, _site long, _x0 double, _x1 double, _x2 double")
    found = g.nearby(df, ["_site", "_x0", "_x1", "_x2"], ["_x0", "_x1", "_x2"], 6)
    counts = {r["_site"]: r["count"] for r in found.groupBy("_site").count().collect()}
    assert len(counts) == len(pts) and min(counts.values()) >= 6
    assert sum(counts.values()) < 400 * len(pts)  # all pairs would be 1,500 per point
    near = g.exact_knn(df.withColumnRenamed("_id", "node_id").drop("_site"), "node_id", ["_x0", "_x1", "_x2"], 5)
    far = near.filter("node_id = 'p1500' and rank = 1").first()
    assert (far["neighbour_id"], far["distance"]) == ("p1501", 1.0)


def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    n, stored = 10_000, []
    ids = np.random.default_rng(1).permutation(n)
    edges = spark.createDataFrame([(f"{a:05d}", f"{b:05d}") for a, b in zip(ids, ids[1:])], "src string, dst string")
    monkeypatch.setattr(g, "cut_lineage", lambda df, store=g.cut_lineage: (stored.append(1), store(df))[1])
    roots = g.component_roots(edges)
    assert roots.count() == n - 1 and [r[0] for r in roots.select("on").distinct().collect()] == ["00000"]
    assert len(stored) <= 2 * 16


def test_batches_of_sources_add_up(spark):
    rng = np.random.default_rng(6)
    v = spark.createDataFrame([(f"v{i}",) for i in range(8)], "node_id string")
    e = spark.createDataFrame([(f"v{a}", f"v{b}", float(rng.integers(1, 4))) for a, b in
                               itertools.combinations(range(7), 2) if rng.uniform() < 0.5],
                              "src string, dst string, distance double")
    assert _by_id(g.closeness(v, e, batch_pairs=20), "closeness") == pytest.approx(_by_id(g.closeness(v, e), "closeness"))
    assert _by_id(g.betweenness(v, e, batch_pairs=20), "betweenness") == pytest.approx(
        _by_id(g.betweenness(v, e), "betweenness"))
    parts = g.connected_components(v, e)
    assert g.hop_path_summary(v, e, parts, batch_pairs=20).first() == g.hop_path_summary(v, e, parts).first()


def test_knn_with_few_points(spark):
    df = spark.createDataFrame([("a", 0.0, 0.0, 0.0), ("b", 1.0, 0.0, 0.0), ("c", 0.0, 2.0, 0.0)],
                               "node_id string, x double, y double, z double")
    out = g.exact_knn(df, "node_id", ["x", "y", "z"], 5).collect()
    assert len(out) == 6
    e = g.knn_graph_edges(g.exact_knn(df, "node_id", ["x", "y", "z"], 1)).collect()
    assert {(r["src"], r["dst"]) for r in e} == {("a", "b"), ("a", "c")}


def test_betweenness_with_two_vertices_at_one_place(spark):
    v = spark.createDataFrame([("a",), ("b",), ("s",), ("t",)], "node_id string")
    e = spark.createDataFrame([("a", "b", 0.0), ("a", "s", 1.0), ("b", "s", 1.0),
                               ("a", "t", 1.0), ("b", "t", 1.0)],
                              "src string, dst string, distance double")
    # s and t are joined by s-a-t and s-b-t; the longer s-a-b-t takes a needless step
    got = _by_id(g.betweenness(v, e), "betweenness")
    assert got == pytest.approx({"a": 1 / 6, "b": 1 / 6, "s": 0.0, "t": 0.0})


def test_betweenness_brute_force_on_random_graph(spark):
    rng = np.random.default_rng(4)
    n = 9
    ids = [f"v{i}" for i in range(n)]
    edges = {}
    for a, b in itertools.combinations(range(n), 2):
        if rng.uniform() < 0.35:
            edges[(a, b)] = float(rng.integers(1, 4))
    v = spark.createDataFrame([(i,) for i in ids], "node_id string")
    e = spark.createDataFrame([(ids[a], ids[b], w, 1.0) for (a, b), w in edges.items()],
                              "src string, dst string, distance double, weight double")
    got = _by_id(g.betweenness(v, e), "betweenness")
    # brute force: enumerate simple paths with Floyd-Warshall distances and path counts
    inf = float("inf")
    dist = [[0.0 if i == j else inf for j in range(n)] for i in range(n)]
    for (a, b), w in edges.items():
        dist[a][b] = dist[b][a] = w
    for k in range(n):
        for i in range(n):
            for j in range(n):
                dist[i][j] = min(dist[i][j], dist[i][k] + dist[k][j])
    adj = {i: [] for i in range(n)}
    for (a, b), w in edges.items():
        adj[a].append((b, w))
        adj[b].append((a, w))
    sigma = [[0] * n for _ in range(n)]
    for s in range(n):
        order = sorted(range(n), key=lambda x: dist[s][x])
        sigma[s][s] = 1
        for x in order:
            for y, w in adj[x]:
                if dist[s][x] + w == dist[s][y] and dist[s][y] < inf:
                    sigma[s][y] += sigma[s][x]
    for vtx in range(n):
        total = 0.0
        for s in range(n):
            for t in range(n):
                if len({s, t, vtx}) < 3 or dist[s][t] == inf:
                    continue
                if dist[s][vtx] + dist[vtx][t] == dist[s][t]:
                    total += sigma[s][vtx] * sigma[vtx][t] / sigma[s][t]
        assert got[ids[vtx]] == pytest.approx(total / ((n - 1) * (n - 2)), abs=1e-12)


def plain_greedy(nodes, edges):
    """Merge one best pair at a time, looking at all pairs; returns members by name and the merges."""
    total = sum(edges.values())
    groups = {n: {n} for n in nodes}

    def between(a, b):
        return sum(w for (x, y), w in edges.items() if (x in a and y in b) or (x in b and y in a))

    def strength(a):
        return sum(w * ((x in a) + (y in a)) for (x, y), w in edges.items())

    merges = []
    while True:
        options = [(-round(2 * (w / (2 * total) - strength(groups[a]) * strength(groups[b]) / (2 * total) ** 2), 12),
                    a, b) for a, b in itertools.combinations(sorted(groups), 2)
                   if (w := between(groups[a], groups[b]))]
        if not options or min(options)[0] >= 0:
            return groups, merges
        gain, a, b = min(options)
        groups[a] |= groups.pop(b)
        merges.append((a, b, -gain, len(groups[a])))


@pytest.mark.parametrize("window_links", [1, 12, 40, 100_000])
def test_merges_equal_plain_greedy_in_every_window(spark, window_links):
    rng = np.random.default_rng(9)
    nodes = [f"q{i:02d}" for i in range(22)]
    edges = {(a, b): float(rng.integers(1, 4)) for a, b in itertools.combinations(nodes[:-1], 2)
             if rng.uniform() < (0.5 if (int(a[1:]) < 10) == (int(b[1:]) < 10) else 0.05)}
    v = spark.createDataFrame([(n,) for n in nodes], "node_id string")
    e = spark.createDataFrame([(*k, w) for k, w in edges.items()], "src string, dst string, weight double")
    merges = greedy_merges(v, e, window_links=window_links)
    log = sorted(merges.log.collect())
    groups, expected = plain_greedy(nodes, edges)
    assert [(r.community_a, r.community_b, r.merged_size) for r in log] == [(a, b, n) for a, b, _, n in expected]
    assert [r.gain for r in log] == pytest.approx([gain for _, _, gain, _ in expected], abs=1e-11)
    assert {r.node_id: r.community for r in merges.labels.collect()} == {
        n: name for name, members in groups.items() for n in members}
    steps = np.diff([r.modularity for r in log])
    assert steps == pytest.approx([r.gain for r in log[1:]], abs=1e-12)
    assert len(log) == len(nodes) - len(groups)
    last = g.modularity(e, number_communities(merges.labels)).first()["modularity"]
    assert log[-1].modularity == pytest.approx(last, abs=1e-12)


def test_a_graph_without_edges_has_no_merges(spark):
    v = spark.createDataFrame([("a",), ("b",)], "node_id string")
    merges = greedy_merges(v, spark.createDataFrame([], "src string, dst string, weight double"))
    assert merges.log.count() == 0 and merges.labels.count() == 2
