from collections import defaultdict
from decimal import Decimal

import pytest

from spendlens.operators import communities as cm
from spendlens.operators import network as net

F7 = [("v1", "U1", 10), ("v2", "U1", 10), ("v3", "U2", 10), ("v4", "U2", 10), ("v2", "U2", 1)]


def _edges(spark, rows):
    return spark.createDataFrame([(v, u, Decimal(w)) for v, u, w in rows], "vendor string, unit string, weight decimal(22,2)")


def test_degrees_fixture(spark):
    e = _edges(spark, F7)
    wd = {(r["node_type"], r["node"]): float(r["weighted_degree"]) for r in net.weighted_degree(e).collect()}
    assert wd[("mess", "U2")] == 21 and wd[("mess", "U1")] == 20 and wd[("vendor", "v2")] == 11
    dc = {(r["node_type"], r["node"]): r["degree_centrality"] for r in net.degree_centrality(e).collect()}
    assert dc[("mess", "U2")] == pytest.approx(0.6) and dc[("vendor", "v2")] == pytest.approx(0.4)
    assert dc[("vendor", "v1")] == pytest.approx(0.2)


@pytest.mark.parametrize("method", ["greedy", "louvain"])
def test_planted_communities(spark, method):
    rows = cm.detect(_edges(spark, F7), method).collect()
    groups = defaultdict(set)
    for r in rows:
        groups[r["community_id"]].add(r["node"])
    assert sorted(map(sorted, groups.values())) == [["U1", "v1", "v2"], ["U2", "v3", "v4"]]
    assert rows[0]["modularity"] == pytest.approx(40 / 41 - 0.5, abs=1e-9)


def test_same_name_vendor_and_unit_are_two_nodes(spark):
    e = _edges(spark, [("UNKNOWN", "UNKNOWN", 5), ("a", "UNKNOWN", 3)])
    nodes = {(r["node_type"], r["node"]) for r in net.network_nodes(e).collect()}
    assert ("vendor", "UNKNOWN") in nodes and ("mess", "UNKNOWN") in nodes and len(nodes) == 3


def _check_partition(edges, rows, connected):
    m = sum(w for _, _, w in edges)
    comm = {(r["node_type"], r["node"]): r["community_id"] for r in rows}
    deg = defaultdict(float)
    inside = defaultdict(float)
    between = defaultdict(float)
    adj = defaultdict(set)
    for v, u, w in edges:
        a, b = ("vendor", v), ("mess", u)
        deg[a] += w
        deg[b] += w
        ca, cb = comm[a], comm[b]
        if ca == cb:
            inside[ca] += w
            adj[a].add(b)
            adj[b].add(a)
        else:
            between[tuple(sorted((ca, cb)))] += w
    dc = defaultdict(float)
    for node, d in deg.items():
        dc[comm[node]] += d
    q = sum(inside[c] / m - (dc[c] / (2 * m)) ** 2 for c in dc)
    assert rows[0]["modularity"] == pytest.approx(q, abs=1e-9)
    for (a, b), w in between.items():
        assert w / m - dc[a] * dc[b] / (2 * m * m) <= 1e-12
    if connected:
        members = defaultdict(list)
        for node, c in comm.items():
            members[c].append(node)
        for c, nodes in members.items():
            seen, stack = {nodes[0]}, [nodes[0]]
            while stack:
                for nb in adj[stack.pop()]:
                    if nb not in seen:
                        seen.add(nb)
                        stack.append(nb)
            assert len(seen) == len(nodes)
    single = sum(-((d / (2 * m)) ** 2) for d in deg.values())
    assert q >= single - 1e-12
    sizes = defaultdict(int)
    for c in comm.values():
        sizes[c] += 1
    ids = sorted(sizes)
    assert ids == list(range(1, len(ids) + 1))
    assert [sizes[i] for i in ids] == sorted(sizes.values(), reverse=True)


@pytest.mark.parametrize("method", ["greedy", "louvain"])
def test_partition_laws_on_sheets(spark, small_dir, method):
    from spendlens.plans import network

    edges_df = network.network_edges(spark, small_dir).where("weight > 0")
    edges = [(r["vendor"], r["unit"], float(r["weight"])) for r in edges_df.collect()]
    rows = cm.detect(edges_df, method).collect()
    _check_partition(edges, rows, connected=(method == "greedy"))


def test_node_tables_are_not_sent_through_the_driver(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (3, 2, 2.0)], "src long, dst long, w double")
    membership = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "id long, c long")
    graph = cm._community_graph(edges, membership)
    assert sorted(r.w for r in graph.where("kind = 0").collect()) == [1.0, 2.0]
    plan = cm._pointers(graph, 3.0)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BroadcastExchange" not in plan
