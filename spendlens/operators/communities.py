"""Modularity communities of a weighted graph, as rounds of DataFrame jobs.

Modularity of a partition is Q = Σ_c (L_c / m − (D_c / 2m)²), with m the
total edge weight, L_c the weight inside community c and D_c its summed
weighted degree.  Merging communities a and b changes Q by
g(a, b) = w_ab / m − D_a·D_b / (2m²).

**Greedy merging.**  Merging one best pair per round, as the classic
Clauset-Newman-Moore heap does, needs as many rounds as merges.  Instead,
every round each community points at its neighbour with the largest
positive gain.  A community is *stationary* when it has no pointer, or when
it and its target point at each other and it has the smaller id; every
non-stationary community whose target is stationary moves into that target.
A receiver accepts all its movers when a lower bound on the joint gain,
Σ g_i − ((Σ D_i)² − Σ D_i²) / (4m²), is positive, and otherwise only its
best one.  Every round therefore raises Q, merges only communities joined by
an edge (so communities stay connected), and the rounds stop when no pair
of neighbouring communities has a positive gain.

**Louvain.**  Louvain's first phase moves single nodes between communities.
Nodes of one side of the bipartite graph are never adjacent, so all nodes
of one side move together in a sweep; the sweep is kept only if the exact Q
rises.  The aggregation phase then works on communities as super-nodes,
which is the merging above.

All round state (community edges, degrees, merges) is written to the shared
work folder every round and read back, so lineage and planning cost stay
flat and a lost executor costs at most one round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.config import materialize
from spendlens.operators.ranking import with_positions

EPS = 1e-15


def _with(rows: DataFrame, nodes: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join with a table of up to one row per node.

    Such tables grow with the network and are joined many times a round.  They are
    shuffled, as every broadcast would send them through Spark's driver.
    """
    return rows.join(nodes.hint("shuffle_hash"), key, how)


def node_ids(edges: DataFrame) -> DataFrame:
    """Dense integer ids for the nodes (node_type, node) of a vendor-unit edge list."""
    nodes = edges.select(F.lit("vendor").alias("node_type"), F.col("vendor").alias("node")).unionByName(
        edges.select(F.lit("mess").alias("node_type"), F.col("unit").alias("node"))
    ).distinct()
    return with_positions(nodes, ["node_type", "node"], position="id")


def id_edges(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """(src, dst, w): vendor id, unit id, weight as a double."""
    v = ids.where(F.col("node_type") == "vendor").select(F.col("node").alias("vendor"), F.col("id").alias("src"))
    u = ids.where(F.col("node_type") == "mess").select(F.col("node").alias("unit"), F.col("id").alias("dst"))
    return _with(_with(edges, v, "vendor"), u, "unit").select("src", "dst", F.col("weight").cast("double").alias("w"))


def _both_ways(e: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    return e.select(F.col(a).alias("x"), F.col(b).alias("y"), "w").unionByName(
        e.select(F.col(b).alias("x"), F.col(a).alias("y"), "w")
    )


def node_degrees(e: DataFrame) -> DataFrame:
    return _both_ways(e).groupBy(F.col("x").alias("id")).agg(F.sum("w").alias("k"))


def modularity(e: DataFrame, membership: DataFrame, m: float) -> float:
    """Q of the partition ``membership(id, c)`` of the graph ``e(src, dst, w)``."""
    mem_s = membership.select(F.col("id").alias("src"), F.col("c").alias("cs"))
    mem_d = membership.select(F.col("id").alias("dst"), F.col("c").alias("cd"))
    inside = _with(_with(e, mem_s, "src"), mem_d, "dst").where(F.col("cs") == F.col("cd")).agg(F.sum("w")).first()[0] or 0.0
    deg = _with(node_degrees(e), membership, "id").groupBy("c").agg(F.sum("k").alias("D"))
    sq = deg.agg(F.sum(F.col("D") * F.col("D"))).first()[0] or 0.0
    return inside / m - sq / (4.0 * m * m)


# The community graph is one table (a, b, w, kind): kind 0 rows are the
# weights between communities a < b, kind 1 rows (a = b) carry a community's
# summed degree.  Contracting it is a single remap-and-aggregate.
EDGE, DEGREE = 0, 1


def _community_graph(e: DataFrame, membership: DataFrame) -> DataFrame:
    mem_s = membership.select(F.col("id").alias("src"), F.col("c").alias("a"))
    mem_d = membership.select(F.col("id").alias("dst"), F.col("c").alias("b"))
    ce = _with(_with(e, mem_s, "src"), mem_d, "dst").select("a", "b", "w", F.lit(EDGE).alias("kind"))
    deg = _with(node_degrees(e), membership, "id").select(
        F.col("c").alias("a"), F.col("c").alias("b"), F.col("k").alias("w"), F.lit(DEGREE).alias("kind")
    )
    return _contract(ce.unionByName(deg))


def _contract(g: DataFrame) -> DataFrame:
    """Drop edges inside a community, orient the rest a < b, and sum."""
    g = g.where((F.col("kind") == DEGREE) | (F.col("a") != F.col("b")))
    return g.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "w", "kind").groupBy(
        "a", "b", "kind"
    ).agg(F.sum("w").alias("w"))


def _pointers(graph: DataFrame, m: float) -> DataFrame:
    """Each community's neighbour with the largest positive merge gain (ties: smaller id)."""
    ce = graph.where(F.col("kind") == EDGE)
    deg = graph.where(F.col("kind") == DEGREE).select(F.col("a").alias("c"), F.col("w").alias("D"))
    d = _both_ways(ce, "a", "b")
    d = _with(d, deg.select(F.col("c").alias("x"), F.col("D").alias("Dx")), "x")
    d = _with(d, deg.select(F.col("c").alias("y"), F.col("D").alias("Dy")), "y")
    d = d.withColumn("g", F.col("w") / m - F.col("Dx") * F.col("Dy") / (2.0 * m * m)).where(F.col("g") > EPS)
    return d.groupBy("x").agg(F.max(F.struct("g", (-F.col("y")).alias("ny"), "y", "Dx")).alias("b")).select(
        "x", F.col("b.y").alias("t"), F.col("b.g").alias("g"), F.col("b.Dx").alias("Dx")
    )


def _merge_round(best: DataFrame, m: float) -> DataFrame:
    """Mapping (mover x → receiver t) of one round of safe merges."""
    t1 = best.select(F.col("x").alias("t"), F.col("t").alias("tt"))
    t2 = best.select(F.col("x").alias("tt"), F.col("t").alias("ttt"))
    chain = _with(_with(best, t1, "t", "left"), t2, "tt", "left")
    # x is stationary when it is the smaller end of a mutual pair; its target
    # is stationary when it has no pointer or is the smaller end of its pair.
    x_stays = (F.col("tt") == F.col("x")) & (F.col("x") < F.col("t"))
    t_stays = F.col("tt").isNull() | ((F.col("ttt") == F.col("t")) & (F.col("t") < F.col("tt")))
    moving = chain.where(~x_stays & t_stays).select("x", "t", "g", "Dx")
    stats = moving.groupBy("t").agg(
        F.sum("g").alias("sg"),
        F.sum("Dx").alias("sd"),
        F.sum(F.col("Dx") * F.col("Dx")).alias("sd2"),
        F.max(F.struct("g", (-F.col("x")).alias("nx"), "x")).alias("top"),
    )
    lb = F.col("sg") - (F.col("sd") * F.col("sd") - F.col("sd2")) / (4.0 * m * m)
    stats = stats.select("t", (lb > 0).alias("all"), F.col("top.x").alias("top_x"))
    return (
        _with(moving, stats, "t")
        .where(F.col("all") | (F.col("x") == F.col("top_x")))
        .select("x", "t")
    )


def _apply(mapping: DataFrame, membership: DataFrame) -> DataFrame:
    m = mapping.select(F.col("x").alias("c"), F.col("t").alias("nc"))
    return _with(membership, m, "c", "left").select("id", F.coalesce("nc", "c").alias("c"))


def _remap_graph(graph: DataFrame, mapping: DataFrame) -> DataFrame:
    ma = mapping.select(F.col("x").alias("a"), F.col("t").alias("na"))
    mb = mapping.select(F.col("x").alias("b"), F.col("t").alias("nb"))
    moved = _with(_with(graph, ma, "a", "left"), mb, "b", "left").select(
        F.coalesce("na", "a").alias("a"), F.coalesce("nb", "b").alias("b"), "w", "kind"
    )
    return _contract(moved)


def merge_communities(
    e: DataFrame, membership: DataFrame, m: float, membership_every: int = 4
) -> DataFrame:
    """Run merge rounds until no neighbouring pair has a positive gain.

    Each round's pointers, merges and the contracted community graph are written to
    the shared work folder and read back as plain scans (a checkpoint would
    carry the producing plan's constraints, which compound over rounds).
    Membership gains one join per round and is written every
    ``membership_every`` rounds.
    """
    membership = materialize(membership, "membership")
    graph = materialize(_community_graph(e, membership), "community-graph")
    for r in itertools.count():
        # Stored, as the merges follow each pointer to the next one and on.
        pointers = materialize(_pointers(graph, m), "pointers")
        mapping = materialize(_merge_round(pointers, m), "merges")
        if not mapping.take(1):
            break
        membership = _apply(mapping, membership)
        if (r + 1) % membership_every == 0:
            membership = materialize(membership, "membership")
        graph = materialize(_remap_graph(graph, mapping), "community-graph")
    return materialize(membership, "membership")


def local_moves(e: DataFrame, ids: DataFrame, membership: DataFrame, m: float) -> DataFrame:
    """Louvain's node-moving phase, one bipartite side per sweep, kept only if Q rises."""
    side_of = ids.select("id", "node_type")
    k = materialize(node_degrees(e), "node-degrees")
    q = modularity(e, membership, m)
    stale = 0
    for sweep in itertools.count():
        side = "vendor" if sweep % 2 == 0 else "mess"
        deg = _with(k, membership, "id").groupBy("c").agg(F.sum("k").alias("D"))
        nb = _with(_both_ways(e), side_of.where(F.col("node_type") == side).select(F.col("id").alias("x")), "x", "left_semi")
        nb = _with(nb, membership.select(F.col("id").alias("y"), F.col("c").alias("cy")), "y")
        kin = nb.groupBy("x", "cy").agg(F.sum("w").alias("kin"))
        cur = membership.select(F.col("id").alias("x"), F.col("c").alias("cx"))
        kin = _with(_with(kin, cur, "x"), k.select(F.col("id").alias("x"), "k"), "x")
        own = kin.where(F.col("cy") == F.col("cx")).select("x", F.col("kin").alias("kown"))
        cand = _with(kin.where(F.col("cy") != F.col("cx")), own, "x", "left").fillna(0.0, ["kown"])
        cand = _with(cand, deg.select(F.col("c").alias("cy"), F.col("D").alias("Dy")), "cy")
        cand = _with(cand, deg.select(F.col("c").alias("cx"), F.col("D").alias("Dx")), "cx")
        gain = (F.col("kin") - F.col("kown")) / m - F.col("k") * (F.col("Dy") - F.col("Dx") + F.col("k")) / (2.0 * m * m)
        best = cand.withColumn("gain", gain).where(F.col("gain") > EPS).groupBy("x").agg(
            F.max(F.struct("gain", (-F.col("cy")).alias("n"), "cy")).alias("b")
        ).select(F.col("x").alias("id"), F.col("b.cy").alias("nc"))
        if not best.take(1):
            stale += 1
            if stale >= 2:
                break
            continue
        moved = materialize(_with(membership, best, "id", "left").select("id", F.coalesce("nc", "c").alias("c")), "moves")
        q_new = modularity(e, moved, m)
        if q_new > q + EPS:
            membership, q, stale = moved, q_new, 0
        else:
            stale += 1
            if stale >= 2:
                break
    return membership


def detect(edges: DataFrame, method: str = "greedy") -> DataFrame:
    """Communities of a vendor-unit edge list (vendor, unit, weight).

    Edges of no or negative weight draw nothing together, but their nodes count:
    every node is in one community, if only in its own.

    Returns (node_type, node, community_id, modularity); ids run from 1 by
    community size descending, ties by the smallest (node_type, node).  The
    result is written once to the shared work folder and returned as a scan.
    """
    ids = node_ids(edges)
    e = materialize(id_edges(edges.where(F.col("weight") > 0), ids), "edges")
    m = e.agg(F.sum("w")).first()[0] or 0.0
    membership = ids.select("id", F.col("id").alias("c"))
    if m > 0:
        if method == "louvain":
            membership = local_moves(e, ids, membership, m)
        elif method != "greedy":
            raise ValueError(f"unknown method {method!r}")
        membership = merge_communities(e, membership, m)
        q = modularity(e, membership, m)
    else:
        q = None
    labelled = _with(membership, ids, "id")
    sizes = labelled.groupBy("c").agg(
        F.count(F.lit(1)).alias("size"), F.min(F.struct("node_type", "node")).alias("first")
    ).select("c", (-F.col("size")).alias("neg_size"), F.col("first.node_type").alias("ft"), F.col("first.node").alias("fn"))
    ranked = with_positions(sizes, ["neg_size", "ft", "fn"], position="community_id")
    out = _with(labelled, ranked.select("c", "community_id"), "c").select(
        "node_type", "node", F.col("community_id").cast("int").alias("community_id"),
        F.lit(q).cast("double").alias("modularity"),
    )
    out = materialize(out, f"communities-{method}")
    return out.orderBy("community_id", "node_type", "node")
