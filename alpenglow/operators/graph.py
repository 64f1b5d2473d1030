"""Graph analytics on vertex and edge DataFrames.

A graph is ``vertices(id)`` plus undirected ``edges(src, dst, distance, weight)`` stored
once with ``src < dst``; ``distance`` is a cost and ``weight`` a strength.  Every algorithm
is a sequence of Spark joins and aggregates.  Iterative ones (components, shortest paths,
path counts, PageRank, greedy merging) run a few rounds per Spark job, check convergence
with one small aggregate, and cut the lineage through the reliable checkpoint folder so
a lost executor never replays the whole loop.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alpenglow.runtime import cut_lineage, scratch_tables

ROUNDS_PER_CHECK = 4
MAX_ROUNDS = 10_000
TIE_TOL = 1e-12
LEAST_STEP = 1e-9
SITE_SALT = 64
CELL_LEVELS = 52  # as many halvings as a double can tell apart
BATCH_PAIRS = 10_000_000  # source-vertex pairs held at a time by the all-pairs measures


class ConvergenceError(RuntimeError):
    """An iterative algorithm hit its round limit."""


def _both_directions(edges: DataFrame, *cols: str) -> DataFrame:
    """Each undirected edge as two directed rows (src -> dst and dst -> src)."""
    fwd = edges.select("src", "dst", *cols)
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *cols)
    return fwd.unionByName(back)


def _with_self_loops(vertices: DataFrame, edges: DataFrame, w) -> DataFrame:
    """Directed edges (src, dst, _w, _self) plus a zero-cost self-loop per vertex."""
    both = _both_directions(edges.select("src", "dst", w.alias("_w")), "_w").withColumn(
        "_self", F.lit(False))
    loops = vertices.select(F.col("node_id").alias("src"), F.col("node_id").alias("dst"),
                            F.lit(0.0).alias("_w"), F.lit(True).alias("_self"))
    return cut_lineage(both.unionByName(loops))


def _iterate(state: DataFrame, step: Callable[[DataFrame], DataFrame],
             done: Callable[[DataFrame, DataFrame], bool], max_rounds: int = MAX_ROUNDS,
             rounds_per_check: int = ROUNDS_PER_CHECK) -> DataFrame:
    """Apply ``step`` until ``done(previous, current)``; a few rounds per Spark job.

    Every step used here is idempotent once converged, so running a whole batch of
    rounds past the fixpoint is harmless.
    """
    rounds = 0
    state = cut_lineage(state)
    while True:
        prev = state
        for _ in range(rounds_per_check):
            state = step(state)
        rounds += rounds_per_check
        state = cut_lineage(state)
        if done(prev, state):
            return state
        if rounds >= max_rounds:
            raise ConvergenceError(f"no convergence after {rounds} rounds")


# ---- neighbours ---------------------------------------------------------------------------
def standardize(df: DataFrame, features: list[str]) -> DataFrame:
    """z-scores with the population deviation; a constant feature becomes 0.

    Means and deviations are one aggregate row, cross-joined (broadcast) to the rows.
    """
    stats = df.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(features)],
                   *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(features)])
    j = df.crossJoin(F.broadcast(stats))
    out = {c: F.when(F.col(f"_s{i}") > 0, (F.col(c) - F.col(f"_m{i}")) / F.col(f"_s{i}"))
           .otherwise(F.lit(0.0)) for i, c in enumerate(features)}
    return j.withColumns(out).select(*df.columns)


def _distance(a: list[str], b: list[str]):
    total = F.lit(0.0)
    for x, y in zip(a, b):
        total = total + (F.col(x) - F.col(y)) * (F.col(x) - F.col(y))
    return F.sqrt(total)


def exact_knn(points: DataFrame, key: str, features: list[str], k: int) -> DataFrame:
    """Exact k nearest other points by Euclidean distance, ties to the smaller id.

    Returns (node_id, rank, neighbour_id, distance).  Points with equal coordinates form a
    site; only the k + 1 smallest ids of a site can ever be anybody's neighbour, so each
    site keeps those as representatives (ranked in salted sub-groups, so a site holding a
    large share of the points is split).  Sites then search the representatives around them
    (see :func:`nearby`), and each point takes its site's list without itself.
    """
    fx = [f"_x{i}" for i in range(len(features))]
    pts = points.select(F.col(key).alias("_id"), *[F.col(c).cast("double").alias(x)
                                                   for c, x in zip(features, fx)])
    pts = pts.withColumn("_site", F.xxhash64(*fx))
    sk = ["_site", *fx]
    salted = pts.withColumn("_salt", F.pmod(F.xxhash64("_id"), F.lit(SITE_SALT)))
    for group in ([*sk, "_salt"], sk):
        salted = salted.withColumn("_r", F.row_number().over(
            Window.partitionBy(*group).orderBy("_id"))).filter(F.col("_r") <= k + 1)
    reps = cut_lineage(salted.select("_id", *sk))
    near = nearby(reps, sk, fx, k + 1)
    best = near.withColumn("_rank", F.row_number().over(
        Window.partitionBy(*sk).orderBy("_dist", "_cid"))).filter(F.col("_rank") <= k + 1)
    own = pts.join(best, sk).filter(F.col("_id") != F.col("_cid"))
    out = own.withColumn("rank", F.row_number().over(Window.partitionBy("_id").orderBy("_rank")))
    return out.filter(F.col("rank") <= k).select(
        F.col("_id").alias("node_id"), F.col("rank").cast("int").alias("rank"),
        F.col("_cid").alias("neighbour_id"), F.col("_dist").alias("distance"))


def nearby(reps: DataFrame, sk: list[str], fx: list[str], wanted: int) -> DataFrame:
    """(site, _cid, _dist): for each site, representatives that include its ``wanted`` nearest.

    Cells halve from level to level.  A site measures the representatives in the smallest of its
    cells that holds enough of them; the farthest one wanted is a radius in which all true neighbours
    lie.  It then searches the cells around it at the finest level at which they are as wide as that
    radius.  Cells are thus small where points are dense, and candidates grow with the points.
    """
    d = len(fx)
    bounds = reps.agg(*[F.min(x).alias(f"lo{i}") for i, x in enumerate(fx)],
                      *[F.max(x).alias(f"hi{i}") for i, x in enumerate(fx)]).first()
    low = [bounds[f"lo{i}"] or 0.0 for i in range(d)]
    width = 2.0 * max((bounds[f"hi{i}"] or 0.0) - low[i] for i in range(d)) or 1.0
    names = ["_level", *[f"_k{i}" for i in range(d)]]

    def cells(df: DataFrame, level: Column) -> DataFrame:
        df = df.withColumn("_level", level)
        return df.withColumns({f"_k{i}": F.floor((F.col(x) - F.lit(low[i])) / F.lit(width)
                                                 * F.pow(F.lit(2.0), F.col("_level")))
                               for i, x in enumerate(fx)})

    every_level = F.explode(F.sequence(F.lit(0), F.lit(CELL_LEVELS)))
    placed = cells(reps, every_level)
    full = placed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= wanted)
    finest = placed.select(*sk, *names).distinct().join(full, names).groupBy(*sk).agg(
        F.max("_level").alias("_finest"))
    sites = reps.select(*sk).distinct()
    own = cells(sites.join(finest, sk), F.col("_finest")).select(*sk, *names)
    inside = own.join(placed.select("_id", *[F.col(x).alias(f"_c{x}") for x in fx], *names), names).select(
        *sk, _distance(fx, [f"_c{x}" for x in fx]).alias("_dist"), "_id")
    radius = inside.withColumn("_r", F.row_number().over(Window.partitionBy(*sk).orderBy("_dist", "_id"))).filter(
        F.col("_r") == wanted).select(*sk, "_dist")
    reach = F.floor(F.log2(F.lit(width) / F.col("_dist")) - F.lit(1e-9))
    level = F.when(F.col("_dist").isNull(), 0).when(F.col("_dist") == 0, CELL_LEVELS).otherwise(
        F.least(F.greatest(reach, F.lit(0)), F.lit(CELL_LEVELS)))
    probes = cells(sites.join(radius, sk, "left"), level.cast("int")).withColumn(
        "_o", F.explode(F.array(*[F.array(*map(F.lit, o)) for o in itertools.product((-1, 0, 1), repeat=d)])))
    probes = cut_lineage(probes.select(*sk, "_level", *[(F.col(f"_k{i}") + F.col("_o")[i]).alias(f"_k{i}")
                                                         for i in range(d)]))
    asked = placed.join(probes.select(*names).distinct(), names, "left_semi").select(
        F.col("_id").alias("_cid"), *[F.col(x).alias(f"_c{x}") for x in fx], *names)
    return probes.join(asked, names).select(*sk, "_cid", _distance(fx, [f"_c{x}" for x in fx]).alias("_dist"))


def knn_graph_edges(neighbours: DataFrame) -> DataFrame:
    """Undirected edges joining a and b when either is among the other's neighbours.

    One row per pair with src < dst; weight = 1 / (1 + distance).
    """
    e = neighbours.select(F.least("node_id", "neighbour_id").alias("src"),
                          F.greatest("node_id", "neighbour_id").alias("dst"), "distance")
    e = e.groupBy("src", "dst").agg(F.min("distance").alias("distance"))
    return e.select("src", "dst", "distance",
                    (F.lit(1.0) / (F.lit(1.0) + F.col("distance"))).alias("weight"))


# ---- degree and density -------------------------------------------------------------------
def weighted_degree(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(node_id, degree, weighted_degree); isolated vertices get 0."""
    both = _both_directions(edges, "weight")
    deg = both.groupBy(F.col("src").alias("node_id")).agg(
        F.count(F.lit(1)).alias("degree"), F.sum("weight").alias("weighted_degree"))
    return vertices.select("node_id").join(deg, "node_id", "left").select(
        "node_id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
        F.coalesce("weighted_degree", F.lit(0.0)).alias("weighted_degree"))


def density(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    n = vertices.agg(F.count(F.lit(1)).alias("n_nodes"))
    m = edges.agg(F.count(F.lit(1)).alias("n_edges"))
    j = n.crossJoin(m)
    return j.select("n_nodes", "n_edges",
                    F.when(F.col("n_nodes") >= 2, F.lit(2.0) * F.col("n_edges")
                           / (F.col("n_nodes") * (F.col("n_nodes") - 1))).alias("density"))


# ---- components ---------------------------------------------------------------------------
def _hang(pairs: DataFrame) -> DataFrame:
    """Distinct pairs of different vertices, each hung on its smaller one: (node, on)."""
    return pairs.filter("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("on")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, on): every linked vertex below the smallest of its component, by star contraction.

    Each round hangs a vertex's larger neighbours on its smallest one, then its smaller ones, which
    about halves the depth of every tree: the rounds grow with the logarithm of the component size.
    """
    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "on"))).first())

    trees = cut_lineage(_hang(edges.select(F.col("src").alias("node"), F.col("dst").alias("other"))))
    before, now = None, fingerprint(trees)
    while now != before:
        both = trees.select("node", F.col("on").alias("other")).unionByName(
            trees.select(F.col("on").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        larger = both.filter("other > node").join(least, "node")
        trees = cut_lineage(_hang(larger.select(F.col("other").alias("node"), F.col("low").alias("other"))))
        least = trees.groupBy("node").agg(F.min("on").alias("low"))
        smaller = trees.join(least, "node").select(
            F.when(F.col("on") == F.col("low"), F.col("node")).otherwise(F.col("on")).alias("node"),
            F.col("low").alias("other"))
        trees = cut_lineage(_hang(smaller))
        before, now = now, fingerprint(trees)
    return trees


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every vertex, named by its smallest id.

    Returns (node_id, component, component_size, in_largest, n_components); the largest
    component wins ties by its smaller id.
    """
    with scratch_tables(vertices.sparkSession) as keep:
        roots = component_roots(edges).select(F.col("node").alias("node_id"), F.col("on").alias("_root"))
        labels = keep(vertices.select("node_id").join(roots, "node_id", "left").select(
            "node_id", F.coalesce("_root", "node_id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    best = sizes.agg(F.min(F.struct(-F.col("component_size"), F.col("label"))).alias("_b"),
                     F.count(F.lit(1)).alias("n_components"))
    best = best.select(F.col("_b.label").alias("_largest"), "n_components")
    j = labels.join(sizes, "label").crossJoin(best)
    return j.select("node_id", F.col("label").alias("component"), "component_size",
                    (F.col("label") == F.col("_largest")).alias("in_largest"), "n_components")


# ---- shortest paths -----------------------------------------------------------------------
def shortest_distances(vertices: DataFrame, edges: DataFrame, cost: str | None = "distance",
                       sources: DataFrame | None = None) -> DataFrame:
    """Least summed ``cost`` (hops when ``cost`` is None) from each source to each reachable
    vertex: (s, v, d).  Bellman-Ford with a frontier: each round relaxes only the rows that
    improved in the previous one.  ``sources`` (column node_id) limits the batch of
    sources, so the n x n table can be built in slices on large graphs."""
    w = F.col(cost).cast("double") if cost else F.lit(1.0)
    both = _with_self_loops(vertices, edges, w)
    src = (sources if sources is not None else vertices).select("node_id")
    start = src.select(F.col("node_id").alias("s"), F.col("node_id").alias("v"),
                       F.lit(0.0).alias("d"), F.lit(True).alias("_f"))

    def step(state: DataFrame) -> DataFrame:
        # each row keeps itself through its self-loop; frontier rows also relax their edges
        j = state.select("s", F.col("v").alias("src"), "d", "_f").join(both, "src")
        j = j.filter(F.col("_self") | F.col("_f"))
        c = F.col("d") + F.col("_w")
        agg = j.groupBy("s", F.col("dst").alias("v")).agg(
            F.min(F.when(F.col("_self"), F.col("d"))).alias("_old"),
            F.min(F.when(~F.col("_self"), c)).alias("_new"))
        better = F.col("_new").isNotNull() & (F.col("_old").isNull() | (F.col("_new") < F.col("_old")))
        return agg.select("s", "v", F.when(better, F.col("_new")).otherwise(F.col("_old")).alias("d"),
                          better.alias("_f"))

    def done(prev: DataFrame, cur: DataFrame) -> bool:
        return cur.filter("_f").isEmpty()

    out = _iterate(start, step, done)
    return out.select("s", "v", "d")


def sum_over_sources(vertices: DataFrame, part: Callable[[DataFrame], DataFrame],
                     batch_pairs: int = BATCH_PAIRS) -> DataFrame:
    """Union of ``part(sources)`` over batches of source vertices.

    Only what ``part`` returns is kept of a batch; its distances and other pairs are deleted before
    the next one starts, so at most ``batch_pairs`` pairs exist at a time.
    """
    spark, n = vertices.sparkSession, vertices.count()
    batches = max(1, -(-n * n // batch_pairs))
    numbered = vertices.select("node_id", F.pmod(F.xxhash64("node_id"), F.lit(batches)).alias("_batch"))
    parts = []
    for batch in range(batches):
        with scratch_tables(spark) as keep:
            parts.append(keep(part(numbered.filter(F.col("_batch") == batch).select("node_id"))))
    return reduce(DataFrame.unionByName, parts)


def _tight(dist: DataFrame, edges: DataFrame, cost: str) -> DataFrame:
    """Edges on some shortest path from s: d(s, u) + w(u, v) == d(s, v) (relative 1e-12)."""
    both = _both_directions(edges.select("src", "dst", F.col(cost).cast("double").alias("_w")),
                            "_w")
    du = dist.select("s", F.col("v").alias("u"), F.col("d").alias("_du"))
    dv = dist.select("s", "v", F.col("d").alias("_dv"))
    j = du.join(both, du.u == both.src).select("s", "u", F.col("dst").alias("v"),
                                               (F.col("_du") + F.col("_w")).alias("_via"))
    j = j.join(dv, ["s", "v"])
    tol = F.lit(TIE_TOL) * F.greatest(F.abs("_dv"), F.lit(1.0))
    return j.filter(F.abs(F.col("_via") - F.col("_dv")) <= tol).select("s", "u", "v")


def betweenness(vertices: DataFrame, edges: DataFrame, cost: str = "distance",
                batch_pairs: int = BATCH_PAIRS) -> DataFrame:
    """Normalised shortest-path betweenness: summed dependencies / ((n - 1)(n - 2)).

    Steps between vertices at the same place have no length and would let paths run in circles.
    They get a tiny length, so of equally long paths those with the fewest such steps count.
    """
    longest = F.greatest(F.max(cost), F.lit(1.0)) * F.lit(LEAST_STEP)
    least, shortest = edges.agg(longest, F.min(cost)).first()
    if shortest is not None and shortest < least:
        edges = edges.withColumn(cost, F.greatest(F.col(cost), F.lit(least)))
    total = sum_over_sources(vertices, lambda sources: dependencies(vertices, edges, cost, sources), batch_pairs)
    total = total.groupBy("node_id").agg(F.sum("_b").alias("_b"))
    n = vertices.agg(F.count(F.lit(1)).alias("_n"))
    j = vertices.select("node_id").join(total, "node_id", "left").crossJoin(n)
    scale = (F.col("_n") - 1) * (F.col("_n") - 2)
    return j.select("node_id", F.when(F.col("_n") >= 3, F.coalesce("_b", F.lit(0.0)) / scale)
                    .otherwise(F.lit(0.0)).alias("betweenness"))


def dependencies(vertices: DataFrame, edges: DataFrame, cost: str, sources: DataFrame) -> DataFrame:
    """(node_id, _b): how much the shortest paths from ``sources`` depend on each vertex.

    Brandes' accumulation as joins: path counts sigma are propagated forward over the tight edges
    and the dependencies delta backward.
    """
    dist = shortest_distances(vertices, edges, cost, sources)
    tight = _tight(dist, edges, cost).withColumn("_src", F.lit(False))
    roots = dist.filter(F.col("s") == F.col("v")).select("s", F.col("v").alias("u"), "v",
                                                         F.lit(True).alias("_src"))
    feeds = cut_lineage(tight.unionByName(roots))
    base = dist.select("s", "v", F.when(F.col("s") == F.col("v"), 1.0).otherwise(0.0)
                       .alias("sigma"))

    def sigma_step(state: DataFrame) -> DataFrame:
        prev = state.select("s", F.col("v").alias("u"), F.col("sigma").alias("_p"))
        j = feeds.join(prev, ["s", "u"])
        c = F.when(F.col("_src"), F.lit(1.0)).otherwise(F.col("_p"))
        return j.groupBy("s", "v").agg(F.sum(c).alias("sigma"))

    def same(col: str):
        def done(prev: DataFrame, cur: DataFrame) -> bool:
            diff = prev.alias("p").join(cur.alias("c"), ["s", "v"]).filter(
                F.abs(F.col(f"p.{col}") - F.col(f"c.{col}"))
                > F.lit(TIE_TOL) * F.greatest(F.abs(F.col(f"c.{col}")), F.lit(1.0)))
            return diff.isEmpty()
        return done

    sigma = _iterate(base, sigma_step, same("sigma"))
    sig_u = sigma.select("s", F.col("v").alias("u"), F.col("sigma").alias("_su"))
    sig_v = sigma.select("s", "v", F.col("sigma").alias("_sv"))
    frac = (tight.join(sig_u, ["s", "u"]).join(sig_v, ["s", "v"])
            .select("s", "u", "v", (F.col("_su") / F.col("_sv")).alias("_r")))
    frac = cut_lineage(frac)
    pairs = cut_lineage(dist.select("s", "v"))
    start = pairs.withColumn("delta", F.lit(0.0))

    def delta_step(state: DataFrame) -> DataFrame:
        later = state.select("s", "v", F.col("delta").alias("_dv"))
        pulled = (frac.join(later, ["s", "v"])
                  .select("s", F.col("u").alias("v"),
                          (F.col("_r") * (F.lit(1.0) + F.col("_dv"))).alias("_c"))
                  .groupBy("s", "v").agg(F.sum("_c").alias("_d")))
        return pairs.join(pulled, ["s", "v"], "left").select(
            "s", "v", F.coalesce("_d", F.lit(0.0)).alias("delta"))

    delta = _iterate(start, delta_step, same("delta"))
    return delta.filter(F.col("s") != F.col("v")).groupBy(F.col("v").alias("node_id")).agg(F.sum("delta").alias("_b"))


def closeness(vertices: DataFrame, edges: DataFrame, cost: str = "distance",
              batch_pairs: int = BATCH_PAIRS) -> DataFrame:
    """(r - 1) / sum(d) * (r - 1) / (n - 1) for r vertices reached (itself included)."""
    n = vertices.agg(F.count(F.lit(1)).alias("_n"))
    per = sum_over_sources(vertices, lambda sources: shortest_distances(vertices, edges, cost, sources).groupBy(
        F.col("s").alias("node_id")).agg(F.count(F.lit(1)).alias("_r"), F.sum("d").alias("_sum")), batch_pairs)
    j = vertices.select("node_id").join(per, "node_id", "left").crossJoin(n)
    r1 = F.col("_r") - 1
    val = F.when((F.col("_r") > 1) & (F.col("_sum") > 0) & (F.col("_n") > 1),
                 r1 / F.col("_sum") * r1 / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return j.select("node_id", val.alias("closeness"))


def hop_path_summary(vertices: DataFrame, edges: DataFrame, components: DataFrame,
                     batch_pairs: int = BATCH_PAIRS) -> DataFrame:
    """Diameter and mean shortest-path length in hops on the largest component."""
    inside = cut_lineage(components.filter("in_largest").select("node_id"))
    sub_e = (edges.join(inside.withColumnRenamed("node_id", "src"), "src", "left_semi")
             .join(inside.withColumnRenamed("node_id", "dst"), "dst", "left_semi"))
    parts = sum_over_sources(inside, lambda sources: shortest_distances(inside, sub_e, None, sources).filter(
        "s <> v").agg(F.max("d").alias("_dia"), F.sum("d").alias("_sum"), F.count("d").alias("_pairs")), batch_pairs)
    stats = parts.agg(F.max("_dia").alias("_dia"), F.try_divide(F.sum("_sum"), F.sum("_pairs")).alias("_mean"))
    meta = components.agg(F.first("n_components").alias("_k"),
                          F.count_if("in_largest").alias("n_nodes"))
    j = meta.crossJoin(stats)
    return j.select((F.col("_k") == 1).alias("is_connected"), "n_nodes",
                    F.coalesce(F.col("_dia"), F.lit(0.0)).cast("int").alias("diameter"),
                    F.coalesce(F.col("_mean"), F.lit(0.0)).alias("mean_path_length"))


def cheapest_paths(vertices: DataFrame, edges: DataFrame, pairs: DataFrame,
                   cost: str = "distance") -> DataFrame:
    """Cheapest path per (pair_index, source, target) with its cost, hops and status.

    Bellman-Ford from the distinct sources only, carrying the path: each (source, vertex)
    keeps the cheapest (cost, path) seen.  status is 'missing' when an end is not a
    vertex, 'unreachable' when no path exists, else 'ok'.
    """
    both = _with_self_loops(vertices, edges, F.col(cost).cast("double"))
    ids = vertices.select("node_id")
    srcs = pairs.select(F.col("source").alias("node_id")).distinct().join(ids, "node_id",
                                                                           "left_semi")
    start = srcs.select(F.col("node_id").alias("s"), F.col("node_id").alias("v"),
                        F.lit(0.0).alias("d"), F.array(F.col("node_id")).alias("path"),
                        F.lit(True).alias("_f"))

    def step(state: DataFrame) -> DataFrame:
        j = state.select("s", F.col("v").alias("src"), "d", "path", "_f").join(both, "src")
        j = j.filter(F.col("_self") | F.col("_f"))
        new = F.struct((F.col("d") + F.col("_w")).alias("c"),
                       F.concat("path", F.array("dst")).alias("p"))
        old = F.struct(F.col("d").alias("c"), F.col("path").alias("p"))
        agg = j.groupBy("s", F.col("dst").alias("v")).agg(
            F.min(F.when(F.col("_self"), old)).alias("_old"),
            F.min(F.when(~F.col("_self"), new)).alias("_new"))
        better = F.col("_new").isNotNull() & (F.col("_old").isNull()
                                              | (F.col("_new.c") < F.col("_old.c")))
        pick = F.when(better, F.col("_new")).otherwise(F.col("_old"))
        return agg.select("s", "v", pick["c"].alias("d"), pick["p"].alias("path"),
                          better.alias("_f"))

    best = _iterate(start, step, lambda p, c: c.filter("_f").isEmpty())
    best = best.select(F.col("s").alias("source"), F.col("v").alias("target"), "d", "path")
    src_ok = ids.select(F.col("node_id").alias("source"), F.lit(True).alias("_sok"))
    dst_ok = ids.select(F.col("node_id").alias("target"), F.lit(True).alias("_tok"))
    j = (pairs.join(src_ok, "source", "left").join(dst_ok, "target", "left")
         .join(best, ["source", "target"], "left"))
    missing = F.col("_sok").isNull() | F.col("_tok").isNull()
    status = (F.when(missing, "missing").when(F.col("d").isNull(), "unreachable")
              .otherwise("ok"))
    ok = status == "ok"
    return j.select("pair_index", "source", "target", status.alias("status"),
                    F.when(ok, F.col("d")).alias("cost"),
                    F.when(ok, F.size("path") - 1).cast("int").alias("hops"),
                    F.when(ok, F.col("path")).alias("path"))


# ---- PageRank -----------------------------------------------------------------------------
def pagerank(vertices: DataFrame, edges: DataFrame, weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-12, rounds_per_check: int = 10,
             max_rounds: int = 2000) -> DataFrame:
    """Weighted PageRank with uniform teleport; a vertex without edges spreads its rank
    uniformly.  Power iteration until the L1 change between rounds is below ``tol``.
    """
    both = _both_directions(edges.select("src", "dst", F.col(weight).cast("double").alias("_w")),
                            "_w")
    out_w = both.groupBy("src").agg(F.sum("_w").alias("_tot"))
    trans = cut_lineage(both.join(out_w, "src").select(
        "src", "dst", (F.col("_w") / F.col("_tot")).alias("_p")))
    counts = vertices.select("node_id").join(
        out_w.select(F.col("src").alias("node_id"), F.lit(1).alias("_has")), "node_id", "left"
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_has").isNull()).alias("n_iso")).first()
    n, n_iso = int(counts["n"]), int(counts["n_iso"])
    if n == 0:
        return vertices.select("node_id", F.lit(None).cast("double").alias("pagerank"))
    # Vertices without edges all hold x_iso = (1 - d) / (n - d n_iso) at the fixpoint and
    # spread it uniformly, so every vertex receives the same constant c each round and
    # the iteration over the connected vertices reads its state once.
    x_iso = (1.0 - damping) / (n - damping * n_iso)
    c = (1.0 - damping) / n + damping * n_iso * x_iso / n
    rank = trans.select(F.col("src").alias("node_id")).distinct().withColumn(
        "pr", F.lit(1.0 / n))

    def step(state: DataFrame) -> DataFrame:
        flow = (state.select(F.col("node_id").alias("src"), "pr").join(trans, "src")
                .select(F.col("dst").alias("node_id"), (F.col("pr") * F.col("_p")).alias("_c")))
        return flow.groupBy("node_id").agg(
            (F.lit(c) + F.lit(damping) * F.sum("_c")).alias("pr"))

    def done(prev: DataFrame, cur: DataFrame) -> bool:
        one = step(cur)
        diff = one.alias("a").join(cur.alias("b"), "node_id").agg(
            F.sum(F.abs(F.col("a.pr") - F.col("b.pr")))).first()[0]
        return diff is None or diff < tol

    if n > n_iso:
        rank = _iterate(rank, step, done, max_rounds=max_rounds,
                        rounds_per_check=rounds_per_check)
    rank = vertices.select("node_id").join(rank, "node_id", "left").select(
        "node_id", F.coalesce("pr", F.lit(x_iso)).alias("pr"))
    total = rank.agg(F.sum("pr").alias("_t"))
    return rank.crossJoin(F.broadcast(total)).select(
        "node_id", (F.col("pr") / F.col("_t")).alias("pagerank"))


# ---- clustering ---------------------------------------------------------------------------
def triangles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Every triangle once: (a, b, c, w_ab, w_ac, w_bc).

    Edges are oriented from the lower to the higher (degree, id), so a high-degree vertex
    only meets its few higher-ranked neighbours and the wedge join stays O(m^1.5).
    """
    deg = _both_directions(edges).groupBy(F.col("src").alias("node_id")).agg(
        F.count(F.lit(1)).alias("_deg"))
    e = edges.select("src", "dst", "weight")
    ds = deg.select(F.col("node_id").alias("src"), F.col("_deg").alias("_ds"))
    dd = deg.select(F.col("node_id").alias("dst"), F.col("_deg").alias("_dd"))
    e = e.join(ds, "src").join(dd, "dst")
    src_first = F.struct("_ds", "src") < F.struct("_dd", "dst")
    hk = F.when(src_first, F.struct(F.col("_dd").alias("deg"), F.col("dst").alias("id"))) \
        .otherwise(F.struct(F.col("_ds").alias("deg"), F.col("src").alias("id")))
    orient = e.select(F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("lo"),
                      F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("hi"),
                      hk.alias("_hk"), "weight")
    o1 = orient.select(F.col("lo").alias("a"), F.col("hi").alias("b"),
                       F.col("_hk").alias("_kb"), F.col("weight").alias("w_ab"))
    o2 = orient.select(F.col("lo").alias("a"), F.col("hi").alias("c"),
                       F.col("_hk").alias("_kc"), F.col("weight").alias("w_ac"))
    wedges = o1.join(o2, "a").filter(F.col("_kb") < F.col("_kc"))
    close = edges.select(F.col("src").alias("_x"), F.col("dst").alias("_y"),
                         F.col("weight").alias("w_bc"))
    t = wedges.join(close, (F.least("b", "c") == F.col("_x")) & (F.greatest("b", "c") == F.col("_y")))
    return t.select("a", "b", "c", "w_ab", "w_ac", "w_bc")


def clustering(vertices: DataFrame, edges: DataFrame, weighted: bool = True) -> DataFrame:
    """Clustering coefficient per vertex.

    Weighted: 2 * sum over the vertex's triangles of (w'ab w'ac w'bc)^(1/3) / (deg(deg-1))
    with w' = weight / largest weight.  Unweighted: triangles / (deg(deg-1)/2).  0 below
    degree 2.
    """
    tri = triangles(vertices, edges)
    wmax = edges.agg(F.max("weight").alias("_wmax"))
    if weighted:
        tri = tri.crossJoin(F.broadcast(wmax)).select(
            "a", "b", "c", F.cbrt(F.col("w_ab") * F.col("w_ac") * F.col("w_bc")
                                  / F.pow(F.col("_wmax"), 3)).alias("_g"))
    else:
        tri = tri.select("a", "b", "c", F.lit(1.0).alias("_g"))
    corners = tri.select(F.explode(F.array("a", "b", "c")).alias("node_id"), "_g")
    per = corners.groupBy("node_id").agg(F.sum("_g").alias("_s"))
    deg = weighted_degree(vertices, edges).select("node_id", "degree")
    j = deg.join(per, "node_id", "left")
    dd = F.col("degree") * (F.col("degree") - 1)
    return j.select("node_id", F.when(F.col("degree") >= 2,
                                      F.lit(2.0) * F.coalesce("_s", F.lit(0.0)) / dd)
                    .otherwise(F.lit(0.0)).alias("clustering"))


# ---- communities --------------------------------------------------------------------------
def modularity(edges: DataFrame, communities: DataFrame, weight: str = "weight") -> DataFrame:
    """sum_c (inner weight / W - (s_c / 2W)^2); NULL when W = 0."""
    e = edges.select("src", "dst", F.col(weight).cast("double").alias("w"))
    lab = communities.select("node_id", "community")
    ls = lab.select(F.col("node_id").alias("src"), F.col("community").alias("_cs"))
    ld = lab.select(F.col("node_id").alias("dst"), F.col("community").alias("_cd"))
    j = e.join(ls, "src").join(ld, "dst")
    inner = j.filter(F.col("_cs") == F.col("_cd")).groupBy(F.col("_cs").alias("community")).agg(
        F.sum("w").alias("_in"))
    strength = (_both_directions(e, "w").join(ls, "src")
                .groupBy(F.col("_cs").alias("community")).agg(F.sum("w").alias("_s")))
    tot = e.agg(F.sum("w").alias("_W"))
    per = (lab.select("community").distinct().join(inner, "community", "left")
           .join(strength, "community", "left").crossJoin(F.broadcast(tot)))
    term = (F.coalesce("_in", F.lit(0.0)) / F.col("_W")
            - F.pow(F.coalesce("_s", F.lit(0.0)) / (F.lit(2.0) * F.col("_W")), 2))
    agg = per.agg(F.count(F.lit(1)).alias("n_communities"),
                  F.sum(F.when(F.col("_W") > 0, term)).alias("modularity"))
    return agg.select(F.col("n_communities").cast("bigint"), "modularity")


def linear_trend(df: DataFrame, y: str, x: str) -> DataFrame:
    """Least-squares line y = intercept + slope x; NULL slope and intercept when x is
    constant."""
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.var_pop(F.col(x)).alias("_v"),
                 F.regr_slope(F.col(y), F.col(x)).alias("_b"),
                 F.regr_intercept(F.col(y), F.col(x)).alias("_a"))
    ok = F.col("_v") > 0
    return agg.select("n", F.when(ok, F.col("_b")).alias("slope"),
                      F.when(ok, F.col("_a")).alias("intercept"))

