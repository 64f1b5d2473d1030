"""Communities by greedy modularity merging, with the log of all merges.

The merge order is one sequence by definition, but merges stay local: what a merge changes are the
gains around the new community.  So every round takes a window, the communities with the best gains
and all their links, and merges inside it as long as the best gain in it beats every gain outside.
The window has a fixed size, however large the graph; a graph that fits needs one round.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alpenglow.runtime import cut_lineage

WINDOW_LINKS = 100_000
LOG_SCHEMA = "step int, community_a string, community_b string, gain double, merged_size bigint, modularity double"
TIE_DIGITS = 10  # gains that agree to so many digits of the mean link weight differ by rounding only


class Merges(NamedTuple):
    """``node_id, community`` (the smallest member id) and one log row per merge."""

    labels: DataFrame
    log: DataFrame


class Link(NamedTuple):
    """A pair of linked communities a < b; the best link is the smallest."""

    rank: float
    a: str
    b: str


@dataclass
class Scale:
    """Twice the weight of all links, and the mean weight of one."""

    double_weight: float
    mean_weight: float

    def rank(self, w, s_a, s_b):
        """Minus the gain in mean weights, before rounding."""
        return (s_a * s_b / self.double_weight - w) / self.mean_weight

    def gain(self, w: float, s_a: float, s_b: float) -> float:
        return 2.0 * (w / self.double_weight - s_a * s_b / self.double_weight ** 2)


class MergeWindow:
    """Communities (strength, size), the links of those inside, and the best link elsewhere."""

    def __init__(self, scale: Scale, inside: set[str], rows: list, outside: Link | None) -> None:
        self.scale, self.inside, self.outside = scale, inside, outside
        self.strength: dict[str, float] = {}
        self.size: dict[str, int] = {}
        self.weight: dict[str, dict[str, float]] = {}
        self.moved: dict[str, str] = {}
        for r in rows:
            for c, s, n in ((r["a"], r["sa"], r["na"]), (r["b"], r["sb"], r["nb"])):
                self.strength[c], self.size[c] = s, n
            self.weight.setdefault(r["a"], {})[r["b"]] = r["w"]
            self.weight.setdefault(r["b"], {})[r["a"]] = r["w"]
        self.queue = [self.link(r["a"], r["b"]) for r in rows]
        heapq.heapify(self.queue)

    def link(self, a: str, b: str) -> Link:
        rank = self.scale.rank(self.weight[a][b], self.strength[a], self.strength[b])
        return Link(round(rank, TIE_DIGITS), min(a, b), max(a, b))

    def merges(self):
        """Yield ``a, b, gain, size`` in order while the window knows the best link of all."""
        while self.queue:
            best = heapq.heappop(self.queue)
            _, a, b = best
            if b not in self.weight.get(a, ()) or self.link(a, b) != best:
                continue
            if best.rank >= 0 or self.outside and self.outside < best:
                return
            gain = self.scale.gain(self.weight[a][b], self.strength[a], self.strength[b])
            self.strength[a] += self.strength.pop(b)
            self.size[a] += self.size.pop(b)
            self.moved[b] = a
            for other, w in self.weight.pop(b).items():
                del self.weight[other][b]
                if other != a:
                    self.weight[a][other] = self.weight[other][a] = self.weight[a].get(other, 0.0) + w
            for other in self.weight[a]:
                heapq.heappush(self.queue, self.link(a, other))
            yield a, b, gain, self.size[a]
            if not {a, b} <= self.inside:  # links of the new community may lie beyond the window
                return

    def new_names(self) -> list[tuple[str, str]]:
        """Every community merged away, with the one it ended in."""
        for old in reversed(self.moved):
            self.moved[old] = self.moved.get(self.moved[old], self.moved[old])
        return list(self.moved.items())


def community_links(labels: DataFrame, links: DataFrame, strength: DataFrame, scale: Scale) -> DataFrame:
    """Pairs of linked communities a < b with weight, both strengths and sizes, and rank."""
    ends = [labels.select(F.col("node_id").alias(end), F.col("community").alias(f"_{end}"))
            for end in ("src", "dst")]
    joined = links.join(ends[0], "src").join(ends[1], "dst").filter("_src <> _dst")
    pairs = joined.groupBy(F.least("_src", "_dst").alias("a"), F.greatest("_src", "_dst").alias("b")).agg(
        F.sum("w").alias("w"))
    sizes = strength.join(labels, "node_id").groupBy("community").agg(
        F.sum("k").alias("s"), F.count(F.lit(1)).alias("n"))
    for end in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("community").alias(end), F.col("s").alias(f"s{end}"),
                                        F.col("n").alias(f"n{end}")), end)
    return pairs.withColumn("rank", F.round(scale.rank(F.col("w"), F.col("sa"), F.col("sb")), TIE_DIGITS))


def choose_window(pairs: DataFrame, limit: int) -> tuple[list[str], Link | None]:
    """Communities with the best links, up to ``limit`` links in all, and the best link of the rest."""
    best = F.struct("rank", "a", "b")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("c"), best.alias("best"))
    heads = ends.groupBy("c").agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("links"))
    chosen, total = [], 0
    for r in heads.orderBy("best", "c").limit(limit + 1).collect():
        total += r["links"]
        if total > limit:
            return chosen, Link(*r["best"])
        chosen.append(r["c"])
    return chosen, None


def greedy_merges(vertices: DataFrame, edges: DataFrame, weight: str = "weight",
                  window_links: int = WINDOW_LINKS) -> Merges:
    """Merge the two linked communities with the largest gain until no gain is positive.

    The gain is 2 (w_ab / 2W - s_a s_b / (2W)^2) for W all link weight and s a community's summed
    degree; equal gains go by the smaller names.  The log has ``step, community_a, community_b, gain,
    merged_size, modularity``.
    """
    spark = vertices.sparkSession
    links = cut_lineage(edges.select("src", "dst", F.col(weight).cast("double").alias("w")).filter("src <> dst"))
    both = links.select("src", "w").unionByName(links.select(F.col("dst").alias("src"), "w"))
    degree = both.groupBy(F.col("src").alias("node_id")).agg(F.sum("w").alias("k"))
    strength = cut_lineage(vertices.select("node_id").join(degree, "node_id", "left").fillna(0.0, ["k"]))
    labels = strength.select("node_id", F.col("node_id").alias("community"))
    total, count = links.agg(F.sum("w"), F.count(F.lit(1))).first()
    logs = [spark.createDataFrame([], LOG_SCHEMA)]
    if not total:
        return Merges(labels, logs[0])
    scale = Scale(2.0 * total, total / count)
    modularity = -strength.agg(F.sum((F.col("k") / scale.double_weight) ** 2)).first()[0]
    step = 0
    while True:
        pairs = cut_lineage(community_links(labels, links, strength, scale))
        inside, outside = choose_window(pairs, window_links)
        if inside:
            names = spark.createDataFrame([(c,) for c in inside], "c string")
            near = [pairs.join(names, pairs[end] == names["c"], "left_semi") for end in ("a", "b")]
            rows = near[0].union(near[1]).distinct().collect()
        else:  # one community alone has more links than the window holds
            rows = pairs.orderBy("rank", "a", "b").limit(1).collect()
            outside = None
        window, found = MergeWindow(scale, set(inside), rows, outside), []
        for a, b, gain, size in window.merges():
            step, modularity = step + 1, modularity + gain
            found.append((step, a, b, gain, size, modularity))
        if not found:
            return Merges(labels, reduce(DataFrame.unionByName, logs))
        logs.append(cut_lineage(spark.createDataFrame(found, LOG_SCHEMA)))
        moved = spark.createDataFrame(window.new_names(), "community string, _to string")
        labels = cut_lineage(labels.join(moved, "community", "left").select(
            "node_id", F.coalesce("_to", "community").alias("community")))
        if inside and outside is None:  # the window held the whole graph
            return Merges(labels, reduce(DataFrame.unionByName, logs))


def number_communities(labels: DataFrame) -> DataFrame:
    """``node_id, community, community_size``: 0 is the largest, ties go to the smaller name."""
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    order = Window.orderBy(F.desc("community_size"), "community")  # one row per community
    sizes = sizes.withColumn("_number", (F.row_number().over(order) - 1).cast("int"))
    return labels.join(sizes, "community").select("node_id", F.col("_number").alias("community"),
                                                  "community_size")
