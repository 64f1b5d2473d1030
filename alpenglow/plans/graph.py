"""The committee similarity graph and its analytics.

Vertices are the committees of the feature summary; each is linked to its exact five
nearest neighbours in standardised (snowfall, log GDP, log population) space.  The vertex
and edge tables are written once to the checkpoint folder, and every metric below reads
those stored tables, so the upstream panel plan runs once per session.
"""

from __future__ import annotations

from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alpenglow.operators import graph as g
from alpenglow.operators import summaries
from alpenglow.operators.communities import Merges, greedy_merges, number_communities
from alpenglow.plans.panel import PanelBuild, build
from alpenglow.runtime import cut_lineage

K_NEIGHBOURS = 5
FEATURES = ["avg_snowfall", "log_gdp", "log_population"]
FIGURE_COLOURS = 8
LABELLED_MEDALS = 5
LEADERBOARDS = [("weighted_degree", 10), ("total_medals", 10), ("betweenness", 5),
                ("closeness", 5), ("pagerank", 5)]


class GraphBuild:
    """Lazily computed, stored tables of one similarity graph."""

    def __init__(self, panel: PanelBuild):
        self.panel = panel

    @cached_property
    def vertices(self) -> DataFrame:
        return cut_lineage(summaries.entity_feature_summary(self.panel.master))

    @cached_property
    def neighbours(self) -> DataFrame:
        z = g.standardize(self.vertices.select("node_id", *FEATURES), FEATURES)
        return cut_lineage(g.exact_knn(z, "node_id", FEATURES, K_NEIGHBOURS))

    @cached_property
    def edges(self) -> DataFrame:
        return cut_lineage(g.knn_graph_edges(self.neighbours))

    @cached_property
    def components(self) -> DataFrame:
        return cut_lineage(g.connected_components(self.vertices, self.edges))

    @cached_property
    def degree(self) -> DataFrame:
        return g.weighted_degree(self.vertices, self.edges)

    @cached_property
    def betweenness(self) -> DataFrame:
        return cut_lineage(g.betweenness(self.vertices, self.edges))

    @cached_property
    def closeness(self) -> DataFrame:
        return cut_lineage(g.closeness(self.vertices, self.edges))

    @cached_property
    def pagerank(self) -> DataFrame:
        return cut_lineage(g.pagerank(self.vertices, self.edges))

    @cached_property
    def clustering(self) -> DataFrame:
        return g.clustering(self.vertices, self.edges, weighted=True)

    @cached_property
    def merges(self) -> Merges:
        return greedy_merges(self.vertices, self.edges)

    @cached_property
    def communities(self) -> DataFrame:
        return cut_lineage(number_communities(self.merges.labels))

    @cached_property
    def node_metrics(self) -> DataFrame:
        v = self.vertices.select("node_id", "total_medals", "won_any")
        return cut_lineage(
            v.join(self.degree.select("node_id", "weighted_degree"), "node_id", "left")
            .join(self.betweenness, "node_id", "left")
            .join(self.closeness, "node_id", "left")
            .join(self.pagerank, "node_id", "left")
            .join(self.clustering, "node_id", "left")
            .join(self.communities.select("node_id", "community"), "node_id", "left"))


@cache
def panel_graph(panel: PanelBuild) -> GraphBuild:
    """The graph of one panel, each metric computed once."""
    return GraphBuild(panel)


def graph(spark: SparkSession, root: str) -> GraphBuild:
    return panel_graph(build(spark, root))


def default_pairs(vertices: DataFrame) -> DataFrame:
    """The most medalled committee paired with the three least snowy and with the second
    most medalled (ties to the smaller id), in that order.  Top-k picks use Spark's
    distributed take-ordered, never a sort of the whole table."""
    by_medals = vertices.orderBy(F.desc("total_medals"), "node_id").limit(2)
    ranked = by_medals.withColumn("_r", F.row_number().over(
        Window.orderBy(F.desc("total_medals"), "node_id")))
    top = ranked.filter("_r = 1").select(F.col("node_id").alias("source"))
    second = ranked.filter("_r = 2").select(F.col("node_id").alias("target"),
                                            F.lit(4).alias("pair_index"))
    low = vertices.orderBy("avg_snowfall", "node_id").limit(3)
    low = low.select(F.col("node_id").alias("target"), F.row_number().over(
        Window.orderBy("avg_snowfall", "node_id")).alias("pair_index"))
    pairs = top.crossJoin(low.unionByName(second))
    return pairs.select(F.col("pair_index").cast("int"), "source", "target")


# ---- jobs ----------------------------------------------------------------------------
def noc_nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Exact five nearest committees of each committee."""
    return graph(spark, root).neighbours


def similarity_graph_edges(spark: SparkSession, root: str) -> DataFrame:
    """Undirected k-nearest-neighbour edges with distance and similarity weight."""
    return graph(spark, root).edges


def graph_density(spark: SparkSession, root: str) -> DataFrame:
    """Vertex and edge counts and density."""
    gb = graph(spark, root)
    return g.density(gb.vertices, gb.edges)


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Component of every committee, with sizes and the largest marked."""
    return graph(spark, root).components


def diameter_path_length(spark: SparkSession, root: str) -> DataFrame:
    """Hop diameter and mean hop distance of the largest component."""
    gb = graph(spark, root)
    return g.hop_path_summary(gb.vertices, gb.edges, gb.components)


def weighted_degree(spark: SparkSession, root: str) -> DataFrame:
    """Degree and summed incident weight per committee."""
    return graph(spark, root).degree


def betweenness_centrality(spark: SparkSession, root: str) -> DataFrame:
    """Normalised distance-weighted betweenness."""
    return graph(spark, root).betweenness


def closeness_centrality(spark: SparkSession, root: str) -> DataFrame:
    """Distance closeness scaled by the reached share of the graph."""
    return graph(spark, root).closeness


def pagerank_scores(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank, damping 0.85."""
    return graph(spark, root).pagerank


def weighted_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Weighted clustering coefficient per committee."""
    return graph(spark, root).clustering


def average_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Mean unweighted clustering and the triangle count."""
    gb = graph(spark, root)
    per = g.clustering(gb.vertices, gb.edges, weighted=False)
    tri = g.triangles(gb.vertices, gb.edges).agg(F.count(F.lit(1)).alias("n_triangles"))
    return per.agg(F.coalesce(F.avg("clustering"), F.lit(0.0)).alias("average_clustering")) \
        .crossJoin(tri)


def greedy_communities(spark: SparkSession, root: str) -> DataFrame:
    """Greedy modularity communities, numbered largest first."""
    return graph(spark, root).communities


def greedy_merge_trace(spark: SparkSession, root: str) -> DataFrame:
    """The merges behind the greedy communities in order, with gain and modularity."""
    return graph(spark, root).merges.log


def community_modularity(spark: SparkSession, root: str) -> DataFrame:
    """Modularity of the greedy partition."""
    gb = graph(spark, root)
    return g.modularity(gb.edges, gb.communities)


def community_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size, medals, snowfall and winners of each community."""
    gb = graph(spark, root)
    j = gb.communities.join(gb.vertices, "node_id")
    agg = j.groupBy("community").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum("total_medals").cast("bigint").alias("total_medals"),
        F.avg("avg_snowfall").alias("mean_snowfall"),
        F.count_if(F.col("won_any") == 1).alias("winners"),
        F.array_sort(F.collect_list("node_id")).alias("members"))
    return agg.select("community", "size", "total_medals", "mean_snowfall", "winners",
                      (F.lit(100.0) * F.col("winners") / F.col("size")).alias("winner_percent"),
                      "members")


def shortest_path_pairs(spark: SparkSession, root: str, pairs: DataFrame | None = None) -> DataFrame:
    """Cheapest paths by distance for the given (pair_index, source, target) pairs."""
    gb = graph(spark, root)
    if pairs is None:
        pairs = default_pairs(gb.vertices)
    return g.cheapest_paths(gb.vertices, gb.edges, pairs, "distance")


def node_metrics_table(spark: SparkSession, root: str) -> DataFrame:
    """All node metrics joined per committee."""
    return graph(spark, root).node_metrics


def centrality_leaderboards(spark: SparkSession, root: str) -> DataFrame:
    """Top committees per metric (a top-k report: ten or five per metric)."""
    m = graph(spark, root).node_metrics
    parts = []
    for metric, k in LEADERBOARDS:
        top = m.select("node_id", F.col(metric).cast("double").alias("value")) \
            .orderBy(F.desc("value"), "node_id").limit(k)
        parts.append(top.select(F.lit(metric).alias("metric"), "node_id", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # at most 40 rows: the window below ranks the report, not the data
    w = Window.partitionBy("metric").orderBy(F.desc("value"), "node_id")
    return out.select("metric", F.row_number().over(w).cast("int").alias("rank"), "node_id",
                      "value")


def degree_medal_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of total medals on weighted degree."""
    m = graph(spark, root).node_metrics
    return g.linear_trend(m.select(F.col("total_medals").cast("double").alias("total_medals"),
                                   "weighted_degree"), "total_medals", "weighted_degree")


def network_figure_data(spark: SparkSession, root: str) -> DataFrame:
    """Node sizes, colours, labels, leaders and trend values of the network figures."""
    leaders = centrality_leaderboards(spark, root).groupBy("node_id").agg(
        F.collect_set("metric").alias("_leads"))
    return figure_nodes(graph(spark, root).node_metrics, leaders, degree_medal_trend(spark, root))


def figure_nodes(nodes: DataFrame, leaders: DataFrame, trend: DataFrame) -> DataFrame:
    """Scale the node metrics for drawing; ``leaders`` lists the metrics that a vertex leads in.

    Sizes run from 50 to 450 with the medals; only vertices of more than five medals get a label.
    """
    most = nodes.agg(F.max("total_medals").alias("_most"))
    rows = nodes.join(leaders, "node_id", "left").crossJoin(most).crossJoin(trend.select("slope", "intercept"))
    scale = F.when(F.col("_most") > 0, F.col("_most")).otherwise(1)

    def leads(metric: str) -> Column:
        return F.coalesce(F.array_contains("_leads", metric), F.lit(False))

    return rows.select(
        "node_id", "total_medals", "won_any", "weighted_degree", "betweenness", "closeness", "pagerank",
        (F.lit(50.0) + F.lit(400.0) * F.col("total_medals") / scale).alias("node_size"),
        (F.col("community") % FIGURE_COLOURS).cast("int").alias("colour"),
        (F.col("total_medals") > LABELLED_MEDALS).alias("medal_label"),
        leads("betweenness").alias("top_betweenness"), leads("closeness").alias("top_closeness"),
        leads("pagerank").alias("top_pagerank"), leads("total_medals").alias("top_medals"),
        (F.col("intercept") + F.col("slope") * F.col("weighted_degree")).alias("trend_medals"))
