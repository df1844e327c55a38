"""Connected components by iterative graph contraction.

In each iteration, every vertex selects the highest-degree vertex among itself and its neighbours as its leader,
and the graph is contracted onto the leaders. A hub's entire neighbourhood is therefore merged in one iteration.
Degree ties are broken by a hash reseeded each iteration, which also shrinks long chains by a constant factor
(Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.operators.skew import HotKeys, lookup_join
from payrisk.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``vertex`` of the undirected ``(src, dst)`` edges to its ``component``, labelled by a member's ID."""
    edges = materialize(edges.select("src", "dst").distinct())
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(leader_mappings)))
        edges = materialize(_contract_edges(edges, leaders))
        leader_mappings.append(leaders)

    components = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        leader_components = components.withColumnRenamed("vertex", "leader")
        joined_df = lookup_join(
            leaders, leader_components, "leader", "left", spread_by="vertex"
        )
        components = materialize(
            joined_df.select(
                "vertex", F.coalesce("component", "leader").alias("component")
            )
        )
    return components


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(degree: Column, vertex_col: str) -> Column:
        return F.struct(
            degree.alias("degree"),
            F.xxhash64(F.lit(seed), vertex_col).alias("lot"),
            F.col(vertex_col).alias("id"),
        )

    adjacency = edges.toDF("vertex", "neighbour").union(edges.select("dst", "src"))
    degrees = adjacency.groupBy("neighbour").agg(F.count("*").alias("degree"))
    best_candidate = F.greatest(
        F.max(build_sort_key(F.col("degree"), "neighbour")),
        build_sort_key(F.count("*"), "vertex"),
    )
    with_degrees = lookup_join(adjacency, degrees, "neighbour", spread_by="vertex")
    return with_degrees.groupBy("vertex").agg(best_candidate["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined_df = edges
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        endpoint_leaders = leaders.toDF(endpoint, f"{endpoint}_leader")
        joined_df = lookup_join(
            joined_df,
            endpoint_leaders,
            endpoint,
            spread_by=other_endpoint,
            hot=HotKeys(edges, endpoint),
        )
    leader_cols = ("src_leader", "dst_leader")
    return (
        joined_df.select(
            F.least(*leader_cols).alias("src"), F.greatest(*leader_cols).alias("dst")
        )
        .filter("src <> dst")
        .distinct()
    )
