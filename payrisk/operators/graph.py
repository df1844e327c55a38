"""The graph of users and merchants.

Edges join a ``user_id`` to a ``merchant_id``: one fraud edge per fraudulent payment, and one ordinary edge
per pair with other payments. A user and a merchant are different vertices even if their ids are equal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.numeric import money_total
from payrisk.operators.components import connected_components
from payrisk.operators.ordering import with_rank
from payrisk.operators.skew import HotKeys, lookup_join
from payrisk.sources.scratch import materialize
from payrisk.sources.sizes import materialize_for_broadcast


def fraud_edges(payments: DataFrame) -> DataFrame:
    """Return one edge per fraudulent payment."""
    return payments.filter("is_fraud").select(
        "transaction_id", "user_id", "merchant_id", "amount", "created_at"
    )


def transacted_edges(payments: DataFrame) -> DataFrame:
    """Aggregate payments not labelled fraud into one edge per user-merchant pair, with their count and total."""
    return (
        payments.filter("is_fraud IS NOT TRUE")
        .groupBy("user_id", "merchant_id")
        .agg(
            F.count("*").alias("payment_count"),
            money_total("amount").alias("total_amount"),
        )
    )


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into two rows, each with the ``kind`` and ``id`` of one endpoint."""
    endpoints = [
        F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"))
        for kind in ("user", "merchant")
    ]
    return edges.select("*", F.inline(F.array(*endpoints)))


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct ``(kind, id)`` endpoints of the edges."""
    return explode_endpoints(edges).select("kind", "id").distinct()


def top_fraud_users(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Rank all users with fraud edges by edge count. The name is null for an unknown user."""
    counts = materialize(
        edges.groupBy("user_id").agg(F.count("*").alias("fraud_count"))
    )
    ranked = with_rank(counts, [], [-F.col("fraud_count"), "user_id"], "rank")
    return ranked.join(users, "user_id", "left").select(
        "user_id", "name", "fraud_count", "rank"
    )


def fraud_chains(edges: DataFrame) -> DataFrame:
    """Count each user's one-hop and three-hop chains of fraud edges to a merchant, with a three-hop example.

    A chain never repeats an edge. Enumerating chains is quadratic at a high-degree merchant, so counts are
    derived from degrees: after reaching a merchant, a chain follows another of its edges to a user and then
    any unused edge of that user.
    """
    # Spark also applies this limit before the shuffle, so a hot user shuffles at most three edges per task.
    edge_rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy("transaction_id")
    )
    first_edges = edges.withColumn("place", edge_rank).filter("place <= 3")
    candidates = first_edges.groupBy("user_id").agg(
        F.sort_array(F.collect_list("transaction_id")).alias("spare_edges")
    )
    users = (
        edges.groupBy("user_id")
        .agg(F.count("*").alias("degree"))
        .join(candidates, "user_id")
    )
    pairs = edges.groupBy("user_id", "merchant_id").agg(
        F.count("*").alias("parallel"),
        F.min("transaction_id").alias("edge"),
        F.max("transaction_id").alias("twin"),
    )
    hot_users = HotKeys(edges, "user_id")
    pairs = materialize(
        lookup_join(
            pairs, materialize(users), "user_id", spread_by="merchant_id", hot=hot_users
        )
    )

    multiplicity = F.col("parallel")
    degree = F.col("degree")
    # Keep each merchant's min and max user that can extend a chain. If they differ, one is not the starting user.
    next_hop = F.when(degree > 1, F.struct("user_id", "edge", "spare_edges"))
    merchants = pairs.groupBy("merchant_id").agg(
        F.sum(multiplicity * (degree - 1)).alias("ways_on"),
        F.array(F.min(next_hop), F.max(next_hop)).alias("relays"),
    )
    paths_via_others = F.col("ways_on") - multiplicity * (degree - 1)
    paths_via_self = (multiplicity - 1) * (degree - 2)

    def build_chain(second_edge: Column, candidate_edges: Column) -> Column:
        prefix = F.array("edge", second_edge)
        return F.array_append(prefix, F.get(F.array_except(candidate_edges, prefix), 0))

    other_user = F.get(
        F.filter("relays", lambda candidate: candidate["user_id"] != F.col("user_id")),
        0,
    )
    example = F.when(
        paths_via_others > 0, build_chain(other_user["edge"], other_user["spare_edges"])
    ).when(paths_via_self > 0, build_chain(F.col("twin"), F.col("spare_edges")))
    return (
        lookup_join(
            pairs,
            materialize_for_broadcast(merchants),
            "merchant_id",
            spread_by="user_id",
        )
        .groupBy("user_id")
        .agg(
            F.sum(multiplicity).alias("chains_1"),
            F.sum(multiplicity * (paths_via_others + paths_via_self)).alias("chains_3"),
            F.min(example).alias("example_chain"),
        )
    )


def fraud_rings(edges: DataFrame) -> DataFrame:
    """Assign each vertex to its ring, a connected component of the fraud graph identified by its lowest user id."""
    edge_list = edges.select(
        F.concat(F.lit("user:"), "user_id").alias("src"),
        F.concat(F.lit("merchant:"), "merchant_id").alias("dst"),
    )
    totals = (
        explode_endpoints(edges)
        .groupBy("kind", "id")
        .agg(F.count("*").alias("edges"), F.sum("amount").alias("amount"))
    )
    members = materialize(
        totals.withColumn("vertex", F.concat_ws(":", "kind", "id")).join(
            connected_components(edge_list), "vertex"
        )
    )
    is_user = F.col("kind") == "user"
    rings = members.groupBy("component").agg(
        F.min(F.when(is_user, F.col("id"))).alias("ring_id"),
        F.count_if(is_user).alias("ring_users"),
        F.count_if(~is_user).alias("ring_merchants"),
        F.sum(F.when(is_user, F.col("edges"))).alias("ring_payments"),
        money_total(F.when(is_user, F.col("amount"))).alias("ring_amount"),
    )
    enriched = lookup_join(
        members, materialize_for_broadcast(rings), "component", spread_by="vertex"
    )
    return enriched.select("kind", "id", *rings.columns[1:])
