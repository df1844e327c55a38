"""Find fraud edges whose user and merchant are also within a few hops in the non-fraud payment graph.

Expanding three hops from every user would enumerate all customer pairs of a high-degree merchant. Instead, each
fraud pair is resolved exactly in two steps. Paths through the highest-degree merchants (hubs) are found with a
bitmask of one bit per hub, which resolves most pairs at linear cost. For the rest, a three-hop path and the fraud
edge form a 4-cycle, which is found by starting at its highest-degree vertex and visiting only lower-degree ones
(Chiba and Nishizeki, "Arboricity and subgraph listing algorithms", 1985).
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.frames import union_by_name
from payrisk.operators.ordering import rank_top_n
from payrisk.operators.skew import HotKeys, lookup_join
from payrisk.session import run_concurrently
from payrisk.sources.scratch import materialize

_PAIR_KEYS = ["user_id", "merchant_id"]
_OPPOSITE_KEY = {"user_id": "merchant_id", "merchant_id": "user_id"}
_DEGREE_COLUMNS = {"user_id": "user_degree", "merchant_id": "merchant_degree"}
_BITS = 64


def fraud_network(
    non_fraud_edges: DataFrame,
    fraud: DataFrame,
    merchants: DataFrame,
    depth: int = 3,
    user_ids: DataFrame | None = None,
    hubs: int = _BITS,
) -> DataFrame:
    """Return the fraud pairs at most ``depth`` non-fraud edges apart, with the shortest path length as ``hops``.

    ``non_fraud_edges`` must have one row per pair. User-to-merchant paths always have odd length. ``user_ids``
    restricts the search to those users; set it for a depth of 5 or more, which runs a bidirectional search
    for each unresolved pair. ``hubs`` affects performance only, never the result.
    """
    if depth < 1 or not 0 <= hubs <= _BITS:
        raise ValueError(f"depth must be at least 1 and hubs between 0 and {_BITS}")
    graph = _NonFraudGraph(non_fraud_edges)
    pairs = fraud.select(*_PAIR_KEYS).distinct()
    if user_ids is not None:
        requested_users = user_ids.select("user_id").distinct()
        pairs = lookup_join(
            pairs, requested_users, "user_id", "left_semi", spread_by="merchant_id"
        )
    pairs = materialize(
        pairs.join(graph.edges.withColumn("hops", F.lit(1)), _PAIR_KEYS, "left")
    )

    resolved_pairs = pairs.filter("hops = 1")
    unresolved_pairs = pairs.filter("hops IS NULL").select(*_PAIR_KEYS)
    if depth >= 3:
        resolved_pairs = resolved_pairs.unionByName(
            graph.three_hops_apart(unresolved_pairs, hubs).withColumn("hops", F.lit(3))
        )
    if depth >= 5:
        resolved_pairs = materialize(resolved_pairs)
        resolved_pairs = union_by_name(
            [
                resolved_pairs,
                *graph.further_apart(
                    unresolved_pairs.join(resolved_pairs, _PAIR_KEYS, "left_anti"),
                    depth,
                ),
            ]
        )

    merchant_names = merchants.select(
        "merchant_id", F.col("name").alias("merchant_name")
    )
    enriched_df = lookup_join(
        resolved_pairs,
        merchant_names,
        "merchant_id",
        "left",
        spread_by="user_id",
        hot=HotKeys(pairs, "merchant_id"),
    )
    return enriched_df.select(*_PAIR_KEYS, "merchant_name", "hops")


class _NonFraudGraph:
    """Bipartite graph of non-fraud edges, materialised once, with the hot keys of both endpoint columns."""

    def __init__(self, edges: DataFrame) -> None:
        self.edges = materialize(edges.select(*_PAIR_KEYS))
        self._hot = HotKeys.of_columns(self.edges, _PAIR_KEYS)

    def three_hops_apart(self, pairs: DataFrame, hubs: int) -> DataFrame:
        """Return the pairs connected by a three-hop path. ``pairs`` must not contain direct edges."""
        top_merchants = rank_top_n(
            self.edges.groupBy("merchant_id").count(),
            [F.desc("count"), "merchant_id"],
            hubs,
        )
        hub_bits = F.broadcast(
            top_merchants.selectExpr("merchant_id", "shiftleft(1L, rank - 1) AS bit")
        )
        users = materialize(
            self.edges.join(hub_bits, "merchant_id", "left")
            .groupBy("user_id")
            .agg(
                F.count("*").alias("user_degree"), F.bit_or("bit").alias("hubs_of_user")
            )
        )
        merchants = materialize(
            self._join(self.edges, users, "user_id")
            .groupBy("merchant_id")
            .agg(
                F.count("*").alias("merchant_degree"),
                F.bit_or("hubs_of_user").alias("hubs_of_customers"),
            )
        )

        def add_vertex_attributes(
            df: DataFrame, hot_keys: dict[str, HotKeys]
        ) -> DataFrame:
            for end, vertices in zip(_PAIR_KEYS, (users, merchants)):
                df = lookup_join(
                    df, vertices, end, spread_by=_OPPOSITE_KEY[end], hot=hot_keys[end]
                )
            return df.selectExpr(
                *_PAIR_KEYS,
                *_DEGREE_COLUMNS.values(),
                "if(user_degree >= merchant_degree, 'user_id', 'merchant_id') AS busier_end",
                "(hubs_of_user & hubs_of_customers <> 0) IS TRUE AS via_hub",
            )

        pairs = materialize(
            add_vertex_attributes(pairs, HotKeys.of_columns(pairs, _PAIR_KEYS))
        )
        resolved_pairs = pairs.filter("via_hub").select(*_PAIR_KEYS)
        unresolved_pairs = pairs.filter("NOT via_hub")
        if unresolved_pairs.isEmpty():
            return resolved_pairs
        edges = materialize(
            add_vertex_attributes(self.edges, self._hot).drop("via_hub")
        )
        searches = [
            partial(self._on_a_cycle, unresolved_pairs, edges, side_key)
            for side_key in _PAIR_KEYS
        ]
        return resolved_pairs.unionByName(
            union_by_name(run_concurrently(edges.sparkSession, searches)).distinct()
        )

    def further_apart(self, pairs: DataFrame, depth: int) -> Iterator[DataFrame]:
        """Yield the pairs at each odd distance from 5 to ``depth``. ``pairs`` must be more than three hops apart.

        Uses bidirectional breadth-first search (BFS), so each side covers only half the distance.
        """
        pairs = materialize(pairs)
        user_frontiers, merchant_frontiers = (
            self._layers(pairs, end) for end in _PAIR_KEYS
        )
        frontier_pairs = zip(
            islice(user_frontiers, 2, None), islice(merchant_frontiers, 3, None)
        )
        for hops, (user_frontier, merchant_frontier) in zip(
            range(5, depth + 1, 2), frontier_pairs
        ):
            candidate_paths = lookup_join(
                user_frontier.toDF("user_id", "middle"),
                pairs,
                "user_id",
                spread_by="middle",
            )
            matched_paths = candidate_paths.join(
                merchant_frontier.toDF("merchant_id", "middle"),
                ["merchant_id", "middle"],
                "left_semi",
            )
            resolved_pairs = materialize(matched_paths.select(*_PAIR_KEYS).distinct())
            yield resolved_pairs.withColumn("hops", F.lit(hops))
            pairs = pairs.join(resolved_pairs, _PAIR_KEYS, "left_anti")

    def _layers(self, pairs: DataFrame, vertex_key: str) -> Iterator[DataFrame]:
        """Yield the BFS frontiers at distance 0, 1, 2 and so on, using each ``vertex_key`` value as an ``origin``."""
        previous_frontier = None
        frontier = pairs.select(
            F.col(vertex_key).alias("origin"), vertex_key
        ).distinct()
        while not frontier.isEmpty():
            yield frontier
            next_key = _OPPOSITE_KEY[vertex_key]
            next_frontier = (
                self._join(self.edges, frontier, vertex_key)
                .select("origin", next_key)
                .distinct()
            )
            if previous_frontier is not None:
                next_frontier = next_frontier.join(
                    previous_frontier, ["origin", next_key], "left_anti"
                )
            previous_frontier = frontier
            frontier = materialize(next_frontier)
            vertex_key = next_key

    def _on_a_cycle(
        self, pairs: DataFrame, edges: DataFrame, side_key: str
    ) -> DataFrame:
        """Return the pairs that close a 4-cycle whose highest-degree vertex, ``top``, is in column ``side_key``.

        Such a cycle consists of two wedges (two-hop paths) from ``top`` to ``opposite``, one of which uses the pair.
        Both hops lead to vertices of lower degree than ``top``, with ties broken by ID.
        """
        middle_key = _OPPOSITE_KEY[side_key]

        def find_wedges(
            first_edges: DataFrame, second_edges: DataFrame, hot_keys: HotKeys | None
        ) -> DataFrame:
            hop_cols = [side_key, _DEGREE_COLUMNS[side_key], middle_key]
            first_hops = (
                first_edges.filter(F.col("busier_end") == side_key)
                .select(*hop_cols)
                .toDF("top", "top_degree", middle_key)
            )
            second_hops = second_edges.select(*hop_cols).toDF(
                "opposite", "degree", middle_key
            )
            joined_df = lookup_join(
                second_hops, first_hops, middle_key, spread_by="opposite", hot=hot_keys
            )
            wedges = joined_df.filter(
                "degree < top_degree OR degree = top_degree AND opposite < top"
            )
            return wedges.select(middle_key, "opposite", "top")

        pair_first_wedges = find_wedges(pairs, edges, self._hot[middle_key]).withColumn(
            side_key, F.col("top")
        )
        pair_second_wedges = find_wedges(edges, pairs, None).withColumn(
            side_key, F.col("opposite")
        )
        fraud_wedges = materialize(pair_first_wedges.union(pair_second_wedges))

        def get_incident_edges(end: str) -> DataFrame:
            return self._join(
                edges,
                fraud_wedges.select(F.col(end).alias(side_key)).distinct(),
                side_key,
                "left_semi",
            )

        non_fraud_wedges = find_wedges(
            get_incident_edges("top"),
            get_incident_edges("opposite"),
            self._hot[middle_key],
        )
        join_keys = ["top", "opposite"]
        return fraud_wedges.join(
            non_fraud_wedges.select(*join_keys).distinct(), join_keys, "left_semi"
        ).select(*_PAIR_KEYS)

    def _join(
        self, edges: DataFrame, vertices: DataFrame, end: str, how: str = "inner"
    ) -> DataFrame:
        return lookup_join(
            edges, vertices, end, how, spread_by=_OPPOSITE_KEY[end], hot=self._hot[end]
        )
