"""Jobs that build and analyse the user-merchant graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.functions.numeric import money_total
from payrisk.operators import fraud_network as network
from payrisk.operators import graph
from payrisk.operators.frames import union_by_name
from payrisk.operators.payment_reports import get_payments_by_id
from payrisk.operators.skew import lookup_join
from payrisk.sources.scratch import resolve_work_dir, materialize
from payrisk.sources.stored import append_missing, read_or_empty, write_report
from payrisk.sources.tables import (
    load_ids,
    iter_monthly_batches,
    read_table,
    read_tables,
)

EDGES_SCHEMA = "id string, src string, dst string, created_at timestamp"
VERTICES_SCHEMA = "kind string, id string"
NEAREST_MERCHANTS = 50


def merge_graph_batch(edges: DataFrame, output_dir: str) -> None:
    """Merge a batch of fraud edges into the stored graph, appending missing ``vertices`` and then missing ``edges``."""
    append_missing(graph.vertices(edges), f"{output_dir}/vertices", ["kind", "id"])
    projected_edges = edges.select(
        "transaction_id", "user_id", "merchant_id", "created_at"
    )
    append_missing(
        projected_edges.toDF("id", "src", "dst", "created_at"),
        f"{output_dir}/edges",
        ["id"],
    )


def read_graph(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the union of the stored edges and vertices, distinguished by ``kind``."""
    edges = read_or_empty(spark, f"{output_dir}/edges", EDGES_SCHEMA).select(
        F.lit("edge").alias("kind"), "*"
    )
    return union_by_name(
        [edges, read_or_empty(spark, f"{output_dir}/vertices", VERTICES_SCHEMA)]
    )


def fraud_graph_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge fraudulent payments into the stored fraud graph in monthly batches, and return the graph."""
    output = resolve_work_dir(spark, output_dir)
    for _, batch in iter_monthly_batches(
        materialize(_read_fraud_edges(spark, data_dir).drop("amount")), "created_at"
    ):
        merge_graph_batch(batch, output)
    return read_graph(spark, output)


def transacted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the non-fraud edges from users to merchants, with their payment count and total amount."""
    return graph.transacted_edges(read_table(spark, data_dir, "payments"))


def fraud_network(
    spark: SparkSession,
    data_dir: str,
    depth: int = 3,
    user_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Find each user's fraud-linked merchants that are also reachable within ``depth`` hops over non-fraud edges.

    ``user_ids`` restricts the search to those users; ``@path`` reads the ids from a file. It is required for a depth
    of 5 or more, where each user reaches much of the graph.
    """
    if depth >= 5 and user_ids is None:
        raise ValueError("Name the user_ids for a depth of 5 or more")
    return _build_fraud_network(
        spark,
        data_dir,
        depth,
        None if user_ids is None else load_ids(spark, user_ids, "user_id"),
    )


def fraud_case_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    payment_ids: Sequence[str] | None = None,
    user_ids: Sequence[str] | None = None,
    depth: int = 3,
) -> DataFrame:
    """Look up payments by payment id or user id and build their users' fraud networks for an investigation.

    ``@path`` reads the ids from a file. If no ids are given, the disputed payments are used. Writes
    ``case_payments``, the users' complete ``case_networks`` and ``ids_not_found``, and returns a summary per user
    that lists the 50 nearest merchants.
    """
    if payment_ids is not None and user_ids is not None:
        raise ValueError("Give payment_ids or user_ids, not both")
    output = resolve_work_dir(spark, output_dir)
    payments, users, merchants = read_tables(
        spark, data_dir, "payments", "user_profiles", "merchants"
    )
    join_key, input_ids = (
        ("transaction_id", payment_ids) if user_ids is None else ("user_id", user_ids)
    )
    id_source = (
        read_table(spark, data_dir, "disputes")
        if input_ids is None
        else load_ids(spark, input_ids, join_key)
    )
    requested_ids = materialize(id_source.select(join_key).dropna().distinct())
    requested_payments = (
        requested_ids
        if user_ids is None
        else lookup_join(
            payments, requested_ids, join_key, "left_semi", spread_by="transaction_id"
        )
    )

    case_payments = write_report(
        get_payments_by_id(payments, users, merchants, requested_payments),
        f"{output}/case_payments",
    )
    write_report(
        requested_ids.join(
            case_payments.select(join_key).distinct(), join_key, "left_anti"
        ),
        f"{output}/ids_not_found",
    )
    networks = write_report(
        _build_fraud_network(spark, data_dir, depth, case_payments),
        f"{output}/case_networks",
    )

    distance_rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy("hops", "merchant_id")
    )
    nearest_by_user = (
        networks.withColumn("place", distance_rank)
        .filter(F.col("place") <= NEAREST_MERCHANTS)
        .groupBy("user_id")
    )
    sorted_merchants = F.sort_array(F.collect_list(F.struct("place", "merchant_id")))
    nearest_merchants = nearest_by_user.agg(
        sorted_merchants["merchant_id"].alias("nearest")
    )
    merchant_counts = networks.groupBy("user_id").agg(
        F.count("*").alias("network_merchants"),
        F.count_if(F.col("hops") == 1).alias("direct_merchants"),
    )
    return (
        case_payments.groupBy("user_id", "user_name")
        .agg(
            F.count("*").alias("found_payments"),
            money_total("amount").alias("found_amount"),
        )
        .join(merchant_counts.join(nearest_merchants, "user_id"), "user_id", "left")
        .fillna(0, ["network_merchants", "direct_merchants"])
        .withColumn("nearest_merchants", F.coalesce("nearest", F.array()))
        .drop("nearest")
    )


def fraud_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paths of up to three fraud edges from each user to a merchant, and include an example path."""
    return graph.fraud_chains(
        materialize(_read_fraud_edges(spark, data_dir).drop("amount", "created_at"))
    )


def top_fraud_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by their number of fraud edges."""
    return graph.top_fraud_users(
        _read_fraud_edges(spark, data_dir), read_table(spark, data_dir, "user_profiles")
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users and merchants into fraud rings, the connected components of the fraud graph."""
    return graph.fraud_rings(
        materialize(
            _read_fraud_edges(spark, data_dir).select(
                "user_id", "merchant_id", "amount"
            )
        )
    )


def _build_fraud_network(
    spark: SparkSession, data_dir: str, depth: int, users: DataFrame | None
) -> DataFrame:
    payments, merchants = read_tables(spark, data_dir, "payments", "merchants")
    return network.fraud_network(
        graph.transacted_edges(payments),
        graph.fraud_edges(payments),
        merchants,
        depth,
        users,
    )


def _read_fraud_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.fraud_edges(read_table(spark, data_dir, "payments"))


JOBS = (
    fraud_graph_merge,
    transacted_edges,
    fraud_network,
    fraud_case_files,
    fraud_chains,
    top_fraud_users,
    fraud_rings,
)
