"""Depth-first ordering of reply trees of any size and shape.

A branch is a run of messages that each reply to the previous one. It is traversed in full, followed by its child
branches, latest fork point first. The Euler tour that enters and exits every branch is a linked list, and pointer
doubling computes prefix sums of the branch lengths in a logarithmic number of joins (Tarjan and Vishkin, 1985).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.ordering import add_preceding_aggregates
from payrisk.operators.skew import lookup_join
from payrisk.sources.scratch import materialize


def with_reply_position(df: DataFrame) -> DataFrame:
    """Add each message's depth-first ``position`` within its ``thread``.

    ``number`` must be consecutive from 1, and ``parent`` must refer to an earlier message. A null parent means the
    previous message.
    """
    is_fork = F.coalesce(F.col("parent") != F.col("number") - 1, F.lit(False))
    branch_head = F.when(is_fork | (F.col("number") == 1), F.col("number"))
    with_previous_head = add_preceding_aggregates(
        df, ["thread"], ["number"], {"head": (F.max, branch_head)}
    )
    messages = materialize(
        with_previous_head.withColumn("head", F.coalesce(branch_head, "head"))
    )

    branches = messages.groupBy("thread", "head").agg(F.count("*").alias("length"))
    totals = _tour_prefix_sums(
        _build_euler_tour(branches, _rank_forks(messages.filter(is_fork), messages))
    ).filter("step > 0")
    branch_offsets = branches.join(
        totals.withColumnRenamed("step", "head"), ["thread", "head"]
    ).select(
        F.struct("thread", "head").alias("branch"),
        (F.col("total") - F.col("length")).alias("earlier"),
    )
    keyed = messages.withColumn("branch", F.struct("thread", "head"))
    with_offsets = lookup_join(keyed, branch_offsets, "branch", spread_by="number")
    position = F.col("earlier") + F.col("number") - F.col("head") + 1
    return with_offsets.select(*df.columns, position.alias("position"))


def _rank_forks(fork_messages: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each child branch's ``head``, its parent branch (``trunk``) and its ``rank`` among its siblings."""
    forks = fork_messages.select(
        "thread",
        "head",
        "parent",
        F.struct("thread", F.col("parent").alias("n")).alias("message"),
    )
    parents = messages.selectExpr(
        "struct(thread, number AS n) AS message", "head AS trunk"
    )
    rank = F.struct((-F.col("parent")).alias("lateness"), "head").alias("rank")
    return materialize(
        lookup_join(forks, parents, "message", spread_by="head").select(
            "thread", "head", "trunk", rank
        )
    )


def _build_euler_tour(branches: DataFrame, forks: DataFrame) -> DataFrame:
    """Build the Euler tour as a linked list in which each step points to the ``previous`` one.

    Step ``head`` enters a branch and contributes its length; step ``-head`` exits it.
    """
    siblings = add_preceding_aggregates(
        forks, ["thread", "trunk"], ["rank"], {"elder": (F.max, "rank")}
    )
    last_forks = forks.groupBy("thread", F.col("trunk").alias("head")).agg(
        F.max("rank").alias("last_fork")
    )
    linked = branches.join(siblings, ["thread", "head"], "left").join(
        last_forks, ["thread", "head"], "left"
    )
    enter_step = "struct(head AS step, coalesce(-elder.head, trunk) AS previous, length AS total)"
    exit_step = "struct(-head AS step, coalesce(-last_fork.head, head) AS previous, 0L AS total)"
    return linked.selectExpr(
        "thread", f"inline(array({enter_step}, {exit_step}))"
    ).filter("step <> -1")


def _tour_prefix_sums(tour: DataFrame) -> DataFrame:
    """Compute the inclusive prefix sum of ``total`` at each step by pointer doubling."""
    steps = materialize(tour)
    while not (pending := steps.filter("previous IS NOT NULL")).isEmpty():
        joined = pending.join(
            steps.toDF("thread", "previous", "further", "more"), ["thread", "previous"]
        )
        doubled = joined.select(
            "thread", "step", "further", F.col("total") + F.col("more")
        )
        steps = materialize(steps.filter("previous IS NULL").union(doubled))
    return steps.drop("previous")
