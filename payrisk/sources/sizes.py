"""DataFrame size estimates, and the broadcast and repartitioning decisions based on them."""

from pyspark.sql import DataFrame, SparkSession

from payrisk.sources.scratch import materialize

_MIN_TASK_BYTES = 128 * 1024
_ROW_GROUP_BYTES = 128 * 1024**2
_MAX_BROADCAST_KEYS = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the input file size, scaled to the selected columns."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def materialize_for_broadcast(lookup_df: DataFrame) -> DataFrame:
    """Materialize a filtered or aggregated DataFrame to get its actual size, unless it is already broadcastable.

    Spark estimates such a result at roughly the size of its input, and may needlessly shuffle the other join side.
    """
    return lookup_df if fits_broadcast(lookup_df) else materialize(lookup_df)


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Count a DataFrame of short join keys and add a broadcast hint if it has at most a million rows.

    This avoids shuffling wide rows. With more keys, or with broadcasts disabled, Spark picks the join strategy.
    """
    broadcast_enabled = _get_broadcast_threshold(keys_df.sparkSession) >= 0
    return (
        keys_df.hint("broadcast")
        if broadcast_enabled and keys_df.count() <= _MAX_BROADCAST_KEYS
        else keys_df
    )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores, ahead of work that costs far more than a shuffle.

    Read parallelism is limited by the number of files or row groups. An input that uses every core is unchanged.
    """
    if df.isStreaming:
        return df.repartition(get_shuffle_partitions(df.sparkSession))
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _ROW_GROUP_BYTES
        else df
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
