"""Payment velocity: rolling counts of each user's recent payments.

A sliding window frame recounts its rows for every payment, which is quadratic during a burst. Instead, the
count is the difference of two running counts: all earlier payments minus those that have left the window. For
hot users, window exits are emitted as separate events, giving a single running sum that can be sliced.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.times import to_microseconds
from payrisk.operators.ordering import Slices, find_slices, add_preceding_aggregates

VELOCITY_WINDOW = timedelta(hours=1)

# Sort order for events with the same timestamp. Exits sort last, so the window boundary is inclusive.
_HISTORY_ENTERS, _ROW_ENTERS, _LEAVES = range(3)


def find_user_slices(
    df: DataFrame,
    id_column: str = "transaction_id",
    history: DataFrame | None = None,
    window: timedelta = VELOCITY_WINDOW,
) -> Slices:
    """Find time slice boundaries for hot users, for :func:`count_recent` and downstream per-user steps."""
    entries = _build_entry_events(
        df.select("user_id", "created_at", id_column), id_column, history
    )
    return find_slices(
        _add_exit_events(entries, F.lit(True), window),
        ["user_id"],
        ["_at", "_phase", id_column],
    )


def count_recent(
    df: DataFrame,
    output_column: str,
    window: timedelta,
    id_column: str = "transaction_id",
    *,
    only: Column | None = None,
    history: DataFrame | None = None,
    slices: Slices | None = None,
) -> DataFrame:
    """Add a count of the user's preceding rows within ``window`` (inclusive).

    Rows are ordered by ``(created_at, id_column)``. ``only`` filters which rows are counted. Payments in
    ``history`` are also counted, up to and including the row's timestamp. Rows with a null timestamp
    get 0 and are excluded from other rows' counts. ``slices`` come from :func:`find_user_slices`.
    """
    result_columns = [*df.columns, output_column, *(["_slice"] if slices else [])]
    slices = slices or find_user_slices(df, id_column, history, window)
    events = _build_entry_events(df, id_column, history)
    if only is not None:
        events = events.withColumn("_step", F.when(only, F.col("_step")))
    if slices.needed:
        events = _add_exit_events(events, slices.is_hot, window)

    running_counts = add_preceding_aggregates(
        events,
        ["user_id"],
        ["_at", "_phase", id_column],
        {output_column: (F.sum, "_step")},
        slices,
    )
    user_window = Window.partitionBy(*slices.within("user_id")).orderBy("_at")
    expired_window = user_window.rangeBetween(
        Window.unboundedPreceding, -to_microseconds(window) - 1
    )
    expired_count = F.count(F.when(~slices.is_hot, F.col("_step"))).over(expired_window)
    return (
        running_counts.withColumn(
            output_column, F.coalesce(output_column, F.lit(0)) - expired_count
        )
        .filter(F.col("_phase") == _ROW_ENTERS)
        .select(*result_columns)
    )


def velocity_1h(
    df: DataFrame,
    id_column: str = "transaction_id",
    history: DataFrame | None = None,
    slices: Slices | None = None,
) -> DataFrame:
    """Add ``velocity_1h``, the number of the user's earlier payments in the past hour."""
    return count_recent(
        df, "velocity_1h", VELOCITY_WINDOW, id_column, history=history, slices=slices
    )


def _build_entry_events(
    df: DataFrame, id_column: str, history: DataFrame | None
) -> DataFrame:
    entries = df.withColumn("_phase", F.lit(_ROW_ENTERS))
    if history is not None:
        # Any ID of the right type works: it is only used to slice rows that share a timestamp.
        tie_breaker = (
            F.xxhash64("transaction_id")
            .cast(df.schema[id_column].dataType)
            .alias(id_column)
        )
        history_entries = history.select(
            "user_id", "created_at", tie_breaker, F.lit(_HISTORY_ENTERS).alias("_phase")
        )
        entries = entries.unionByName(history_entries, allowMissingColumns=True)
    return entries.withColumns(
        {
            "_at": F.unix_micros("created_at"),
            "_step": F.when(F.isnotnull("created_at"), 1),
        }
    )


def _add_exit_events(
    entries: DataFrame, needs_exit: Column, window: timedelta
) -> DataFrame:
    """Add an exit event that decrements the count ``window`` after each counted entry matching ``needs_exit``."""
    exit_flags = F.when(
        needs_exit & F.isnotnull("_step"), F.lit([False, True])
    ).otherwise(F.lit([False]))
    exit_values = {
        "_at": F.col("_at") + to_microseconds(window),
        "_phase": _LEAVES,
        "_step": -1,
    }
    updates = {
        name: F.when(F.col("_is_exit"), value).otherwise(F.col(name))
        for name, value in exit_values.items()
    }
    return entries.withColumn("_is_exit", F.explode_outer(exit_flags)).withColumns(
        updates
    )
