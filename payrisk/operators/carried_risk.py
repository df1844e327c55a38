"""Stateful risk scoring that carries a per-user counter across payments.

Each flagged payment increments its user's counter, which is added to that user's subsequent scores. The counter
expires 24 hours after the latest flag. Each flag therefore depends on all earlier payments, a recurrence that
window functions cannot express. However, a counter stays 0 until a payment is flagged on rule points alone, so a
window resolves most rows. Only rows from that payment onwards are solved in vectorised NumPy batches.

Hot users are still split across tasks. A counter at the flag threshold (70) flags every payment, so a slice has
only 71 possible outcomes, one per initial counter. A first pass computes these for each slice. Chaining the
outcomes gives every slice its actual initial counter, after which slices are processed independently.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from payrisk.functions.times import to_microseconds
from payrisk.operators.frames import collect_as_local_df
from payrisk.operators.ordering import Slices, find_slices
from payrisk.operators.scoring import (
    DEFAULT_POLICY,
    RiskPolicy,
    fallback_points,
    with_score,
)
from payrisk.sources.scratch import materialize

COUNTER_TTL = timedelta(hours=24)
COUNTERS_SCHEMA = "user_id string, counter int, last_flagged_at timestamp"

_TTL_MICROS = to_microseconds(COUNTER_TTL)
_OUTCOME_TYPE = pa.struct(
    {
        "counter": pa.int64(),
        "lapsed": pa.bool_(),
        "first_flag": pa.int64(),
        "last_flag": pa.int64(),
    }
)
_INITIAL_STATE_SCHEMA = pa.schema(
    {
        "user_id": pa.string(),
        "_slice": pa.int32(),
        "_counter": pa.int32(),
        "_last_flag": pa.int64(),
    }
)
_OUTCOMES_SCHEMA = _INITIAL_STATE_SCHEMA.append(
    pa.field("outcomes", pa.list_(_OUTCOME_TYPE))
)
_STATE_COLUMNS = ("_counter", "_last_flag")


def carried_risk_score(
    features: DataFrame,
    policy: RiskPolicy = DEFAULT_POLICY,
    *,
    id_column: str = "transaction_id",
    keep: Sequence[str] | None = None,
    counters: DataFrame | None = None,
    slices: Slices | None = None,
) -> DataFrame:
    """Add ``rule_points``, ``base_risk`` (the counter), ``score``, ``probability`` and ``flagged``.

    Rows are processed in ``(created_at, id_column)`` order, and those with a null timestamp are dropped.
    ``counters`` holds the state from earlier batches (``COUNTERS_SCHEMA``). Intermediate rows are materialised,
    so use ``keep`` to list the other columns needed downstream; all are kept by default. Pass the ``slices``
    used to derive the features to avoid a second shuffle.
    """
    order_by = ["_at", id_column]
    timestamped_df = features.where(F.isnotnull("created_at")).withColumns(
        {"rule_points": fallback_points(policy), "_at": F.unix_micros("created_at")}
    )
    slices = slices or find_slices(timestamped_df, ["user_id"], order_by)
    df = slices.numbered(timestamped_df)
    if keep is not None:
        df = df.select("user_id", "_slice", *order_by, "rule_points", *keep)
    if counters is None:
        df = df.selectExpr("*", "int(NULL) AS _counter", "bigint(NULL) AS _last_flag")
    else:
        state_df = counters.select(
            "user_id", "counter", F.unix_micros("last_flagged_at")
        ).toDF("user_id", *_STATE_COLUMNS)
        df = slices.join(df, state_df, "user_id", "left")

    partition_keys = slices.within("user_id")
    rule_flag_time = F.when(F.col("rule_points") >= policy.flag_score, F.col("_at"))
    first_flag_df = materialize(
        df.withColumn(
            "_first_flag",
            F.min(rule_flag_time).over(Window.partitionBy(*partition_keys)),
        )
    )
    if slices.needed:
        hot_user_flags = (
            first_flag_df.where(slices.is_hot)
            .groupBy("user_id")
            .agg(F.min("_first_flag").alias("_of_user"))
        )
        first_flag_df = first_flag_df.join(
            F.broadcast(collect_as_local_df(hot_user_flags, len(slices.cut_groups))),
            "user_id",
            "left",
        )
        first_flag_df = first_flag_df.withColumn(
            "_first_flag", F.coalesce("_of_user", "_first_flag")
        ).drop("_of_user")
    may_carry_risk = F.expr("(_counter > 0 OR _at >= _first_flag) IS TRUE")
    resolved_df, pending_df = (
        first_flag_df.where(condition).withColumn("base_risk", F.lit(0))
        for condition in (~may_carry_risk, may_carry_risk)
    )

    def repartition_and_sort(unsorted_df: DataFrame) -> DataFrame:
        return unsorted_df.repartition(*partition_keys).sortWithinPartitions(
            *partition_keys, *order_by
        )

    if slices.needed:
        initial_states = _compute_initial_states(
            repartition_and_sort(pending_df.where(slices.is_hot)), policy.flag_score
        )
        # Every slice is adjacent to a split point, so there are at most two slices per split point.
        pending_df = _opened(
            pending_df,
            collect_as_local_df(initial_states, at_most=2 * len(slices.cut_groups)),
        )
    carried_df = repartition_and_sort(pending_df).mapInArrow(
        partial(_solve_counters, flag_score=policy.flag_score), pending_df.schema
    )
    combined_df = resolved_df.unionByName(carried_df).drop(
        "_at", "_slice", "_first_flag", *_STATE_COLUMNS
    )
    return with_score(combined_df, F.col("base_risk") + F.col("rule_points"), policy)


def update_counters(
    counters: DataFrame, scored_df: DataFrame, id_column: str
) -> DataFrame:
    """Return ``counters`` updated with a batch that :func:`carried_risk_score` scored from that state."""
    updates = scored_df.where("flagged").select(
        "user_id",
        (F.col("base_risk") + 1).alias("counter"),
        F.col("created_at").alias("last_flagged_at"),
        F.struct("created_at", id_column).alias("place"),
    )
    # Stored counters have a null sort key (place), so they sort before every flag in the batch, even late ones.
    return (
        updates.unionByName(counters, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.max_by("counter", F.struct("place")).alias("counter"),
            F.max("last_flagged_at").alias("last_flagged_at"),
        )
    )


def _solve_counters(
    batches: Iterator[pa.RecordBatch], flag_score: int
) -> Iterator[pa.RecordBatch]:
    """Set ``base_risk`` to the counter before each row, initialising each slice from its ``_STATE_COLUMNS``.

    Flags and counters depend on each other, so both are recomputed until the flags reach a fixed point.
    """
    previous_key = carried_state = None
    for batch in batches:
        user_ids, slice_ids = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("user_id", "_slice")
        )
        is_slice_start = np.append(
            True, (user_ids[1:] != user_ids[:-1]) | (slice_ids[1:] != slice_ids[:-1])
        )
        initial_counters, initial_flag_times, event_times, points = (
            batch[name].fill_null(0).to_numpy().astype(np.int64)
            for name in (*_STATE_COLUMNS, "_at", "rule_points")
        )
        if (user_ids[0], slice_ids[0]) == previous_key:
            in_first_slice = np.cumsum(is_slice_start) == 1
            initial_counters[in_first_slice], initial_flag_times[in_first_slice] = (
                carried_state
            )
        # A late row must not age a stored counter or move its last flag time backwards.
        effective_times = np.where(
            initial_counters > 0,
            np.maximum(event_times, initial_flag_times),
            event_times,
        )

        flags, previous_flags = points >= flag_score, None
        while not np.array_equal(flags, previous_flags):
            prior_counters, last_flag_times = _compute_prior_counters(
                flags,
                is_slice_start,
                effective_times,
                initial_counters,
                initial_flag_times,
            )
            flags, previous_flags = prior_counters + points >= flag_score, flags
        previous_key = user_ids[-1], slice_ids[-1]
        carried_state = prior_counters[-1] + flags[-1], (
            effective_times[-1] if flags[-1] else last_flag_times[-1]
        )
        yield batch.set_column(
            batch.schema.get_field_index("base_risk"),
            "base_risk",
            pa.array(prior_counters, pa.int32()),
        )


def _compute_prior_counters(
    flags: np.ndarray,
    is_slice_start: np.ndarray,
    effective_times: np.ndarray,
    initial_counters: np.ndarray,
    initial_flag_times: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the counter and the latest flag time before each row, assuming the given ``flags``."""

    def last_true_index(mask: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), -1))

    previous_flag_index = np.append(-1, last_true_index(flags)[:-1])
    has_flag_in_slice = previous_flag_index >= last_true_index(is_slice_start)
    last_flag_times = np.where(
        has_flag_in_slice, effective_times[previous_flag_index], initial_flag_times
    )
    is_active = (has_flag_in_slice | (initial_counters > 0)) & (
        effective_times - last_flag_times < _TTL_MICROS
    )
    reset_index = last_true_index(is_slice_start | ~is_active)
    prior_flag_counts = np.cumsum(flags) - flags
    return (
        prior_flag_counts
        - prior_flag_counts[reset_index]
        + initial_counters * is_active[reset_index],
        last_flag_times,
    )


def _compute_initial_states(sorted_df: DataFrame, flag_score: int) -> DataFrame:
    """Return one row per hot-user slice, with the ``_STATE_COLUMNS`` carried over from the preceding slices."""

    def chain_user_outcomes(user_slices: pa.Table) -> pa.Table:
        return _chain_outcomes(user_slices, flag_score)

    # A late row must not age a stored counter or move its last flag time backwards.
    clamped_df = sorted_df.select(
        *_INITIAL_STATE_SCHEMA.names,
        F.greatest("_at", "_last_flag").alias("clock"),
        "rule_points",
    )
    outcomes = clamped_df.mapInArrow(
        partial(_compute_slice_outcomes, flag_score=flag_score),
        from_arrow_schema(_OUTCOMES_SCHEMA),
    )
    return outcomes.groupBy("user_id").applyInArrow(
        chain_user_outcomes, from_arrow_schema(_INITIAL_STATE_SCHEMA)
    )


def _opened(df: DataFrame, initial_states: DataFrame) -> DataFrame:
    """Replace the per-user ``_STATE_COLUMNS`` with the slice's initial state, where one exists."""
    slice_states = F.broadcast(
        initial_states.select(
            "user_id", "_slice", F.struct(*_STATE_COLUMNS).alias("_opening")
        )
    )
    state_exprs = {
        name: F.coalesce(f"_opening.{name}", name) for name in _STATE_COLUMNS
    }
    return (
        df.join(slice_states, ["user_id", "_slice"], "left")
        .withColumns(state_exprs)
        .drop("_opening")
    )


@dataclass
class _SliceOutcome:
    """A slice's resulting state for one initial counter, assuming it has not expired by the first flag."""

    counter: int
    lapsed: bool = False
    first_flag: int | None = None
    last_flag: int | None = None


def _compute_slice_outcomes(
    batches: Iterator[pa.RecordBatch], flag_score: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per slice with its outcome for each initial counter from 0 to ``flag_score``."""
    outcomes_by_slice: dict[tuple, list[_SliceOutcome]] = {}
    for batch in batches:
        user_ids, slice_ids, effective_times, points = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("user_id", "_slice", "clock", "rule_points")
        )
        starts = [
            0,
            *(
                np.flatnonzero(
                    (user_ids[1:] != user_ids[:-1]) | (slice_ids[1:] != slice_ids[:-1])
                )
                + 1
            ),
        ]
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            slice_key = tuple(
                batch[name][start].as_py() for name in _INITIAL_STATE_SCHEMA.names
            )
            slice_outcomes = outcomes_by_slice.setdefault(
                slice_key, [_SliceOutcome(counter) for counter in range(flag_score + 1)]
            )
            _advance_outcomes(
                slice_outcomes,
                effective_times[start:stop],
                points[start:stop],
                flag_score,
            )
    rows = [
        dict(
            zip(_INITIAL_STATE_SCHEMA.names, slice_key),
            outcomes=[asdict(outcome) for outcome in slice_outcomes],
        )
        for slice_key, slice_outcomes in outcomes_by_slice.items()
    ]
    yield pa.RecordBatch.from_pylist(rows, _OUTCOMES_SCHEMA)


def _advance_outcomes(
    outcomes: list[_SliceOutcome],
    effective_times: np.ndarray,
    points: np.ndarray,
    flag_score: int,
) -> None:
    """Update each outcome in place over consecutive rows, skipping rows that would not be flagged."""
    num_rows = len(effective_times)
    expiry_indices = np.append(
        np.flatnonzero(np.diff(effective_times) >= _TTL_MICROS) + 1, num_rows
    )

    @cache
    def find_candidate_indices(min_points: int) -> np.ndarray:
        return np.append(np.flatnonzero(points >= min_points), num_rows)

    def find_next_flag(counter: int, index: int) -> int:
        candidates = find_candidate_indices(max(flag_score - counter, 0))
        return int(candidates[candidates.searchsorted(index)])

    for outcome in outcomes:
        index = 0
        while (index := find_next_flag(outcome.counter, index)) < num_rows:
            if outcome.first_flag is None:
                outcome.first_flag = int(effective_times[index])
            elif (
                outcome.counter
                and effective_times[index] - outcome.last_flag >= _TTL_MICROS
            ):
                outcome.counter, outcome.lapsed = 0, True
                continue
            is_saturated = outcome.counter >= flag_score
            stop = (
                int(expiry_indices[expiry_indices.searchsorted(index, "right")])
                if is_saturated
                else index + 1
            )
            outcome.counter += stop - index
            outcome.last_flag, index = int(effective_times[stop - 1]), stop


def _chain_outcomes(user_slices: pa.Table, flag_score: int) -> pa.Table:
    """Propagate one user's counter through the slice outcomes and return each slice's initial state."""
    slices = user_slices.sort_by("_slice").to_pylist()
    counter = slices[0]["_counter"] or 0
    last_flag_time = slices[0]["_last_flag"]
    initial_states = []
    for slice_row in slices:
        initial_states.append(
            {**slice_row, "_counter": counter, "_last_flag": last_flag_time}
        )
        capped_counter = min(counter, flag_score)
        outcome = _SliceOutcome(**slice_row["outcomes"][capped_counter])
        if (
            counter
            and outcome.first_flag is not None
            and outcome.first_flag - last_flag_time >= _TTL_MICROS
        ):
            counter = 0
            capped_counter = 0
            outcome = _SliceOutcome(**slice_row["outcomes"][0])
        if outcome.first_flag is not None:
            counter = outcome.counter + (
                0 if outcome.lapsed else counter - capped_counter
            )
            last_flag_time = outcome.last_flag
    return pa.Table.from_pylist(initial_states, _INITIAL_STATE_SCHEMA)
