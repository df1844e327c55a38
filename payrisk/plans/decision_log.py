"""Incremental scoring of payment requests, with state persisted between batches."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.times import DayRange, timestamp_literal, add_duration, utc_date
from payrisk.ml.model import FraudModel, score_with_fallback
from payrisk.operators.carried_risk import (
    COUNTER_TTL,
    COUNTERS_SCHEMA,
    update_counters,
    carried_risk_score,
)
from payrisk.operators.scoring import (
    DEFAULT_POLICY,
    RiskPolicy,
    decide,
    add_risk_features,
)
from payrisk.operators.velocity import VELOCITY_WINDOW, find_user_slices
from payrisk.sources.schemas import to_ddl
from payrisk.sources.snapshot import Snapshot
from payrisk.sources.stored import read_dated_batches, write_dated_batch

# Default number of hours to retain an expired counter for late-arriving requests.
ALLOWED_LATENESS_HOURS = 36

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Period:
    """The time range of stored rows that affect a batch of requests. Limits how much history is read."""

    first: datetime
    last: datetime

    @classmethod
    def around(cls, requests: DataFrame) -> "Period":
        """Return the period from one hour before the first request to one second after the last.

        The extra hour covers the velocity window, and the extra second covers collisions with ids already issued.
        """
        created_micros = F.unix_micros("created_at")
        first, last = (
            _EPOCH + timedelta(microseconds=bound or 0)
            for bound in requests.agg(
                F.min(created_micros), F.max(created_micros)
            ).first()
        )
        return cls(first - VELOCITY_WINDOW, last + timedelta(seconds=1))

    @property
    def days(self) -> DayRange:
        """The UTC dates that overlap the period."""
        return DayRange(self.first.date(), self.last.date())

    @property
    def holds(self) -> Column:
        """A predicate that is true when ``created_at`` is within the period, bounds included."""
        return F.col("created_at").between(
            timestamp_literal(self.first), timestamp_literal(self.last)
        )


@dataclass(frozen=True)
class DecisionLog:
    """An append-only decision table partitioned by date, and the fraud counters derived from it.

    State is stored in tables rather than in per-user streaming state, so a hot user's batch can be split across
    many tasks and no state value grows with the user's traffic. A batch is committed once :meth:`commit` has
    published its counters. Until then, a restart reprocesses the batch and overwrites its output.

    A counter is evicted once the latest request is at least ``late_hours`` past its expiry. A request that arrives
    after the eviction is still processed, but with a counter of 0.
    """

    spark: SparkSession
    table_path: str
    columns: dict[str, str]
    state_path: str
    policy: RiskPolicy = DEFAULT_POLICY
    late_hours: float = ALLOWED_LATENESS_HOURS

    @property
    def counters(self) -> Snapshot:
        """The snapshot of fraud counters for recently flagged users."""
        return Snapshot(self.spark, self.state_path, COUNTERS_SCHEMA)

    def next_batch(self) -> int:
        """Return the batch id that follows the last committed batch."""
        return self.counters.next_number()

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the committed decisions, optionally filtered to requests created within ``period``."""
        return self._read(range(self.next_batch()), period)

    def decide(
        self,
        accepted: DataFrame,
        users: DataFrame,
        period: Period,
        payments: DataFrame | None = None,
        model: FraudModel | None = None,
    ) -> DataFrame:
        """Score and decide the period's accepted requests, which must not already have a decision.

        Prior decisions and ``payments`` count towards velocity; a request that is also in ``payments`` counts once.
        Without a model, the fallback rules are applied on top of each user's counter. Late-arriving requests use
        the counter's current value.
        """
        prior_decisions = self.read(period)
        history = prior_decisions.selectExpr(
            "string(request_id) AS transaction_id", "user_id", "created_at"
        )
        if payments is not None:
            request_keys = prior_decisions.select(*history.columns).union(
                accepted.select(*history.columns)
            )
            stored_payments = payments.filter(period.holds).select(*history.columns)
            history = history.union(
                stored_payments.join(request_keys, history.columns, "left_anti")
            )
        slice_kwargs = {
            "id_column": "request_id",
            "slices": find_user_slices(accepted, "request_id", history),
        }
        features = add_risk_features(
            accepted, users, self.policy, history=history, **slice_kwargs
        )
        if model:
            scored = score_with_fallback(features, model, self.policy).withColumn(
                "base_risk", F.lit(0)
            )
        else:
            scored = carried_risk_score(
                features, self.policy, counters=self.counters.read(), **slice_kwargs
            )
        return decide(scored, self.policy)

    def append(self, decisions: DataFrame, period: Period, batch_id: int) -> DataFrame:
        """Write a batch of decisions and return the rows read back from storage."""
        dated_decisions = decisions.select(
            *self.columns, utc_date("created_at").alias("date")
        )
        write_dated_batch(dated_decisions, self.table_path, "date", batch_id)
        return self._read(range(batch_id, batch_id + 1), period)

    def commit(self, decisions: DataFrame, batch_id: int) -> None:
        """Commit the batch by updating the counters from its ``flagged`` rows and evicting stale counters."""
        max_event_time = decisions.agg(F.max("created_at")).scalar()
        is_stale = (
            add_duration(
                "last_flagged_at", COUNTER_TTL + timedelta(hours=self.late_hours)
            )
            <= max_event_time
        )

        def update_and_evict(counters: DataFrame) -> DataFrame:
            return update_counters(counters, decisions, "request_id").filter(
                ~is_stale.eqNullSafe(True)
            )

        self.counters.merge(batch_id, update_and_evict)

    def _read(self, batch_ids: range, period: Period | None) -> DataFrame:
        days = period.days if period else DayRange()
        decisions = read_dated_batches(
            self.spark, self.table_path, to_ddl(self.columns), days, batch_ids
        ).drop("date")
        return decisions.filter(period.holds) if period else decisions
