"""Summary tables with atomic, idempotent batch updates."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from payrisk.sources import files
from payrisk.sources.stored import Schema
from payrisk.sources.tables import create_local_df

_NUM_VERSION_SLOTS = 3


@dataclass(frozen=True, order=True)
class _Commit:
    """A table version and its merged batches. Numeric batch ids arrive in order, so only a high-water mark is kept."""

    version: int = 0
    next_number: int = 0
    names: Sequence[str] = ()

    def holds(self, batch_id: int | str) -> bool:
        return (
            batch_id < self.next_number
            if isinstance(batch_id, int)
            else batch_id in self.names
        )

    def after(self, batch_id: int | str) -> "_Commit":
        updates = (
            {"next_number": batch_id + 1}
            if isinstance(batch_id, int)
            else {"names": [*self.names, batch_id]}
        )
        return replace(self, version=self.version + 1, **updates)


@dataclass(frozen=True)
class Snapshot:
    """A versioned Parquet table that rotates through a fixed set of directories.

    A version becomes visible once its commit file exists; until then readers and restarts see the previous one.
    """

    spark: SparkSession
    path: str
    schema: Schema

    def next_number(self) -> int:
        """Return the lowest numeric id that a new batch may have."""
        return self._latest().next_number

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._rows(self._latest())

    def merge(
        self, batch_id: int | str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the current version and commit the result, unless the batch was already merged."""
        current = self._latest()
        if not current.holds(batch_id):
            self._commit(transform(self._rows(current)), current.after(batch_id))

    def publish(self, df: DataFrame) -> None:
        """Commit ``df`` as the next version. It may be derived from the current version."""
        current = self._latest()
        self._commit(df, replace(current, version=current.version + 1))

    def _commit(self, df: DataFrame, commit: _Commit) -> None:
        df.write.mode("overwrite").parquet(self._slot(commit.version))
        files.create_json(
            self.spark, f"{self._slot(commit.version)}/_commit.json", asdict(commit)
        )

    def _latest(self) -> _Commit:
        commits = (
            files.read_json(self.spark, f"{self._slot(n)}/_commit.json")
            for n in range(_NUM_VERSION_SLOTS)
        )
        return max(
            (_Commit(**commit) for commit in commits if commit), default=_Commit()
        )

    def _rows(self, commit: _Commit) -> DataFrame:
        if commit.version == 0:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._slot(commit.version))

    def _slot(self, version: int) -> str:
        return f"{self.path}/slot-{version % _NUM_VERSION_SLOTS}"
