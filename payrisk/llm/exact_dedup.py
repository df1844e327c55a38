"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New documents are aggregated to one row per digest, repartitioned
to match the buckets, sort-merge anti-joined with the index and appended. Neither the index nor any text is shuffled.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.documents import (
    lower_ascii,
    deduplicate_by_group,
    text_key,
    null_to_empty,
)
from payrisk.operators.skew import lookup_join
from payrisk.session import default_settings
from payrisk.sources import files
from payrisk.sources.scratch import resolve_work_dir, materialize
from payrisk.sources.sizes import get_shuffle_partitions

# Without this, Spark re-sorts a bucket even if it is a single sorted file.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class DigestIndex:
    """Persistent index mapping every digest seen so far to the ``keep_id`` of its retained document.

    All state is stored in ``index_dir``; the table is in the catalog only inside a ``with`` block. The bucket count is
    fixed at creation and defaults to the number of shuffle partitions. Concurrent writers are not supported.

    Every append adds a sorted file to each bucket. Single-file buckets are merged without sorting, but multi-file
    buckets are sorted first, so an index built from many appends benefits from :func:`compact_index`.
    """

    def __init__(
        self, spark: SparkSession, index_dir: str, buckets: int | None = None
    ) -> None:
        layout_path = f"{index_dir}/layout.json"
        if not files.exists(spark, layout_path):
            files.create_json(
                spark,
                layout_path,
                {"buckets": buckets or get_shuffle_partitions(spark)},
            )
        self.buckets = files.read_json(spark, layout_path)["buckets"]
        self._spark = spark
        self._folder = index_dir
        self._table = f"digest_index_{uuid.uuid4().hex}"

    def __enter__(self) -> Self:
        file_system, location = files.get_fs_and_path(
            self._spark, f"{self._folder}/digests"
        )
        file_system.mkdirs(location)
        escaped_location = (
            file_system.makeQualified(location).toString().replace("'", r"\'")
        )
        self._spark.sql(
            f"CREATE TABLE {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        self._opened = ExitStack()
        self._opened.callback(self._spark.sql, f"DROP TABLE {self._table}")
        self._opened.enter_context(
            default_settings(self._spark, _SORTED_BUCKET_SCAN_CONF)
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._opened.close()

    def entries(self) -> DataFrame:
        """Return the index as a DataFrame of ``digest`` and ``keep_id``."""
        return self._spark.table(self._table)

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df``, whose digests must be distinct, to the index with a bucketed sort-merge join."""
        return df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def add(self, digests: DataFrame) -> None:
        """Append new digests, each with its largest ``doc_id``. This operation is idempotent."""
        # Materialize first, or Spark would join a small index before the digests are deduplicated.
        self.append(
            materialize(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id")))
        )

    def append(self, entries: DataFrame) -> None:
        """Append the entries that are not already in the index. Their digests must be distinct."""
        self.join(entries, "left_anti").write.insertInto(self._table)


def compact_index(
    spark: SparkSession, index_dir: str, target_dir: str, buckets: int | None = None
) -> None:
    """Copy an index to ``target_dir`` with one sorted file per bucket. Pass ``buckets`` to change the bucket count.

    The source index is left unchanged, and an interrupted compaction is safe to rerun.
    """
    if not files.exists(spark, f"{index_dir}/layout.json"):
        raise FileNotFoundError(f"There is no digest index in {index_dir}")
    with DigestIndex(spark, index_dir) as source, DigestIndex(
        spark, target_dir, buckets or source.buckets
    ) as target:
        target.append(source.entries())


def find_exact_duplicates(
    docs: DataFrame, index_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Add the documents to the index in ``index_dir`` (a new one by default) and flag which to keep.

    Texts are duplicates if identical after lowercasing A-Z. An already indexed text keeps its existing document;
    among new duplicates, the largest id is kept. ``batches`` splits the load into that many id ranges, added in
    descending order. The result is the same, but an interrupted backfill retains its progress.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (the number of input rows with that text),
    ``kept``, ``digest`` (SHA-256) and ``text_key``. Null text is treated as empty, and texts are always hashed in full.
    Null ids have the lowest priority. Duplicate rows are each counted and get the same result. Other columns are
    ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    digest = F.unhex(F.sha2(lower_ascii(null_to_empty()), 256))
    digests = materialize(docs.select("doc_id", text_key(), digest.alias("digest")))
    with DigestIndex(spark, resolve_work_dir(spark, index_dir)) as index:
        for batch in _batch_by_descending_id(digests, batches):
            index.add(batch)
        groups = materialize(
            index.join(
                digests.groupBy("digest").agg(F.count("*").alias("group_size")), "inner"
            )
        )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    joined = lookup_join(digests, groups, "digest", spread_by="doc_id")
    return joined.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest", "text_key"
    )


def drop_exact_duplicates(docs: DataFrame, index_dir: str | None = None) -> DataFrame:
    """Return one row, with all its columns, for each document that :func:`find_exact_duplicates` keeps."""
    decisions = find_exact_duplicates(docs, index_dir).withColumns(
        {"group": F.col("digest"), "copies": F.lit(1)}
    )
    return deduplicate_by_group(
        docs, decisions.select("doc_id", "text_key", "group", "kept", "copies")
    )


def _batch_by_descending_id(digests: DataFrame, batches: int) -> Iterator[DataFrame]:
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = (
        digests.agg(F.percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    remaining = digests
    for boundary in reversed(boundaries or []):
        yield remaining.filter(F.col("doc_id") > boundary)
        remaining = digests.filter((F.col("doc_id") <= boundary) | F.isnull("doc_id"))
    yield remaining
