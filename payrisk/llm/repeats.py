"""Exact substring deduplication: remove every long repeated byte string using suffix arrays of string collections.

A single Burrows-Wheeler transform (BWT) of the corpus would need one full pass per byte of its longest text.
Instead, Spark partitions the work into many small collections that are indexed independently, with the same result:

1. Split texts into overlapping segments whose windows share an anchor. Equal windows have equal anchors, so a
   segment with a unique anchor cannot be a duplicate. All others are candidates. This step shuffles no text.
2. Deduplicate the candidates into weighted strings, and assign strings with the same anchor to the same collection.
   If an anchor has too many strings, first split them again using longer anchors.
3. BWT cost is quadratic in string length, so split each collection by a longer anchor, which
   :mod:`payrisk.llm.abridged` replaces with a short name. :mod:`payrisk.llm.collection_bwt` sorts the suffixes of
   the segments that share a name. A candidate window is unique if the suffixes that begin with it have a total
   weight of one. All other candidate windows are removed.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.abridged import CompactSegments, build_compact_segments
from payrisk.llm.anchors import group_windows_by_anchor
from payrisk.llm.batches import SLICE_BYTES
from payrisk.llm.collection_bwt import build_index
from payrisk.llm.documents import SHUFFLE_CLEANUP_CONF, evaluate_once, null_to_empty
from payrisk.llm.ragged import (
    batch_slices,
    to_flat_bytes,
    from_flat_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from payrisk.operators.frames import union_by_name
from payrisk.operators.skew import lookup_join
from payrisk.session import default_settings
from payrisk.sources.scratch import materialize, create_scratch_dir, scratch_scope
from payrisk.sources.sizes import get_shuffle_partitions
from payrisk.sources.stored import write_report

WINDOW_BYTES = 200
STRINGS_PER_COLLECTION = 6000

_DOCUMENT_KEY = ["id", "variant"]
_NULL_ID = -(2**63)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    collection_strings: int = STRINGS_PER_COLLECTION,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 and never truncated. A match cannot cross texts but may overlap itself. All its
    occurrences are removed, so no tie-breaking is needed. ``collection_strings`` limits the work per task and does
    not affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, ``end``) and
    the remaining bytes ``kept``, which may begin or end mid-character. Null text is treated as empty. Duplicate rows
    match each other, and a null id is treated like any other id. Other columns are ignored; empty input returns no
    rows.
    """
    # Ids may be null or non-unique, so the document key combines the id with a hash of the text.
    key = [
        F.coalesce("doc_id", F.lit(_NULL_ID)).alias("id"),
        F.hash("text").alias("variant"),
    ]
    texts = docs.select("doc_id", *key, null_to_empty().cast("binary").alias("bytes"))

    spark = docs.sparkSession
    with default_settings(spark, SHUFFLE_CLEANUP_CONF):
        with scratch_scope(spark):
            candidates = write_report(
                _find_candidate_runs(texts, window),
                f"{create_scratch_dir(spark)}/suspects",
            )
        strings = _bounded_groups(
            _extract_segments(texts.join(candidates, _DOCUMENT_KEY), window),
            window,
            collection_strings // 2,
        )
        unique_runs = _find_unique_runs(
            union_by_name(strings), window, collection_strings
        )
        spans = materialize(
            _compute_removal_spans(
                candidates.select(*_DOCUMENT_KEY, F.inline("stretches")),
                unique_runs,
                window,
            )
        )

    with_spans = texts.join(spans, _DOCUMENT_KEY, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return with_spans.select(
        "doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        "spans",
        _text_outside_spans(),
    )


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's runs of windows (``stretches``) whose anchor occurs more than once."""
    full_texts = texts.select(*_DOCUMENT_KEY, F.lit(0).alias("start"), "bytes")
    runs = materialize(
        _cut(full_texts, window, _anchor_lengths(window)[0], with_bytes=False)
    )
    repeated_anchors = materialize(
        runs.groupBy("anchor")
        .agg(F.sum("sightings").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    candidates = lookup_join(
        runs, repeated_anchors, "anchor", "left_semi", spread_by=F.struct("id", "start")
    )
    return candidates.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "windows", "anchor")).alias("stretches")
    )


def _extract_segments(candidate_texts: DataFrame, window: int) -> DataFrame:
    def to_segment(run: Column) -> Column:
        content = F.substring("bytes", run["start"] + 1, run["windows"] + window - 1)
        return F.struct(
            run["start"].alias("start"),
            run["anchor"].alias("anchor"),
            content.alias("bytes"),
        )

    return candidate_texts.select(
        *_DOCUMENT_KEY,
        F.inline(F.transform("stretches", to_segment)),
        F.lit(1).alias("weight"),
    )


def _bounded_groups(
    segments: DataFrame, window: int, max_per_anchor: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of distinct weighted strings, splitting oversized anchor groups by longer anchors.

    The longest anchor is the whole window. Anchors with no string of weight 1 have no unique window and are dropped.
    """
    for next_length in (*_anchor_lengths(window)[1:], None):
        # A string's location is only needed at weight 1, where it is unambiguous.
        location_aggs = [F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "start")]
        strings = materialize(
            segments.groupBy("anchor", "bytes").agg(
                F.sum("weight").alias("weight"), *location_aggs
            )
        )
        is_oversized = F.count("*") > max_per_anchor if next_length else F.lit(False)
        groups = strings.groupBy("anchor").agg(
            F.min("weight").alias("lightest"), is_oversized.alias("is_crowded")
        )
        unresolved_anchors = materialize(groups.filter("lightest = 1").drop("lightest"))
        flagged = lookup_join(strings, unresolved_anchors, "anchor", spread_by="bytes")
        yield flagged.filter("NOT is_crowded").drop("is_crowded")
        if unresolved_anchors.filter("is_crowded").isEmpty():
            return
        segments = _cut(
            flagged.filter("is_crowded").drop("is_crowded", "anchor"),
            window,
            next_length,
            with_bytes=True,
        )


def _anchor_lengths(window: int) -> tuple[int, ...]:
    return max(1, window // 3), max(1, window * 4 // 5), window


def _cut(
    strings: DataFrame, window: int, anchor_bytes: int, with_bytes: bool
) -> DataFrame:
    """Split ``bytes`` into one row per run of windows sharing an anchor, adjusting ``start`` and copying other columns."""
    passthrough_schema = strings.drop("start", "bytes").schema
    run_ddl = "start int, anchor bigint, " + (
        "bytes binary" if with_bytes else "windows int, sightings int"
    )

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in batch_slices(
                    to_flat_bytes(batch["bytes"])[1], slice_bytes
                )
            ):
                data, offsets = to_flat_bytes(rows["bytes"])
                runs = group_windows_by_anchor(data, offsets, window, anchor_bytes)
                columns = {
                    name: rows[name].take(runs.text)
                    for name in passthrough_schema.names
                }
                columns["start"] = (
                    rows["start"].to_numpy()[runs.text] + runs.start
                ).astype(np.int32)
                columns["anchor"] = runs.anchor
                if with_bytes:
                    lengths = runs.windows + window - 1
                    content = data[
                        concat_ranges(offsets[runs.text] + runs.start, lengths)
                    ]
                    columns["bytes"] = from_flat_bytes(
                        content, lengths_to_offsets(lengths), pa.binary()
                    )
                else:
                    columns |= {
                        "windows": runs.windows.astype(np.int32),
                        "sightings": runs.sightings,
                    }
                yield pa.record_batch(columns)

    slice_bytes = SLICE_BYTES // window if with_bytes else SLICE_BYTES
    return strings.mapInArrow(
        split_into_runs, f"{passthrough_schema.toNullable().toDDL()}, {run_ddl}"
    )


def _find_unique_runs(
    strings: DataFrame, window: int, collection_strings: int
) -> DataFrame:
    """Return the runs of candidate windows that occur only once."""
    spark = strings.sparkSession
    num_collections = max(1, math.ceil(strings.count() / collection_strings))
    shared_folder = create_scratch_dir(spark)

    def find_in_collection(collection: pa.Table) -> pa.Table:
        data, offsets = to_flat_bytes(collection["bytes"].combine_chunks())
        string_ids = parent_indices(np.diff(offsets))
        segments = build_compact_segments(data, offsets, window, window - window // 10)
        unique_starts = _find_unique_windows(
            segments,
            collection["weight"].to_numpy()[string_ids[segments.start]] == 1,
            shared_folder,
        )
        run_offsets = np.flatnonzero(
            np.diff(unique_starts + string_ids[unique_starts], prepend=-2) > 1
        )
        starts = unique_starts[run_offsets]
        counts = np.diff(run_offsets, append=len(unique_starts))
        locations = collection.select([*_DOCUMENT_KEY, "start"]).take(
            string_ids[starts]
        )
        start = locations["start"].to_numpy() + starts - offsets[string_ids[starts]]
        return (
            locations.select(_DOCUMENT_KEY)
            .append_column("start", [start])
            .append_column("windows", [counts])
        )

    bucketed = strings.withColumn(
        "number", F.pmod(F.hash("anchor"), num_collections)
    ).drop("anchor")
    # Indexing costs far more than the data size suggests, so partition collections evenly and prevent coalescing.
    grouped = bucketed.repartitionById(
        min(num_collections, 4 * get_shuffle_partitions(spark)), "number"
    ).groupBy("number")
    return grouped.applyInArrow(
        find_in_collection, "id bigint, variant int, start bigint, windows bigint"
    )


def _find_unique_windows(
    segments: CompactSegments, is_singleton: np.ndarray, shared_folder: str
) -> np.ndarray:
    """Return the start offsets, in ascending order, of a collection's windows with a total weight of one.

    A segment that repeats the previous one only adds to its weight. Other segments are indexed if their anchor name
    occurs more than once, at least once with weight 1.
    """
    is_repeat = segments.echoes()
    is_singleton = is_singleton & ~is_repeat & ~np.roll(is_repeat, -1)
    singleton_starts = concat_ranges(
        segments.start[is_singleton], segments.windows[is_singleton]
    )
    needs_index = (np.bincount(segments.name) > 1) & (
        np.bincount(segments.name, is_singleton) > 0
    )
    if not (to_index := np.flatnonzero(needs_index[segments.name] & ~is_repeat)).size:
        return singleton_starts
    with _task_temp_dir(shared_folder) as temp_dir:
        duplicate_starts = _find_duplicate_windows(
            CompactSegments(*(field[to_index] for field in segments)), temp_dir
        )
    return singleton_starts[~np.isin(singleton_starts, duplicate_starts, kind="table")]


def _find_duplicate_windows(
    segments: CompactSegments, temp_dir: FileSystem
) -> np.ndarray:
    """Return the start offsets of windows that occur more than once, using the segments' suffix array."""
    lengths = segments.windows + segments.window - 1
    columns = concat_ranges(segments.column, lengths)
    index = build_index(
        segments.rows[parent_indices(lengths), columns],
        lengths_to_offsets(lengths),
        segments.window,
        temp_dir,
    )
    matches_previous = index.common == segments.window
    matched = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    starts = index.starts[matched]
    run_ids = np.cumsum(~matches_previous)[matched]
    # Literal text can collide with an anchor name, so suffixes only match if they start in the same column.
    _, group_ids, counts = np.unique(
        run_ids * segments.window + columns[starts],
        return_inverse=True,
        return_counts=True,
    )
    return concat_ranges(segments.start, lengths)[starts[counts[group_ids] > 1]]


@contextmanager
def _task_temp_dir(shared_folder: str) -> Iterator[FileSystem]:
    """Create a temporary directory under ``shared_folder`` for one task attempt, and delete it on exit."""
    file_system, path = FileSystem.from_uri(
        f"{shared_folder.replace('s3a://', 's3://')}/{uuid.uuid4().hex}"
    )
    file_system.create_dir(path)
    try:
        yield SubTreeFileSystem(path, file_system)
    finally:
        file_system.delete_dir(path)


def _compute_removal_spans(
    candidate_runs: DataFrame, unique_runs: DataFrame, window: int
) -> DataFrame:
    """Return each document's maximal byte ``spans`` covered by candidate windows that are not unique.

    Every run endpoint, of either kind, toggles between duplicate and unique, so coinciding endpoints cancel in pairs.
    """
    runs = union_by_name(
        df.select(*_DOCUMENT_KEY, "start", "windows")
        for df in (candidate_runs, unique_runs)
    )
    endpoints = runs.select(
        *_DOCUMENT_KEY,
        F.explode(F.array("start", F.col("start") + F.col("windows"))).alias("place"),
    )
    transitions = (
        endpoints.groupBy(*_DOCUMENT_KEY, "place").count().filter("count % 2 = 1")
    )

    def merge_spans(positions: Column) -> Column:
        def is_span_boundary(position: Column, i: Column) -> Column:
            gap = F.when(i % 2 == 0, position - F.get(positions, i - 1)).otherwise(
                F.get(positions, i + 1) - position
            )
            return F.coalesce(gap >= window, F.lit(True))

        def to_spans(bounds: Column) -> Column:
            starts = F.filter(bounds, lambda _, i: i % 2 == 0)
            return F.transform(
                starts,
                lambda start, i: F.struct(
                    start.alias("start"), (bounds[2 * i + 1] + window - 1).alias("end")
                ),
            )

        return evaluate_once(F.filter(positions, is_span_boundary), to_spans)

    return transitions.groupBy(*_DOCUMENT_KEY).agg(
        evaluate_once(F.sort_array(F.collect_list("place")), merge_spans).alias("spans")
    )


def _text_outside_spans() -> Column:
    starts = F.array_prepend(F.col("spans")["end"], 0)
    ends = F.array_append(F.col("spans")["start"], F.length("bytes"))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring("bytes", start + 1, end - start).cast("string"),
    )
    # Only strings can be concatenated in one step. Casts between binary and string preserve even invalid UTF-8.
    return F.concat_ws("", parts).cast("binary").alias("kept")
