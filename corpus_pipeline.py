"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. Results are materialized in the shared checkpoint directory, so losing an executor costs at most
one task.

All stages except the last preserve their input columns, regardless of name. Null text is treated as empty and stays
null, text is never truncated, and empty input produces empty output. The second stage removes duplicate rows.
"""

import sys
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.cli import main
from payrisk.llm import exact_dedup, jobs, packing, pii, simhash, toxicity
from payrisk.llm.bpe import BytePairCodec
from payrisk.operators.frames import union_by_name
from payrisk.sources.scratch import materialize, scratch_scope
from payrisk.sources.stored import build_once, write_report


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in the data directory and drop documents that score 0.5 or higher."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each SimHash near-duplicate cluster (3-word shingles, Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars`` if that column exists."""
    redacted_df = pii.redact(docs, pii.default_detector())
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per document piece."""
    return packing.build_packing_plan(docs, BytePairCodec())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory."""
    docs = jobs.read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def build_corpus(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Clean the documents and write training sequences with their token IDs, resuming any interrupted run.

    Writes one table per cleaning stage to ``output_dir``, followed by ``sequences`` and a ``report`` of the ``rows``
    and ``bytes`` of text or token IDs after each step. Tables completed by a previous run are reused, so use a new
    output directory for different input.
    """

    def load_or_build(name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        with scratch_scope(spark):
            return build_once(spark, build_fn, f"{output_dir}/{name}")

    def build_sequences(docs: DataFrame) -> DataFrame:
        return packing.assemble_sequences(
            packing.pack_pieces(packing.tokenize_into_pieces(docs, BytePairCodec()))
        )

    docs = jobs.read_texts(spark, data_dir)
    stats = [_table_size_stats(0, "documents", docs, F.col("text"))]
    for step, (name, stage) in enumerate(STAGES[:-1], 1):
        docs = load_or_build(name, partial(stage, spark, docs, data_dir))
        stats.append(_table_size_stats(step, name, docs, F.col("text")))
    stats.append(
        _table_size_stats(
            len(STAGES),
            "sequences",
            load_or_build("sequences", partial(build_sequences, docs)),
            F.col("ids"),
        )
    )
    return write_report(union_by_name(stats), f"{output_dir}/report").orderBy("step")


def _table_size_stats(
    step: int, table_name: str, rows: DataFrame, content_col: Column
) -> DataFrame:
    total_bytes = F.coalesce(F.sum(F.octet_length(content_col)), F.lit(0)).alias(
        "bytes"
    )
    return rows.agg(
        F.lit(step).alias("step"),
        F.lit(table_name).alias("table"),
        F.count("*").alias("rows"),
        total_bytes,
    )


if __name__ == "__main__":
    sys.exit(main(jobs={"build_corpus": build_corpus}))
