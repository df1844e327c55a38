"""Jobs that apply the text operators to the tables in a data directory, each returning a compact report.

``documents`` has ``doc_id``, ``text`` and ``lang``. ``labels`` has ``quality`` and ``toxic`` for a subset of them.
``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import (
    language,
    packing,
    pii,
    quality,
    quotations,
    repeats,
    simhash,
    toxicity,
)
from payrisk.llm.bpe import BytePairCodec
from payrisk.llm.exact_dedup import find_exact_duplicates
from payrisk.llm.pii_candidates import BASE_KINDS
from payrisk.sources.sizes import (
    broadcast_if_small,
    estimate_size_bytes,
    repartition_for_parallelism,
)
from payrisk.sources.tables import table_path

_MIN_SPLIT_BYTES = 4 * 1024**2


def read_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a text table. If it is too small for Spark to split, repartition it to use all cores."""
    df = spark.read.parquet(table_path(data_dir, table))
    is_small = (
        estimate_size_bytes(df)
        < spark.sparkContext.defaultParallelism * _MIN_SPLIT_BYTES
    )
    return repartition_for_parallelism(df) if is_small else df


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the human-annotated labels, which cover a subset of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def document_quality(
    spark: SparkSession, data_dir: str, min_log_ratio: float = quality.MIN_LOG_RATIO
) -> DataFrame:
    """Compute quality metrics, and mark documents as kept if they pass the rules and resemble those labelled good."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    high_quality_ids = broadcast_if_small(
        read_labels(spark, data_dir).filter("quality = 1").select("doc_id")
    )
    ratios = quality.fit_ngram_ratios(
        docs.join(high_quality_ids, "doc_id", "left_semi"), docs
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = quality.score_quality(docs, ratios, min_log_ratio)
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a checksum of the base spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    detections = pii.detect_pii(read_texts(spark, data_dir), pii.default_detector())
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span["is_base"])
    ).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_copies(
    spark: SparkSession, data_dir: str, index_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Add the documents to a digest index, and report the retained id of each document's exact-duplicate group."""
    results = find_exact_duplicates(read_texts(spark, data_dir), index_dir, batches)
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_copies(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    results = simhash.find_near_duplicates(
        read_texts(spark, data_dir), shingle_words, max_distance
    )
    df = results.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return df.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = repeats.WINDOW_BYTES
) -> DataFrame:
    """Report how much of each document is duplicated anywhere in the corpus, with a checksum of the remaining bytes."""
    return repeats.remove_duplicate_substrings(
        read_texts(spark, data_dir), window
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and checksums of its token ids and decoded text."""
    codec = BytePairCodec(tokenizer)
    return (
        read_texts(spark, data_dir)
        .select("doc_id", codec.round_trip("text").alias("coded"))
        .select(
            "doc_id",
            F.size("coded.ids").cast("bigint").alias("n_tokens"),
            F.sha2(
                F.concat_ws(" ", F.col("coded.ids").cast("array<string>")), 256
            ).alias("ids_sha256"),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    capacity: int = packing.CAPACITY,
) -> DataFrame:
    """Build the packing plan: the sequence and offset of each document piece, with a checksum of its token ids."""
    return packing.build_packing_plan(
        read_texts(spark, data_dir), BytePairCodec(tokenizer), capacity
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out one of five folds."""
    labels = read_labels(spark, data_dir).filter(_fold_id(5) != 0)
    return toxicity.fit_toxicity(read_texts(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag the fold held out from training."""
    scored = toxicity.score_toxicity(
        read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", (_fold_id(5) == 0).alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier, holding out one of four folds, and predict the language of every document."""
    docs = read_texts(spark, data_dir).select(
        "doc_id", "text", "lang", (_fold_id(4) == 2).alias("held_out")
    )
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def reply_ordered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation in reply order, with quoted text removed."""
    return quotations.format_conversations(read_texts(spark, data_dir, "conversations"))


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


JOBS = (
    document_quality,
    personal_data,
    exact_copies,
    near_copies,
    repeated_passages,
    token_digests,
    packed_pieces,
    toxicity_scores,
    document_languages,
    reply_ordered_conversations,
)
