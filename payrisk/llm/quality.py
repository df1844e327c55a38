"""Document quality filtering with heuristic rules and a log-likelihood ratio of hashed n-grams.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is fitted to
trusted documents and one to the raw corpus (Xie et al., "Data selection for language models via importance
resampling", 2023). A document's score is the mean log ratio of its n-grams. Only bucket counts are shuffled.
"""

import json
import math
import re
import string
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions import ColumnLike
from payrisk.llm.documents import evaluate_once, null_to_empty, words

BUCKET_BITS = 16
# A document is dropped when its n-grams are, on average, under 60% as likely in trusted text as in raw text.
MIN_LOG_RATIO = -0.5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_SYMBOL = r"[#*$%&|<>]"
_PUNCTUATION = re.escape(string.punctuation)
# Matches words and runs of punctuation. Case and punctuation are preserved because they signal low-quality text.
_TOKEN = f"[^{string.whitespace}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"


@dataclass(frozen=True)
class NgramRatios:
    """``log(trusted probability / raw probability)`` per hash bucket. The number of buckets is a power of two."""

    log_ratios: list[float]

    def score(self, tokens: Column) -> Column:
        """Return the mean log ratio of the tokens' unigrams and bigrams, or 0 if there are none."""
        lookup_table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        bits = len(self.log_ratios).bit_length() - 1

        def score_ngrams(token: Column, next_token: Column) -> Column:
            unigram_score = lookup_table[_hash_bucket(bits, token)]
            return F.when(next_token.isNull(), unigram_score).otherwise(
                unigram_score + lookup_table[_hash_bucket(bits, token, next_token)]
            )

        total = F.aggregate(
            F.zip_with(tokens, _drop_first(tokens, 1), score_ngrams),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        return total / F.greatest(2 * F.size(tokens) - 1, F.lit(1))


def fit_ngram_ratios(
    trusted_docs: DataFrame, raw_docs: DataFrame, bucket_bits: int = BUCKET_BITS
) -> NgramRatios:
    """Fit per-bucket log ratios from the counts of all n-grams in the ``text`` column of both corpora.

    Each bucket's trusted count is divided by its expected count under the raw distribution, with add-one smoothing
    on both. Rare buckets are therefore close to neutral, and all buckets are neutral if there is no trusted text.
    """
    texts = trusted_docs.select("text", F.lit(True).alias("trusted")).union(
        raw_docs.select("text", F.lit(False))
    )
    tokens = texts.select("trusted", _tokens().alias("token")).withColumn(
        "following", _drop_first(F.col("token"), 1)
    )
    pairs = tokens.select(
        "trusted", F.inline_outer(F.arrays_zip("token", "following"))
    ).filter(F.isnotnull("token"))
    bigram_bucket = F.when(
        F.isnotnull("following"), _hash_bucket(bucket_bits, "token", "following")
    )
    ngrams = pairs.select(
        "trusted",
        F.explode(F.array(_hash_bucket(bucket_bits, "token"), bigram_bucket)).alias(
            "bucket"
        ),
    )
    counts = (
        ngrams.dropna()
        .groupBy("bucket")
        .agg(F.count_if("trusted"), F.count_if(~F.col("trusted")))
        .collect()
    )

    scale = sum(row[1] for row in counts) / max(1, sum(row[2] for row in counts))
    log_ratios = [0.0] * 2**bucket_bits
    for bucket, trusted_count, raw_count in counts:
        log_ratios[bucket] = round(
            math.log((trusted_count + 1) / (raw_count * scale + 1)), 4
        )
    return NgramRatios(log_ratios)


def score_quality(
    docs: DataFrame, ratios: NgramRatios, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Score each document, adding five count columns plus ``base_failed``, ``log_ratio`` and ``kept``.

    The counts are ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (characters in ``#*$%&|<>``);
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line); and ``n_repeat_words`` (words covered by
    five-word windows that occur more than once, compared by 64-bit hash).

    A document fails the base rules if it has fewer than 10 words or more than 20% repeated words. It is kept if it
    passes them and scores at least ``min_log_ratio``. Rows are scored independently on their full text, so duplicate
    rows get identical results and empty input gives empty output. Null or empty texts get counts and a score of 0,
    and fail. Existing columns with the output names are overwritten; all other columns are preserved.
    """
    # Temporary columns let each array be computed once, with codegen. UUID names avoid collisions with input columns.
    temp_cols = [f"_{uuid.uuid4().hex}" for _ in range(4)]
    all_words, lines, tokens, windows = map(F.col, temp_cols)
    non_blank_lines = F.filter(
        F.split(null_to_empty(), "\n"), lambda line: line.rlike(r"\S")
    )
    tokenized = docs.withColumns(
        dict(zip(temp_cols, [words(null_to_empty()), non_blank_lines, _tokens()]))
    )
    counts = {
        "n_words": F.size(all_words),
        "word_chars": F.length(F.concat_ws("", all_words)),
        "n_symbols": F.regexp_count(null_to_empty(), F.lit(_SYMBOL)),
        "n_dup_lines": _count_duplicates(lines),
        "n_repeat_words": F.when(
            _count_duplicates(windows) > 0, _count_words_in_repeated_windows(windows)
        ).otherwise(0),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (
        tokenized.withColumn(temp_cols[3], _window_hashes(all_words))
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .withColumn("log_ratio", ratios.score(tokens))
        .drop(*temp_cols)
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
        )
    )


def _tokens() -> Column:
    return F.regexp_extract_all(null_to_empty(), F.lit(_TOKEN), 0)


def _hash_bucket(bits: int, *tokens: ColumnLike) -> Column:
    return F.shiftrightunsigned(F.hash(*tokens), 32 - bits)


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, F.size(values))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _window_hashes(all_words: Column) -> Column:
    """Hash each five-word sliding window by combining the hashes of three bigrams that cover it."""

    def hash_windows(bigram_hashes: Column) -> Column:
        leading_hashes = F.slice(
            bigram_hashes, 1, F.greatest(F.size(bigram_hashes) - 4, F.lit(0))
        )
        return F.transform(
            leading_hashes,
            lambda first, i: F.xxhash64(
                first, bigram_hashes[i + 2], bigram_hashes[i + 3]
            ),
        )

    return evaluate_once(
        F.zip_with(all_words, _drop_first(all_words, 1), lambda a, b: F.xxhash64(a, b)),
        hash_windows,
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    def get_repeated_positions(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.flatten(
            F.transform(
                F.filter(sorted_windows, is_duplicate)["start"],
                lambda start: F.sequence(start, start + 4),
            )
        )

    entries = F.transform(
        windows, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
    )
    return F.size(
        F.array_distinct(evaluate_once(F.sort_array(entries), get_repeated_positions))
    )
