"""Language identification with averaged subword embeddings and a linear softmax.

The character n-grams of every word are hashed into an embedding table, and the text's mean embedding feeds a linear
layer (Joulin et al., "Bag of tricks for efficient text classification", 2017). Both are trained by stochastic
gradient descent. For inference their product is precomputed, and each task sums a distinct word's logits only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions import ColumnLike
from payrisk.llm.batches import (
    MemoizedStringFunction,
    split_texts,
    code_points_with_boundaries,
    extract_lowercase_letters,
    map_text_batches,
    mix_bits,
)
from payrisk.llm.ragged import (
    batch_slices,
    to_flat_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_sequences,
)
from payrisk.llm.training import Sample, sample_labelled_texts, threshold_for_precision

UNDETERMINED = "und"
MAX_DOCUMENTS = 2_000
MAX_BYTES = 3_000_000
TARGET_PRECISION = 0.99

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_DIMENSIONS = 16
_STEPS_PER_LANGUAGE = 150
_SNIPPETS_PER_STEP = 32
_LEARNING_RATE = 8.0
_SNIPPET_WORDS = 16
_CALIBRATION_SNIPPETS = 3_000
# Beyond this many subwords, text length no longer increases the confidence for the same mean logits.
_FULL_CONFIDENCE_SUBWORDS = 400
_MAX_CELLS_PER_BATCH = 2**24


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with one ``logits`` row per subword bucket. ``sharpness`` and ``min_score`` are fit on a holdout."""

    languages: list[str]
    logits: np.ndarray
    sharpness: float = 1.0
    min_score: float = np.inf

    def identify(self, text: ColumnLike) -> Column:
        """Return a struct with the most likely language ``lang_pred``, its ``score`` and an ``accepted`` flag."""
        score_words = MemoizedStringFunction(self._word_sums)
        score_chunks = MemoizedStringFunction(
            lambda chunks: score_words(extract_lowercase_letters(chunks))
        )
        width = len(self.languages) + 1
        class_names = pa.array([*self.languages, UNDETERMINED])

        def sum_logits(texts: pa.Array) -> np.ndarray:
            chunks = split_texts(texts)
            return reduce_sequences(
                np.add,
                score_chunks(chunks.values).flatten().to_numpy().reshape(-1, width),
                chunks.offsets,
            )

        def predict_batch(texts: pa.Array) -> pa.Array:
            sums = np.vstack(
                [
                    sum_logits(texts[batch])
                    for batch in batch_slices(
                        to_flat_bytes(texts)[1], _MAX_CELLS_PER_BATCH // width
                    )
                ]
            )
            probs = _softmax(
                self.sharpness * _damped_mean_logits(sums[:, :-1], sums[:, -1])
            )
            has_letter = sums[:, -1] > 0
            preds = np.where(has_letter, probs.argmax(axis=1), len(self.languages))
            score = np.where(has_letter, probs.max(axis=1), 0.0)
            fields = {
                "lang_pred": class_names.take(preds),
                "score": score,
                "accepted": has_letter & (score >= self.min_score),
            }
            return pa.record_batch(fields).to_struct_array()

        if not self.languages:
            return F.expr(
                f"struct('{UNDETERMINED}' AS lang_pred, 0D AS score, false AS accepted)"
            )
        return map_text_batches(
            predict_batch,
            text,
            "struct<lang_pred: string, score: double, accepted: boolean>",
        )

    def _word_sums(self, words: pa.Array) -> pa.Array:
        """Return each word's summed subword logits, followed by its subword count."""
        sums = np.zeros((len(words), len(self.languages) + 1), np.float32)
        for word_ids, buckets in _hash_subwords(words):
            for column, logits in enumerate(self.logits.T):
                sums[:, column] += np.bincount(word_ids, logits[buckets], len(words))
            sums[:, -1] += np.bincount(word_ids, minlength=len(words))
        return pa.FixedSizeListArray.from_arrays(sums.ravel(), sums.shape[1])


def fit_language_model(
    docs: DataFrame,
    precision: float = TARGET_PRECISION,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> LanguageModel:
    """Train on the ``text`` of documents whose ``lang`` is not null.

    Samples up to ``max_documents`` whole texts totalling at most ``max_bytes``, round-robin across languages. Every
    fifth text is held out to calibrate the scores and choose the threshold that reaches the target ``precision``.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    return train(
        sample_labelled_texts(docs, labels, max_documents, max_bytes), precision
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language ``lang_pred``, its probability ``score``, and ``accepted`` (false below threshold).

    Texts are never truncated, and ties go to the language that sorts first. A text that is null or has no letters
    gets ``und`` with score 0 and is not accepted; the same applies to every text if the model has no languages.
    Predictions depend only on the text, so duplicate rows get the same result, and empty input returns no rows.
    Existing columns with these three names are overwritten, and all others are preserved.
    """
    scored = docs.withColumn("lang_pred", model.identify("text"))
    return scored.withColumns(
        {name: F.col("lang_pred")[name] for name in ("lang_pred", "score", "accepted")}
    )


def train(
    sample: Sample, precision: float = TARGET_PRECISION, seed: int = 0
) -> LanguageModel:
    """Fit on random snippets of the sample, since short texts are the hardest to classify."""
    sampler = _SnippetSampler(sample, np.random.default_rng(seed))
    num_languages = len(sampler.languages)
    if not num_languages:
        return LanguageModel([], np.zeros((0, 0), np.float32))

    # Zero-initialize the embeddings so that subwords unseen in training contribute to no language.
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = (
        np.random.default_rng(seed)
        .normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, num_languages))
        .astype(np.float32)
    )
    for lr in np.linspace(
        _LEARNING_RATE, 0, _STEPS_PER_LANGUAGE * num_languages, endpoint=False
    ).tolist():
        buckets, offsets, labels = sampler.draw(_SNIPPETS_PER_STEP, held_back=False)
        sizes = np.diff(offsets)
        hidden = (
            reduce_sequences(np.add, embeddings.take(buckets, axis=0), offsets)
            / sizes[:, None]
        )
        error = _softmax(hidden @ weights) - np.eye(num_languages)[labels]
        subword_updates = np.repeat(
            (-lr * error @ weights.T / sizes[:, None]).astype(np.float32), sizes, axis=0
        )
        flat_indices = buckets[:, None] * _DIMENSIONS + np.arange(_DIMENSIONS)
        np.add.at(embeddings.reshape(-1), flat_indices.ravel(), subword_updates.ravel())
        weights -= lr / _LEARNING_RATE * hidden.T @ error / len(labels)

    logits = embeddings @ weights
    buckets, offsets, labels = sampler.draw(_CALIBRATION_SNIPPETS, held_back=True)
    holdout_logits = _damped_mean_logits(
        reduce_sequences(np.add, logits[buckets], offsets), np.diff(offsets)
    )

    def loss(sharpness: float) -> float:
        return (
            -np.log(
                _softmax(sharpness * holdout_logits)[np.arange(len(labels)), labels]
                + 1e-12
            ).sum()
            + sharpness
        )

    sharpness = float(min(np.geomspace(0.1, 30, 40), key=loss))
    probs = _softmax(sharpness * holdout_logits)
    min_score = threshold_for_precision(
        probs.max(axis=1), probs.argmax(axis=1) == labels, precision
    )
    return LanguageModel(
        sampler.languages, logits, sharpness, min(min_score, precision)
    )


class _SnippetSampler:
    """Samples snippets of consecutive words from the labelled texts, uniformly across languages."""

    def __init__(self, sample: Sample, rng: np.random.Generator) -> None:
        chunks = split_texts(sample.texts)
        encoded = chunks.values.dictionary_encode()
        vocabulary = extract_lowercase_letters(encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        is_word = pc.binary_length(vocabulary).to_numpy()[word_ids] > 0
        self._words = word_ids[is_word]
        self._text_offsets = lengths_to_offsets(is_word)[chunks.offsets]
        self._random = rng

        parent_word_ids, buckets = map(np.concatenate, zip(*_hash_subwords(vocabulary)))
        self._buckets = buckets[np.argsort(parent_word_ids, kind="stable")]
        self._word_offsets = lengths_to_offsets(
            np.bincount(parent_word_ids, minlength=len(vocabulary))
        )

        has_words = np.diff(self._text_offsets) > 0
        self.languages = sorted(set(sample.labels[has_words]))
        self._texts = [
            np.flatnonzero(has_words & (sample.labels == language))
            for language in self.languages
        ]

    def draw(
        self, num_snippets: int, held_back: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample snippets and return their subword buckets, offsets and language labels."""
        labels = np.sort(self._random.integers(len(self.languages), size=num_snippets))
        label_counts = zip(*np.unique(labels, return_counts=True))
        text_ids = np.concatenate(
            [
                self._random.choice(self._pool(label, held_back), n)
                for label, n in label_counts
            ]
        )
        starts = self._random.integers(
            self._text_offsets[text_ids], self._text_offsets[text_ids + 1]
        )
        target_lengths = np.rint(
            _SNIPPET_WORDS ** self._random.random(num_snippets)
        ).astype(np.int64)
        lengths = np.minimum(target_lengths, self._text_offsets[text_ids + 1] - starts)
        word_ids = self._words[concat_ranges(starts, lengths)]
        sizes = self._word_offsets[word_ids + 1] - self._word_offsets[word_ids]
        return (
            self._buckets[concat_ranges(self._word_offsets[word_ids], sizes)],
            lengths_to_offsets(sizes)[lengths_to_offsets(lengths)],
            labels,
        )

    def _pool(self, label: int, held_back: bool) -> np.ndarray:
        text_ids = self._texts[label]
        return (
            text_ids
            if len(text_ids) < 5
            else text_ids[(np.arange(len(text_ids)) % 5 == 4) == held_back]
        )


def _hash_subwords(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the word index and hash bucket of every n-gram of each non-empty ``<word>``."""
    code_points, offsets = code_points_with_boundaries(words)
    lengths = np.diff(offsets)
    word_ids = parent_indices(lengths)
    chars_left = np.repeat(np.where(lengths > 2, offsets[1:], 0), lengths) - np.arange(
        len(code_points)
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for size in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = mix_bits(hashes[:-1] + code_points[size - 1 :])
        valid_starts = np.flatnonzero(chars_left >= size)
        yield word_ids[valid_starts], (
            hashes[valid_starts] >> (32 - _BUCKET_BITS)
        ).astype(np.int64)


def _damped_mean_logits(
    logit_sums: np.ndarray, subword_counts: np.ndarray
) -> np.ndarray:
    """Return the mean logits, scaled down for texts with few subwords."""
    subword_counts = np.maximum(subword_counts, 1).astype(np.float64)[:, None]
    return (
        logit_sums
        / subword_counts
        * np.sqrt(np.minimum(subword_counts / _FULL_CONFIDENCE_SUBWORDS, 1))
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
