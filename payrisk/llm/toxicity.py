"""Toxicity scoring using a sentence-level support vector machine (SVM) with a subsequence string kernel.

The kernel of two sentences is the sum of the string kernel over their word pairs, with repeated words counted once.
With Nystroem landmarks, a sentence's feature vector is the sum of its word vectors, and its margin is a sum of
per-word contributions. Each task therefore evaluates the kernel once per distinct word.

Labels may apply to single sentences or whole documents. Every sentence of a clean text is clean. Which sentences
make a text toxic is inferred during training, as in multiple-instance learning (Andrews et al., 2002).
The final fit adds synthetic examples: clean sentences plus a learned toxic word with a random letter inserted.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions import ColumnLike
from payrisk.llm.batches import (
    MemoizedStringFunction,
    split_texts,
    extract_lowercase_letters,
    map_text_batches,
    mix_bits,
)
from payrisk.llm.ragged import (
    batch_slices,
    to_flat_bytes,
    from_flat_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_sequences,
)
from payrisk.llm.string_kernel import Landmarks, select_diverse_words
from payrisk.llm.training import (
    Sample,
    fit_logistic_regression,
    sample_labelled_texts,
    sigmoid,
)

LANDMARKS = 128
MAX_DOCUMENTS = 3_000
MAX_BYTES = 5_000_000
THRESHOLD = 0.5

_MAX_WORD_BYTES = 48
_MAX_SENTENCE_WORDS = 32
_CANDIDATES_PER_LANDMARK = 4
_RELABEL_ROUNDS = 3
_SVM_COST = 1.0


class Sentences(NamedTuple):
    """Tokenized texts: one-word ``chunks``, sentence offsets into the chunks, and text offsets into the sentences."""

    chunks: pa.Array
    offsets: np.ndarray
    text_offsets: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. Landmark weights and ``bias`` give sentence margins, which ``calibration`` maps to a probability.

    If no model could be fitted, ``landmarks`` is None and every text scores ``prior``.
    """

    prior: float
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None
    bias: float = 0.0
    calibration: np.ndarray | None = None

    def score(self, text: ColumnLike) -> Column:
        """Return the probability that the text as a whole is toxic."""
        if self.landmarks is None:
            return F.lit(self.prior)
        score_words = MemoizedStringFunction(
            lambda words: pa.array(
                self.landmarks.kernel(words, self.weights[:, None]).ravel()
            )
        )
        score_chunks = MemoizedStringFunction(
            lambda chunks: score_words(extract_lowercase_letters(chunks))
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            sentences = split_sentences(texts)
            # Identical words have identical scores, so the score's bit pattern can serve as the deduplication key.
            word_scores, offsets = _distinct_per_sentence(
                score_chunks(sentences.chunks).to_numpy(), sentences.offsets
            )
            margins = reduce_sequences(np.add, word_scores, offsets) + self.bias
            text_features = _calibration_features(margins, sentences.text_offsets)
            return pa.array(
                sigmoid(
                    (text_features * self.calibration[:-1]).sum(axis=1)
                    + self.calibration[-1]
                )
            )

        return map_text_batches(score_batch, text, "double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    num_landmarks: int = LANDMARKS,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Samples at most ``max_documents`` untruncated texts totalling at most ``max_bytes``, about half of them toxic. If
    either class has no words in the sample, the model always predicts the toxic class prior, or 0 with no labels.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    return train(
        sample_labelled_texts(docs, valid_labels, max_documents, max_bytes),
        num_landmarks,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    Every sentence is scored, regardless of text length. Null or empty text scores like text with no toxic words.
    Scores depend only on the row's text, so duplicate rows score the same and empty input returns no rows. Existing
    ``score`` and ``predicted`` columns are overwritten, and all others are preserved.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(model.score("text") < THRESHOLD)


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences at ``.!?`` followed by whitespace, at line breaks, and after 32 words.

    Spaced-out characters (``f o o l``) are merged into one word, and overlong words are split.
    """
    chunks = split_texts(texts)
    data, starts = to_flat_bytes(chunks.values)
    text_starts = starts[chunks.offsets]
    sizes = np.diff(starts)
    is_single_char = sizes - (data[starts[:-1]] <= ord(" ")) == 1
    continues_word = np.zeros(len(starts), bool)
    continues_word[1:-1] = is_single_char[1:] & is_single_char[:-1]
    continues_word[chunks.offsets] = False
    starts = _split_long_segments(starts[~continues_word], _MAX_WORD_BYTES)
    while (inside_character := np.flatnonzero(data[starts[:-1]] >> 6 == 2)).size:
        starts[inside_character] -= 1

    last_bytes = data[starts[:-1] - 1]
    after_terminator = (
        (last_bytes == ord(".")) | (last_bytes == ord("!")) | (last_bytes == ord("?"))
    )
    is_sentence_start = np.append(
        after_terminator | (data[starts[:-1]] == ord("\n")), True
    )
    first_words = starts.searchsorted(text_starts)
    is_sentence_start[first_words] = True
    offsets = _split_long_segments(
        np.flatnonzero(is_sentence_start), _MAX_SENTENCE_WORDS
    )
    return Sentences(
        from_flat_bytes(data, starts), offsets, offsets.searchsorted(first_words)
    )


def train(sample: Sample, num_landmarks: int = LANDMARKS) -> ToxicityModel:
    """Select landmarks, fit the SVM on the sample's sentences, and calibrate it on the sample's texts."""
    sentences = split_sentences(sample.texts)
    is_toxic = sample.labels == 1
    chunks = sentences.chunks.dictionary_encode()
    encoded = extract_lowercase_letters(chunks.dictionary).dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()[chunks.indices.to_numpy()]
    sentence_text_ids = parent_indices(np.diff(sentences.text_offsets))
    in_toxic_text = is_toxic[sentence_text_ids]
    lengths = np.diff(sentences.offsets)
    # Deduplicate sentences per class, or neutral words in a heavily duplicated toxic text would be learned as toxic.
    sentence_hashes = reduce_sequences(
        np.add, mix_bits(word_ids.astype(np.uint32) + 1), sentences.offsets
    )
    is_first = _first_occurrence_mask(sentence_hashes + in_toxic_text)
    word_mask = (pc.binary_length(vocabulary).to_numpy()[word_ids] > 0) & np.repeat(
        is_first, lengths
    )
    word_text_ids = np.repeat(sentence_text_ids, lengths)[word_mask]
    prior = float(sample.weights[is_toxic].sum() / max(1, sample.weights.sum()))
    if len(np.unique(is_toxic[word_text_ids])) < 2:
        return ToxicityModel(prior)

    word_toxicity, clean_counts = _word_class_stats(
        word_ids[word_mask], word_text_ids, is_toxic, len(vocabulary)
    )
    landmarks = _choose_landmarks(
        vocabulary, word_toxicity, clean_counts, num_landmarks
    )
    whitening = landmarks.whitening()
    word_features = landmarks.kernel(vocabulary, whitening)
    features = _sentence_sums(
        word_features, *_distinct_per_sentence(word_ids, sentences.offsets)
    )

    margins = (
        reduce_sequences(np.maximum, word_toxicity[word_ids], sentences.offsets)
        - word_toxicity.max()
        - 1
    )
    for _ in range(_RELABEL_ROUNDS):
        is_most_toxic = (
            margins
            == reduce_sequences(np.maximum, margins, sentences.text_offsets)[
                sentence_text_ids
            ]
        )
        labels = (
            np.where(in_toxic_text, is_most_toxic | (margins > -0.5), -1) * is_first
        )
        weights, bias = _fit_linear_svm(features, labels)
        margins = features @ weights + bias

    if (
        toxic_ids := np.flatnonzero(
            (word_features @ weights + bias > 0.5)
            & (clean_counts == 0)
            & (word_toxicity > 0)
        )
    ).size:
        rng = np.random.default_rng(0)
        sampling_weights = word_toxicity[toxic_ids] ** 2
        sampled_ids = rng.choice(
            toxic_ids,
            np.count_nonzero(labels == 1),
            p=sampling_weights / sampling_weights.sum(),
        )
        perturbed = landmarks.kernel(
            _insert_random_letter(vocabulary.take(sampled_ids), rng), whitening
        )
        synthetic = (
            perturbed
            + features[rng.choice(np.flatnonzero(labels == -1), len(sampled_ids))]
        )
        weights, bias = _fit_linear_svm(
            np.vstack([features, synthetic]),
            np.append(labels, np.ones_like(sampled_ids)),
        )

    text_features = _calibration_features(
        features @ weights + bias, sentences.text_offsets
    )
    calibration = fit_logistic_regression(
        text_features, is_toxic, sample.weights / sample.weights.mean()
    )
    return ToxicityModel(prior, landmarks, whitening @ weights, bias, calibration)


def _first_occurrence_mask(values: np.ndarray) -> np.ndarray:
    return (
        np.bincount(np.unique(values, return_index=True)[1], minlength=len(values)) > 0
    )


def _insert_random_letter(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    positions = rng.integers(pc.utf8_length(words).to_numpy() + 1)
    letters = rng.choice(list(string.ascii_lowercase), len(words))
    return pa.array(
        [
            word[:i] + letter + word[i:]
            for word, i, letter in zip(words.to_pylist(), positions, letters)
        ]
    )


def _split_long_segments(offsets: np.ndarray, max_length: int) -> np.ndarray:
    too_long = np.flatnonzero(np.diff(offsets) > max_length)
    num_splits = (offsets[too_long + 1] - offsets[too_long] - 1) // max_length
    split_offsets = (
        np.repeat(offsets[too_long], num_splits)
        + concat_ranges(1, num_splits) * max_length
    )
    return np.insert(offsets, np.repeat(too_long + 1, num_splits), split_offsets)


def _distinct_per_sentence(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate 32-bit values within each sentence, returning the values and their new offsets."""
    sorted_keys = np.sort(
        parent_indices(np.diff(offsets)) << 32 | values.view(np.uint32)
    )
    is_first = np.diff(sorted_keys, prepend=-1) != 0
    return (
        sorted_keys[is_first].astype(np.uint32).view(values.dtype),
        lengths_to_offsets(is_first)[offsets],
    )


def _word_class_stats(
    word_ids: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's toxicity (the purity-weighted z-score of its toxic text count) and its clean text count."""
    text_ids, word_ids = np.divmod(
        np.unique(text_ids * vocab_size + word_ids), vocab_size
    )
    toxic_counts = np.bincount(word_ids, is_toxic[text_ids], vocab_size)
    counts = np.bincount(word_ids, minlength=vocab_size)
    base_rate = toxic_counts.sum() / counts.sum()
    z_scores = (toxic_counts - base_rate * counts) / np.sqrt(
        base_rate * (1 - base_rate) * (counts + 1)
    )
    purity = (toxic_counts + base_rate) / (counts + 1)
    return (
        np.where(
            counts > 0,
            z_scores.clip(0) * ((purity - base_rate) / (1 - base_rate)).clip(0),
            -1,
        ),
        counts - toxic_counts,
    )


def _choose_landmarks(
    vocabulary: pa.Array,
    word_toxicity: np.ndarray,
    clean_counts: np.ndarray,
    count: int,
) -> Landmarks:
    """Select three quarters of the landmarks from the most toxic words, and the rest from similar common clean words."""

    def top_k(importance: np.ndarray, k: int) -> np.ndarray:
        top = np.argsort(-importance, kind="stable")[:k]
        return top[word_toxicity[top] >= 0]

    candidates = top_k(word_toxicity, _CANDIDATES_PER_LANDMARK * count)
    toxic_words = select_diverse_words(
        vocabulary.take(candidates), word_toxicity[candidates] ** 2, count - count // 4
    )
    common = top_k(clean_counts, 100 * count)
    confusability = np.zeros(len(vocabulary))
    confusability[common] = (
        clean_counts[common] ** 0.5
        * Landmarks(toxic_words).kernel(vocabulary.take(common)).max(axis=1) ** 2
    )
    return Landmarks(
        pa.concat_arrays(
            [toxic_words, vocabulary.take(top_k(confusability, count // 4))]
        ).unique()
    )


def _sentence_sums(
    word_features: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    lengths = np.diff(offsets)
    sums = np.zeros((len(lengths), word_features.shape[1]), np.float32)
    for batch in batch_slices(offsets, 2**15):
        for position in range(lengths[batch].max()):
            active_rows = batch.start + np.flatnonzero(lengths[batch] > position)
            sums[active_rows] += word_features[
                word_ids[offsets[active_rows] + position]
            ]
    return sums


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton steps on rows inside the margin. Rows labelled 0 are ignored."""
    num_params = features.shape[1] + 1
    in_margin = labels != 0
    solution = np.zeros(num_params, np.float32)
    for _ in range(30):
        gram = np.eye(num_params) / (2 * _SVM_COST)
        rhs = np.zeros(num_params)
        for rows in np.array_split(np.flatnonzero(in_margin), len(labels) // 4096 + 1):
            design = np.column_stack([features[rows], np.ones(len(rows), np.float32)])
            gram += design.T @ design
            rhs += labels[rows].astype(np.float32) @ design
        previous = solution
        solution = np.linalg.solve(gram, rhs).astype(np.float32)
        if np.abs(solution - previous).max() < 0.01:
            break
        in_margin = (labels != 0) & (
            labels * (features @ solution[:-1] + solution[-1]) < 1
        )
    return solution[:-1], float(solution[-1])


def _calibration_features(margins: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Build per-text features from the max, sum and mean of the shifted and clipped sentence margins.

    Sentences that are clearly clean contribute zero.
    """
    excess = np.clip(margins.astype(np.float64) + 0.75, 0, 2)
    total = reduce_sequences(np.add, excess, text_offsets)
    density = total / np.maximum(1, np.diff(text_offsets))
    return np.column_stack(
        [
            reduce_sequences(np.maximum, excess, text_offsets),
            np.log1p(total),
            np.sqrt(density),
        ]
    )
