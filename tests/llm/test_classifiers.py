"""Tests for the toxicity and language classifiers. All languages and insults are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payrisk.llm import jobs, language, string_kernel, toxicity
from payrisk.llm.training import sample_labelled_texts, threshold_for_precision
from payrisk.sources.tables import create_local_df
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_documents,
    prose,
)
from tests.support import index_by_key, collect_records

INSULTS = ("dumpkof", "wazzock", "gubbix")
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": ("ke", "zü", "ich", "an", "pf", "ge"),
    "cc": ("ño", "que", "ci", "ta", "ll", "os"),
}


def insulting(random: Random, words: int) -> str:
    return f"{prose(random, words)} {random.choice(INSULTS)} {prose(random, 8)}"


@pytest.fixture(scope="module")
def insult_model(spark) -> toxicity.ToxicityModel:
    random = Random(0)
    docs_df = create_documents_df(
        spark,
        [
            (n, (prose if n % 4 else insulting)(random, random.randint(5, 90)))
            for n in range(400)
        ],
    )
    labels = [
        *((n, int(n % 4 == 0)) for n in range(400)),
        (None, 1),
        (1, None),
        (2, 7),
        (3, 0),
        (999, 1),
    ]
    return toxicity.fit_toxicity(
        docs_df, create_local_df(spark, labels, "doc_id bigint, toxic int")
    )


@pytest.fixture(scope="module")
def language_model(spark) -> language.LanguageModel:
    random = Random(0)
    rows = [
        (n, prose(random, 60, LANGUAGES[lang]), lang)
        for n, lang in enumerate([*LANGUAGES] * 30)
    ]
    rows += [
        (100, None, "aa"),
        (101, "123", "digits"),
        (102, "unlabelled", None),
        (None, "no id", "dd"),
    ]
    return language.fit_language_model(
        create_local_df(spark, rows, "doc_id bigint, text string, lang string")
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    def compute_features(word: str) -> dict[str, float]:
        padded, weights = f"<{word}>", {}
        for i, j, k in np.argwhere(np.ones((len(padded),) * 3)):
            if i < j < k <= i + 2 + string_kernel.MAX_SKIPPED:
                key = padded[i] + padded[j] + padded[k]
                weights[key] = weights.get(key, 0) + string_kernel.DECAY ** (k - i - 2)
        return {
            key: weight / np.linalg.norm([*weights.values()])
            for key, weight in weights.items()
        }

    words = ["wazzock", "wazxzock", "banana", "a", "é日本語", ""]
    cosines = [
        [
            sum(
                w * compute_features(b).get(key, 0)
                for key, w in compute_features(a).items()
            )
            for b in words[:5]
        ]
        for a in words
    ]
    actual = string_kernel.Landmarks(pa.array(words[:5])).kernel(pa.array(words))
    assert actual == pytest.approx(np.array(cosines) ** string_kernel.POWER, abs=1e-5)


def test_flags_obfuscated_insults_but_not_similar_clean_words(spark, insult_model):
    prefix = prose(Random(1), 30)
    long_text = prose(Random(2), 20_000)
    toxic = [
        "WAZZOCK!",
        "wazzoxck",
        "dummpkof",
        "g.u.b.b.i.x",
        "dump1kof",
        "w a z z o c k",
        f"{long_text} gubbix",
    ]
    clean = ["", "dump", "zock " * 40, long_text]
    docs_df = create_documents_df(
        spark, enumerate(f"{prefix} {text} tare" for text in toxic + clean)
    )
    predicted = index_by_key(
        toxicity.score_toxicity(docs_df, insult_model), "doc_id", "predicted"
    )
    assert predicted == dict(enumerate([1] * len(toxic) + [0] * len(clean)))
    assert set(index_by_key(toxicity.drop_toxic(docs_df, insult_model), "doc_id")) == {
        n for n in predicted if not predicted[n]
    }


def test_edge_case_rows_are_scored_as_non_toxic(spark, insult_model):
    scored = collect_records(
        toxicity.score_toxicity(
            create_documents_df(spark, make_edge_case_documents()), insult_model
        )
    )
    assert len(scored) == len(make_edge_case_documents()) and all(
        0 <= row["score"] < 0.5 for row in scored
    )
    assert (
        scored[0]["score"] == scored[1]["score"]
        and scored[4] == scored[5]
        and scored[0]["kept"] == "theirs"
    )
    for rows in ([], [(1, None)]):
        assert len(
            toxicity.score_toxicity(
                create_documents_df(spark, rows), insult_model
            ).collect()
        ) == len(rows)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 0)], 0.5)]
)
def test_toxicity_score_falls_back_to_prior_when_a_class_has_no_words(
    spark, labels, score
):
    docs_df = create_documents_df(spark, [(1, "some words"), (2, None)])
    model = toxicity.fit_toxicity(
        docs_df, create_local_df(spark, labels, "doc_id bigint, toxic int")
    )
    assert set(
        toxicity.score_toxicity(docs_df, model).select("score", "predicted").collect()
    ) == {(score, score == 0.5)}


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark, medium_dir):
    scores_pdf = (
        jobs.toxicity_scores(spark, medium_dir)
        .join(jobs.read_labels(spark, medium_dir), "doc_id")
        .toPandas()
    )
    toxic_pdf, clean_pdf = (
        scores_pdf[scores_pdf.held_out & (scores_pdf.toxic == label)]
        for label in (1, 0)
    )
    assert toxic_pdf.predicted.mean() >= 0.6 and clean_pdf.predicted.mean() <= 0.03


def test_identifies_short_unseen_texts_and_rejects_unknown_languages(
    spark, language_model
):
    random = Random(1)
    expected_langs = [*LANGUAGES] * 40
    texts = [
        *(prose(random, 6, LANGUAGES[lang]) for lang in expected_langs),
        "Привет как дела у тебя сегодня",
    ]
    *known_rows, unknown_row = collect_records(
        language.identify_languages(
            create_documents_df(spark, enumerate(texts)), language_model
        )
    )
    assert [row["lang_pred"] for row in known_rows] == expected_langs and np.mean(
        [row["accepted"] for row in known_rows]
    ) > 0.95
    assert unknown_row["lang_pred"] in LANGUAGES and not unknown_row["accepted"]


def test_texts_without_letters_are_undetermined(spark, language_model):
    predictions = collect_records(
        language.identify_languages(
            create_documents_df(spark, [*make_edge_case_documents(), (9, "1 ́!")]),
            language_model,
        )
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] in LANGUAGES, 0 < row["score"] <= 1) == (
            has_letter,
            has_letter,
        )
    assert (
        predictions[0]["lang_pred"] == "und"
        and predictions[4] == predictions[5]
        and predictions[0]["kept"] == "theirs"
    )
    for rows in ([], [(1, None)]):
        assert len(
            language.identify_languages(
                create_documents_df(spark, rows), language_model
            ).collect()
        ) == len(rows)


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = create_documents_df(spark, [(1, "words")]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert (
        language.identify_languages(docs_df, language.fit_language_model(docs_df))
        .first()
        .lang_pred
        == "und"
    )


def test_language_accuracy_on_held_out_data(spark, small_dir):
    predictions_pdf = (
        jobs.document_languages(spark, small_dir)
        .join(jobs.read_texts(spark, small_dir), "doc_id")
        .toPandas()
    )
    assert (predictions_pdf.lang_pred == predictions_pdf.lang)[
        predictions_pdf.held_out
    ].mean() >= 0.97


def test_sample_is_bounded_and_favours_rare_classes(spark):
    labelled_df = spark.range(2_000).selectExpr(
        "id AS doc_id", "lpad(string(id), 10) AS text", "int(id < 15) AS label"
    )
    sample = sample_labelled_texts(
        labelled_df, labelled_df, max_documents=100, max_bytes=400
    )
    assert (len(sample.texts), sample.labels.sum(), sample.weights.sum()) == (
        40,
        15,
        pytest.approx(2_000),
    )


def test_threshold_does_not_split_tied_scores():
    scores = np.array([0.9, 0.8, 0.8, 0.1])
    is_correct = np.array([True, True, False, False])
    assert [
        threshold_for_precision(scores, is_correct, precision)
        for precision in (1, 0.6, 0.5)
    ] == [0.9, 0.8, 0.1]
