import re

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import language
from tests.building import collect_sorted
from tests.llm.texts import create_documents_df, generate_text, with_conflicting_columns

# Three synthetic languages, each with a mix of unique and shared syllables.
SYLLABLES = {"aa": "ka lo mi en ta", "bb": "sch ung ei en ta", "cc": "eau qué oi en ta"}
LABELLED = [
    (generate_text(seed, 5 + seed, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(20)
]


def kernel(a: str, b: str) -> float:
    def ngrams(text: str) -> set[str]:
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return {
            normalized[i : i + n]
            for n in (1, 2, 3, 4)
            for i in range(len(normalized) - n + 1)
        } - {" "}

    return len(ngrams(a) & ngrams(b)) / max(len(ngrams(a)) * len(ngrams(b)), 1) ** 0.5


def build_spectra(text: str) -> language.NgramPresenceMatrix:
    return language.NgramPresenceMatrix(pa.array([text], pa.binary()), 4)


def create_labelled_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (None, "aa"),
        ("", "zz"),
        ("123", "zz"),
        ("kalo mi", None),
        LABELLED[0],
    ]
    return language.train_identifier(
        with_conflicting_columns(
            create_labelled_df(spark, LABELLED + ignored_rows), "draw"
        )
    )


def test_kernel_counts_shared_ngrams_of_every_length(monkeypatch):
    monkeypatch.setattr(language, "_GRAMS_AT_ONCE", 16)
    texts = ["Kalo, MI-ta 42!", "", "a", "ééé é", *(text for text, _ in LABELLED[::7])]
    landmarks = language.Landmarks.of(
        [build_spectra(text).grams for text in texts[2:]], 4
    )
    actual = landmarks.kernel(
        language.NgramPresenceMatrix(pa.array(texts, pa.binary()), 4)
    )
    assert actual == pytest.approx(
        np.array([[kernel(a, b) for b in texts[2:]] for a in texts])
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(model):
    texts, labels = zip(*LABELLED)
    gram_matrix = np.array([[kernel(a, b) for b in texts] for a in texts])
    one_hot = np.array(labels)[:, None] == list(SYLLABLES)
    coefficients = np.linalg.solve(gram_matrix + 0.01 * np.eye(len(texts)), one_hot)
    unseen = [generate_text(99, 12, syllables) for syllables in SYLLABLES.values()]
    expected = np.array([[kernel(a, b) for b in texts] for a in unseen]) @ coefficients
    assert model.languages == tuple(SYLLABLES)
    assert model.outputs(
        language.NgramPresenceMatrix(pa.array(unseen, pa.binary()), 4)
    ) == pytest.approx(expected, abs=1e-6)


def test_classifies_unseen_texts_with_few_landmarks(spark):
    small_model = language.train_identifier(
        create_labelled_df(spark, LABELLED), 15, landmarks=9
    )
    assert len(small_model.landmarks.norms) == 9
    unseen = [
        (generate_text(seed, 10, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(50, 70)
    ]
    predictions = collect_sorted(
        language.identify_languages(create_labelled_df(spark, unseen), small_model),
        "lang",
        "lang_pred",
    )
    assert all(lang == predicted for lang, predicted in predictions)


def test_training_does_not_truncate_long_examples(spark):
    rows = [("kalo " * 300_000 + "xyzzy", "aa"), ("kalo " * 300_000 + "fjuvb", "bb")]
    model = language.train_identifier(create_labelled_df(spark, rows))
    assert model.predict(pa.array([b"fjuvb", b"xyzzy"]))[0].tolist() == ["bb", "aa"]


def test_prediction_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = "1234 " * 200_000 + generate_text(7, 30, SYLLABLES["cc"])
    texts = [None, "", " 12 ?! \u0301", long_text, long_text, "Съешь же ещё этих булок"]
    result_df = language.identify_languages(
        with_conflicting_columns(create_documents_df(spark, texts), "SCORE"), model
    )
    assert result_df.columns[-4:] == ["a.b `c`", "lang_pred", "score", "familiarity"]
    _, predictions, scores = zip(
        *collect_sorted(result_df, "doc_id", "lang_pred", "score")
    )
    assert predictions == ("und", "und", "und", "cc", "cc", "aa")
    assert scores[:3] + scores[5:] == (0, 0, 0, 0) and 0.8 < scores[3] == scores[4] <= 1


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_model = language.train_identifier(create_labelled_df(spark, []))
    result_df = language.identify_languages(
        create_documents_df(spark, ["kalo"]), empty_model
    )
    assert collect_sorted(result_df, "lang_pred", "score") == [("und", 0)]
    assert language.identify_languages(create_documents_df(spark, []), model).isEmpty()
