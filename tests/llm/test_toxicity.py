import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import toxicity
from tests.building import collect_sorted
from tests.llm.texts import create_documents_df, generate_text, with_conflicting_columns

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def example(number: int) -> tuple[str, int, int, int]:
    """Return a text and its labels, using synthetic placeholder words for insults and threats."""
    insult = int(number % 5 == 0)
    threat = int(number % 7 == 0)
    text = (
        generate_text(number, 10 + number % 40)
        + " Grobnitz!" * insult
        + " zwackeln" * threat
    )
    return text, insult, threat, insult | threat


def tables(spark, doc_ids):
    examples = list(map(example, doc_ids))
    label_rows = [(doc_id, *labels) for doc_id, (_, *labels) in zip(doc_ids, examples)]
    docs_df = create_documents_df(spark, [text for text, *_ in examples], list(doc_ids))
    return docs_df, spark.createDataFrame(label_rows, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def chain(spark):
    docs_df, labels_df = tables(spark, [*range(300), 5, 5])
    edge_case_docs_df = create_documents_df(
        spark, [None, "", "kalo", "mine"], [900, 901, 902, None]
    )
    edge_case_labels = [
        (900, 1, 1, 1),
        (901, 0, 0, 0),
        (902, None, 0, None),
        (None, 1, 1, 1),
        (999, 1, 1, 1),
    ]
    return toxicity.train_classifier_chain(
        with_conflicting_columns(docs_df.union(edge_case_docs_df), "labels", "toxic"),
        with_conflicting_columns(
            labels_df.union(spark.createDataFrame(edge_case_labels, LABELS_SCHEMA)),
            "text",
        ),
        CATEGORIES,
    )


def test_predicts_all_categories_on_unseen_texts(spark, chain):
    docs_df, labels_df = tables(spark, range(1000, 1200))
    actual = collect_sorted(toxicity.classify(docs_df, chain).drop("text"))
    assert [
        (doc_id, *(int(p > 0.5) for p in probs)) for doc_id, *probs in actual
    ] == collect_sorted(labels_df)


def test_chained_classifiers_use_earlier_predictions(chain):
    assert [len(classifier.context_weights) for classifier in chain.links] == [2, 3, 4]
    bags = toxicity.Bags.of(pa.array([b"kalo", b"kalo"]))
    p_given_negative, p_given_positive = chain.links[-1].probabilities(
        bags, np.array([[0, 0], [1, 1]])
    )
    assert p_given_positive > p_given_negative


def test_out_of_fold_predictions_have_no_label_leakage():
    texts, labels, *_ = map(np.array, zip(*map(example, range(80))))
    bags = toxicity.Bags.of(pa.array(texts.tolist(), pa.binary()))
    examples = toxicity.TrainingExamples(
        bags, labels[:, None], np.ones(80), np.arange(80) % 4
    )
    held_out = examples.folds == 0
    baseline, flipped = (
        toxicity.predict_out_of_fold(examples, targets, np.zeros((80, 0)), 1.0)
        for targets in (labels, np.where(held_out, 1 - labels, labels))
    )
    assert (baseline[held_out] == flipped[held_out]).all() and (
        baseline[~held_out] != flipped[~held_out]
    ).all()


def test_chain_matches_dense_logistic_regressions_fitted_per_fold():
    texts, *labels = zip(*map(example, range(60)))
    labels = np.array(labels)
    folds = np.arange(60) % 3
    bags = toxicity.Bags.of(pa.array(texts, pa.binary()))
    sizes, (_, columns) = np.diff(bags.offsets), np.unique(
        bags.features, return_inverse=True
    )
    term_freqs = np.zeros((60, columns.max() + 1))
    term_freqs[np.repeat(range(60), sizes), columns] = bags.repeats
    length_norm = 3 * (0.25 + 0.75 * sizes[:, None] / 300)
    tf_weights = (term_freqs > 0) * np.maximum(
        4 * term_freqs / (term_freqs + length_norm), 1
    )

    def fit(targets, train_mask, train_context):
        positive = train_mask & (targets == 1)
        negative = train_mask & (targets == 0)
        pos_counts = (term_freqs[positive] > 0).sum(axis=0)
        neg_rates = (term_freqs[negative] > 0).mean(axis=0)
        ratios = (pos_counts + 0.5) / (neg_rates * positive.sum() + 0.5)
        feature_mask = (pos_counts >= 2) & (ratios >= 4)
        features = np.column_stack(
            [
                (tf_weights * np.log(ratios) ** 2)[:, feature_mask],
                np.ones(60),
                sizes / 1000,
            ]
        )
        weights = np.zeros(features.shape[1] + len(train_context))

        def predict(context):
            design = np.column_stack([features, *(10 * (p - 0.5) for p in context)])
            return design, 1 / (
                1
                + (negative.sum() + 1)
                / (positive.sum() + 0.01)
                * np.exp(-design @ weights)
            )

        for _ in range(200):
            design, probs = (array[train_mask] for array in predict(train_context))
            hessian = design.T * (probs * (1 - probs)) @ design + np.eye(len(weights))
            weights -= 0.2 * np.linalg.solve(
                hessian, (probs - targets[train_mask]) @ design + weights
            )
        return lambda context: predict(context)[1]

    oof_probs, expected = [], []
    for targets in labels:
        expected.append(fit(targets, folds >= 0, oof_probs)(expected))
        oof_probs.append(
            sum(
                (folds == f) * fit(targets, folds != f, oof_probs)(oof_probs)
                for f in range(3)
            )
        )
    classifiers = toxicity.fit_links(
        toxicity.TrainingExamples(bags, labels.T, np.ones(60), folds), ridge=1.0
    )
    actual = toxicity.ClassifierChain(tuple(CATEGORIES), classifiers).probabilities(
        pa.array(texts, pa.binary())
    )
    assert np.array(actual) == pytest.approx(np.array(expected), abs=0.002)


def test_blank_texts_score_zero_and_long_texts_are_not_truncated(spark, chain):
    padding = "kalo mine " * 100_000
    texts = [None, "", " \n", padding, padding + "GROBNITZ!", padding + "GROBNITZ!"]
    classified_df = toxicity.classify(
        with_conflicting_columns(create_documents_df(spark, texts), "p_toxic"), chain
    )
    probabilities = [p for _, p in collect_sorted(classified_df, "doc_id", "p_toxic")]
    assert probabilities[:3] == [0, 0, 0]
    assert probabilities[3] < 0.5 < probabilities[4] == probabilities[5]


def test_term_weight_is_at_least_one_and_higher_for_repeats_or_short_texts():
    unique_words = " ".join(f"w{i}" for i in range(5000))
    texts = [f"zap {unique_words}", "zap kalo", "zap zap zap kalo", "zap " * 70_000]
    bags = toxicity.Bags.of(pa.array(texts, pa.binary()))
    *_, tf_weights = bags.occurrences(toxicity.Bags.of(pa.array([b"zap"])).features)
    assert 1 == tf_weights[0] < tf_weights[1] < tf_weights[2] < tf_weights[3] < 4


def test_detects_toxic_passage_at_any_position_in_benign_text(chain):
    benign = [generate_text(seed, 40) for seed in range(2000, 2300)]
    toxic_passage = " ".join(example(seed)[0] for seed in range(5, 35, 5))
    texts = [
        " ".join([*benign[:position], toxic_passage, *benign[position:]])
        for position in (0, 150, 300)
    ]
    *toxic_probs, benign_prob = chain.probabilities(
        pa.array([*texts, " ".join(benign)], pa.binary())
    )[-1]
    assert benign_prob < 0.5 < min(toxic_probs)


@pytest.mark.parametrize("text", [b"kalo mine " * 1000, b"x" * 10_000, b" " * 2049])
def test_split_passages_preserves_content_and_word_boundaries(text):
    passages = list(toxicity.split_passages(text))
    assert b"".join(passages) == text and all(
        500 < len(passage) <= 2560 for passage in passages
    )
    assert (
        b" " not in text
        or [word for passage in passages for word in passage.split()] == text.split()
    )
    assert not list(toxicity.split_passages(text[:2048]))


def test_training_sample_respects_class_and_feature_limits_and_is_reweighted(
    spark, monkeypatch
):
    samples = []
    monkeypatch.setattr(
        toxicity, "fit_links", lambda examples, ridge: samples.append(examples)
    )
    docs_df, labels_df = tables(spark, range(200))
    toxicity.train_classifier_chain(
        docs_df, labels_df, ["insult"], examples_per_class=10
    )
    toxicity.train_classifier_chain(
        docs_df, labels_df, ["insult"], sample_features=1500
    )
    assert sorted(samples[0].weights) == [4] * 10 + [16] * 10
    assert 1300 < len(samples[1].bags.features) <= 1500


def test_chain_trained_on_empty_input_flags_nothing(spark):
    empty_chain = toxicity.train_classifier_chain(*tables(spark, []), CATEGORIES)
    assert (
        toxicity.classify(create_documents_df(spark, ["Grobnitz!"]), empty_chain)
        .first()
        .p_toxic
        < 0.05
    )
    assert toxicity.classify(create_documents_df(spark, []), empty_chain).isEmpty()
