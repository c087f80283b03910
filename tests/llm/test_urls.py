"""Tests for URL classification. All URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, size

from tallyhouse.llm import url_seeds, urls
from tests.building import collect_sorted
from tests.comparison import assert_same_rows
from tests.llm.texts import generate_text, with_conflicting_columns

RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "a.org/x": "allow",
    "org/xyz": "block",
}
NEUTRAL_MODEL = urls.UrlModel((0.0, 0.0))


def create_labelled_df(spark, seeds):
    templates = [("http://{}-casino.test/", True), ("https://{}.test/buy/pills", True)]
    templates += [
        ("https://{}.test/news/", False),
        ("http://wiki.{}.test/casino", False),
    ]
    rows = [
        (template.format(generate_text(seed, 1)), blocked)
        for seed in seeds
        for template, blocked in templates
    ]
    return spark.createDataFrame(rows, "url string, blocked boolean")


@pytest.mark.parametrize("as_table", [False, True], ids=["few rules", "a blocklist"])
def test_parses_host_and_path_and_applies_longest_matching_rule(spark, as_table):
    rules = RULES
    if as_table:
        rule_rows = [
            *RULES.items(),
            ("ORG/xyz", "allow"),
            (None, "block"),
            ("internet/", None),
        ]
        blocklist_df = spark.range(100_000).selectExpr(
            "concat('h', id, '.example.net/')", "'block'"
        )
        rules = spark.createDataFrame(rule_rows, "rule string, verdict string").union(
            blocklist_df
        )
    expected = [
        (
            "HTTP://WWW.Example.NET/en/A?q=/#f",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("://net/", "net", "/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net#/en/", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://Ü.net:80/a\nb?to=x://y", "Ü.net:80", "/a\nb", None, "allow"),
        ("http://a.org/xyz", "a.org", "/xyz", "org/xyz", "block"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = spark.createDataFrame([row[:1] for row in expected], "url string")
    classified_df = urls.classify_urls(
        with_conflicting_columns(pages_df, "host", "fit", "Verdict"),
        NEUTRAL_MODEL,
        rules,
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict").collect(),
        expected,
    )
    assert set(collect_sorted(classified_df, "fit", "row")) == {("own", "own")}


def test_model_distinguishes_host_from_path_on_unseen_urls_without_udf_or_shuffle(
    spark,
):
    nulls_df = spark.createDataFrame(
        [(None, False), ("http://x.test/", None)], "url string, blocked boolean"
    )
    model = urls.train_url_model(
        with_conflicting_columns(
            create_labelled_df(spark, range(25)).union(nulls_df), "host"
        ),
        1024,
    )
    classified_df = urls.classify_urls(
        create_labelled_df(spark, range(100, 130)), model, {}
    )
    assert set(collect_sorted(classified_df, "blocked", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EvalPython" not in plan

    long_prefix = "http://x.test/" + "é" * 300_000
    long_urls_df = spark.createDataFrame(
        [(long_prefix + "/news/",), (long_prefix + "/buy/pills",)], "url string"
    )
    assert [
        row.verdict for row in urls.classify_urls(long_urls_df, model, {}).collect()
    ] == ["allow", "block"]


def test_fitted_probabilities_match_newtons_method(spark):
    labelled_df = create_labelled_df(spark, range(15))
    num_buckets = 64
    features = urls.hashed_ngrams(*urls.extract_host_and_path(col("url")), num_buckets)
    examples = collect_sorted(labelled_df.select("url", features, "blocked"))
    design = np.zeros((len(examples), num_buckets + 1))
    target = [row[2] for row in examples]
    for design_row, (_, feature_indices, _) in zip(design, examples):
        design_row[feature_indices], design_row[-1] = len(feature_indices) ** -0.5, 1
    weights = np.zeros(num_buckets + 1)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + 0.05 * np.eye(
            num_buckets + 1
        )
        weights -= np.linalg.solve(hessian, (probs - target) @ design + 0.05 * weights)
    classified_df = urls.classify_urls(
        labelled_df, urls.train_url_model(labelled_df, num_buckets), {}
    )
    assert [
        p for _, p in collect_sorted(classified_df, "url", "p_block")
    ] == pytest.approx(probs, abs=0.05)


def test_model_trained_on_seed_urls_generalises_to_unseen_hosts(spark):
    spam_hosts = (
        "roulette-online bestcasinos megapoker24 pokerstake freeslotgames betsnow gambling-tips "
        "luckyjackpots buy-viagra-now discountpills pornclips xxxtube escortgirls clicktracking "
        "paydayloans replicawatches torrentbay lotterywinner bingohall cialis-shop"
    ).split()
    # The first eight contain a blocked keyword as a substring.
    benign_hosts = (
        "soundtrack alphabets winery crossroads pillars cheapside farmington clickety-knits "
        "openstreets birdwatchers chessclub townhall astronomy bakery violinmakers rustlang "
        "cyclingroutes hospital-north translators weathervane"
    ).split()
    rows = [
        (f"https://www.{host}.example.com/en/1", host)
        for host in spam_hosts + benign_hosts
    ]
    model = urls.train_url_model(url_seeds.generate_seed_urls(spark))
    classified_df = urls.classify_urls(
        spark.createDataFrame(rows, "url string, name string"), model, {}
    )
    blocked_hosts = {
        name
        for (name,) in collect_sorted(classified_df.filter("verdict = 'block'"), "name")
    }
    true_positives = len(blocked_hosts.intersection(spam_hosts))
    recall = true_positives / len(spam_hosts)
    precision = true_positives / len(blocked_hosts)
    # With so few seed URLs, the model detects keywords in new compounds but also flags most benign lookalikes.
    assert recall >= 0.85 and precision >= 0.65


def test_log_loss_and_gradient_match_numpy_reference(spark):
    rows = [([0, 2], 1.0, 1), ([1], 0.0, 3), ([], 1.0, 2)]
    examples_df = spark.createDataFrame(
        rows, "features array<int>, target double, count long"
    )
    weights = np.array([0.5, -1.0, 2.0, 0.25])
    design = np.array([[0.5**0.5, 0, 0.5**0.5, 1], [0, 1, 0, 1], [0, 0, 0, 1]])
    target = np.array([1, 0, 1])
    count = np.array([1, 3, 2])
    probs = 1 / (1 + np.exp(-design @ weights))
    loss = -count @ np.log(np.where(target, probs, 1 - probs))
    actual = collect_sorted(
        urls._loss_and_gradient(examples_df, urls.UrlModel(tuple(weights.tolist())))
    )
    assert [total for _, total in actual] == pytest.approx(
        [loss, *(count * (probs - target)) @ design]
    )


def test_features_include_all_host_and_path_ngrams(spark):
    features = urls.hashed_ngrams(lit("a\U0001f48ac"), lit("a\U0001f48ac"), 2**30)
    assert spark.range(1).select(size(features)).first()[0] == 2 * (3 + 2 + 1)


def test_handles_empty_input_and_rejects_unknown_verdicts(spark):
    empty_df = create_labelled_df(spark, [])
    model = urls.train_url_model(empty_df, buckets=8)
    assert not any(model.weights)
    assert urls.classify_urls(empty_df, model, RULES).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        urls.classify_urls(empty_df, model, {"net/": "maybe"})
