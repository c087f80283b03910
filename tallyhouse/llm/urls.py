"""Classify URLs as allowed or blocked using rules, falling back to logistic regression.

Parsing, features, gradients and scores are all Spark SQL expressions, so classification needs no
Python worker. A small rule set is applied in a single projection; a full blocklist uses a join.
"""

import json
import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    from_json,
    greatest,
    inline,
    length,
    lit,
    log1p,
    lower,
    min_by,
    pmod,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from tallyhouse.llm.columns import columns_except
from tallyhouse.llm.fitting import minimise_lbfgs
from tallyhouse.operators.skew import salted_join
from tallyhouse.workspace import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)

# Sentinel bucket for the row of the gradient DataFrame that holds the loss.
_LOSS_INDEX = -1


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: tuple[float, ...]

    def margin(self, features: Column) -> Column:
        """Return the log odds of blocking, with the feature vector L2-normalised."""
        # Catalyst folds this into one array literal, whereas ``lit`` would create a node per weight.
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        return aggregate(
            features,
            struct(lit(0.0).alias("total"), lit(0).alias("n")),
            lambda acc, bucket: struct(
                (acc["total"] + weights[bucket]).alias("total"),
                (acc["n"] + 1).alias("n"),
            ),
            lambda acc: self.weights[-1]
            + acc["total"] / sqrt(greatest(acc["n"], lit(1))),
        )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path after the first ``://``, dropping the query and fragment.

    Both are empty strings if there is no ``://``. The host keeps its user info and port, and its
    ASCII letters are lowercased.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def hashed_ngrams(host: Column, path: Column, buckets: int) -> Column:
    """Return the distinct hash buckets of the character n-grams, hashing host and path separately."""

    def hash_field(field: str, value: Column) -> Column:
        def to_bucket(ngram: Column) -> Column:
            return pmod(F.hash(lit(field), ngram), buckets)

        padded = concat(lit("^"), lower(value), lit("$"))
        # A lookahead finds overlapping n-grams in one pass; ``substring`` would rescan each time.
        ngrams = (
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))."))
            for n in _NGRAM_LENGTHS
        )
        return transform(concat(*ngrams), to_bucket)

    return array_distinct(concat(hash_field("host", host), hash_field("path", path)))


def train_url_model(
    labelled_df: DataFrame,
    buckets: int = 1 << 15,
    l2_penalty: float = 0.05,
    max_iterations: int = 30,
    url: str = "url",
    label: str = "blocked",
) -> UrlModel:
    """Fit a logistic regression for ``label`` on all rows, running one aggregation per step.

    Rows with a null label are dropped, and duplicate rows each count. With no training data, the
    model predicts 0.5 for every URL.
    """
    host, path = extract_host_and_path(col(url).cast("string"))
    target = col(label).cast("boolean").cast("double")
    parsed_df = labelled_df.select(
        host.alias("host"), path.alias("path"), target.alias("target")
    )
    counts_df = parsed_df.dropna().groupBy("host", "path", "target").count()
    features = hashed_ngrams(col("host"), col("path"), buckets)
    with scratch_scope(labelled_df.sparkSession):
        train_df = materialize(
            counts_df.select(features.alias("features"), "target", "count")
        )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            sums = np.zeros(buckets + 2)
            for bucket, total in _loss_and_gradient(
                train_df, UrlModel(tuple(weights.tolist()))
            ).collect():
                sums[bucket] = total
            return (
                sums[_LOSS_INDEX] + l2_penalty / 2 * (weights @ weights),
                sums[:_LOSS_INDEX] + l2_penalty * weights,
            )

        # With imbalanced classes, the loss plateaus for a few steps once the intercept is fitted.
        weights = minimise_lbfgs(
            objective, buckets + 1, max_iterations, tolerance=1e-2, patience=3
        )
    return UrlModel(tuple(weights.tolist()))


def _loss_and_gradient(train_df: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the log loss and its gradient, as at most one row per weight plus one for the loss."""

    def weighted_term(bucket: Column, value: Column) -> Column:
        return struct(bucket.alias("bucket"), (value * col("count")).alias("value"))

    margin, target = col("margin"), col("target")
    loss = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - target * margin
    error = _sigmoid(margin) - target
    gradient = error / sqrt(size("features"))
    feature_terms = transform(
        "features", lambda bucket: weighted_term(bucket, gradient)
    )
    extra_terms = array(
        weighted_term(lit(len(model.weights) - 1), error),
        weighted_term(lit(_LOSS_INDEX), loss),
    )
    return (
        train_df.withColumn("margin", model.margin(col("features")))
        .select(inline(concat(feature_terms, extra_terms)))
        .groupBy("bucket")
        .sum("value")
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null if none matches.

    A rule such as ``example.org/de/`` matches that host and its subdomains when the path starts
    with ``/de/``. Among rules of equal length, block rules take precedence.
    """
    if set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        domain, slash, path_prefix = rule.partition("/")
        in_domain = concat(lit("."), host).endswith(f".{domain.lower()}")
        is_match = in_domain & path.startswith(slash + path_prefix)
        outcome = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        cases.append(when(is_match, outcome))
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def join_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Apply ``match_longest_rule`` semantics to a ``rule`` and ``verdict`` table of any size.

    Returns one row per distinct ``host`` and ``path`` that matches a rule, with the match in
    ``fit``. Rows of ``rules_df`` with a null are ignored, and an unknown verdict fails the job.
    """
    verdict = col("verdict")
    domain = substring_index("rule", "/", 1)
    verdict_error = raise_error(concat(lit("unknown verdict "), verdict))
    parsed_rules_df = materialize(
        rules_df.select("rule", "verdict")
        .dropna()
        .withColumn(
            "verdict",
            when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(verdict_error),
        )
        .withColumn("domain", lower(domain))
        .withColumn("prefix", substr("rule", length(domain) + 1))
    )
    max_labels = (
        parsed_rules_df.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    )
    suffixes = (
        substring_index("host", ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    )
    distinct_df = materialize(urls_df.select("host", "path").distinct())
    domains_df = distinct_df.withColumn(
        "domain", explode(array_distinct(array(*suffixes)))
    )
    precedence = struct(-length("rule"), verdict != BLOCK, "rule")
    return (
        salted_join(domains_df, parsed_rules_df, "domain", struct("host", "path"))
        .filter(col("path").startswith(col("prefix")))
        .groupBy("host", "path")
        .agg(min_by(struct("rule", "verdict"), precedence).alias("fit"))
    )


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | DataFrame,
    threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` if any, ``verdict`` and the model's ``p_block``.

    If no rule matches, a URL is blocked when its probability exceeds ``threshold``. A URL that is
    null or has no ``://`` gets an empty host and path, and is scored by the intercept alone. Long
    URLs are not truncated. All rows are kept, including duplicates, and empty input gives empty
    output. Existing columns with these five names are replaced.
    """
    passthrough_cols = columns_except(
        pages_df, ["host", "path", "rule", "verdict", "p_block"]
    )
    host, path = extract_host_and_path(col(url).cast("string"))
    parsed_df = pages_df.select(
        struct(*passthrough_cols).alias("row"), host.alias("host"), path.alias("path")
    )

    host, path = col("host"), col("path")
    probability = _sigmoid(
        model.margin(hashed_ngrams(host, path, len(model.weights) - 1))
    )
    if isinstance(rules, DataFrame):
        join_key = struct(host, path).alias("address")
        matches_df = materialize(join_rules(parsed_df, rules).select(join_key, "fit"))
        with_rule_df = salted_join(
            parsed_df.select("*", join_key),
            matches_df,
            "address",
            col("row")[url],
            "left",
        )
    else:
        with_rule_df = parsed_df.withColumn(
            "fit", match_longest_rule(host, path, rules)
        )
    scored_df = with_rule_df.withColumn("p_block", probability)
    model_verdict = when(col("p_block") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("fit.verdict", model_verdict).alias("verdict")
    return scored_df.select("row.*", "host", "path", "fit.rule", verdict, "p_block")
