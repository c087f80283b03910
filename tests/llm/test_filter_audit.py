import re
from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.llm import filter_audit
from tests.building import collect_sorted
from tests.llm.texts import ODD_TEXTS, generate_text, with_conflicting_columns

COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost")


def failed_filters(doc_id, text: str, rows: list[tuple]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    same_text_ids = [
        i
        for i, other_text, _ in rows
        if (other_text or "") == text and None not in (i, doc_id)
    ]
    failures = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(other_id < doc_id for other_id in same_text_ids),
    }
    return {filter_id for filter_id, failed in failures.items() if failed}


def reference_audit(rows: list[tuple], good_ids: set) -> list[tuple]:
    counts, shapley = Counter(), Counter()
    orders = ["".join(order) for order in permutations("ABCDE")]
    for doc_id, text, source in rows:
        failed = failed_filters(doc_id, text or "", rows)
        for order in orders:
            kept = True
            for step, filter_id in enumerate(order, start=1):
                removed = kept and filter_id in failed
                kept = kept and not removed
                redundant = filter_id in failed and not removed
                flags = (
                    kept,
                    removed,
                    redundant,
                    failed == {filter_id},
                    removed and doc_id in good_ids,
                )
                counts.update(
                    {
                        (source, order, step, column): int(flag)
                        for column, flag in zip(COUNT_COLUMNS, flags)
                    }
                )
                shapley[source, filter_id] += removed
    return sorted(
        (
            source,
            order,
            step,
            *(counts[source, order, step, column] for column in COUNT_COLUMNS),
        )
        + (shapley[source, filter_id],)
        for source in {source for *_, source in rows}
        for order in orders
        for step, filter_id in enumerate(order, start=1)
    )


def run_audit(spark, rows: list[tuple], labels: list[tuple]):
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    text = coalesce("text", lit(""))
    mask_counts = filter_audit.count_by_failure_mask(
        with_conflicting_columns(docs_df, "part", "mask", "digest", "good"),
        list(filter_audit.heuristic_filter_failures(text).values()),
        spark.createDataFrame(labels, "doc_id long, good boolean"),
        text,
        col("source"),
    )
    return filter_audit.audit_filter_orders(mask_counts, "ABCDE")


def test_audit_matches_sequential_filtering_in_every_order(spark):
    rng = Random(1)
    distinct_words = [f"w{n}" for n in range(100)]
    boundary_texts = [
        *(" ".join(distinct_words[:size]) for size in (49, 50)),
        *(" ".join(distinct_words[:size] + ["w0"] * (100 - size)) for size in (64, 65)),
        *("A" * 5 + "\U0001f48a" * padding for padding in (94, 95)),
    ]
    noisy_texts = [
        rng.choice([str, str.upper])(generate_text(n, rng.choice([20, 80])))
        * rng.choice([1, 3])
        + rng.choice(["", " #"])
        for n in range(60)
    ]
    texts = [
        *ODD_TEXTS,
        *boundary_texts,
        *noisy_texts,
        *noisy_texts[::2],
        generate_text(0, 200_000),
    ]
    rng.shuffle(texts)
    rows = [
        (n, text, rng.choice(["web", "web", "", "books"]))
        for n, text in enumerate(texts)
    ]
    rows += [*rows[:5], (None, texts[0], "web"), (None, texts[0], "lonely")]
    labels = [
        (n, rng.choice([True, False, None])) for n in [*range(0, 200, 2), 0, 2, None]
    ]
    good_ids = {doc_id for doc_id, is_good in labels if is_good and doc_id is not None}
    assert collect_sorted(run_audit(spark, rows, labels)) == reference_audit(
        rows, good_ids
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    result_df = run_audit(spark, [], [])
    assert result_df.collect() == []
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_shapley_values_of_overlapping_filters_sum_to_total_removed(spark):
    large_count = 2**40
    mask_counts = [("p", 0b01, large_count), ("p", 0b11, 10), ("p", 0b00, 5)]
    mask_counts = spark.createDataFrame(
        mask_counts, "part string, mask int, documents long"
    )
    assert collect_sorted(
        filter_audit.audit_filter_orders(mask_counts, "xy").drop("part")
    ) == [
        ("xy", 1, 5, large_count + 10, 0, large_count, 2 * large_count + 10),
        ("xy", 2, 5, 0, 10, 0, 10),
        ("yx", 1, large_count + 5, 10, 0, 0, 10),
        ("yx", 2, 5, large_count, 10, large_count, 2 * large_count + 10),
    ]
    for filter_ids in ("", "xx", "abcdefgh"):
        with pytest.raises(ValueError, match="different filters"):
            filter_audit.audit_filter_orders(mask_counts, filter_ids)
