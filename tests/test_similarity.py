from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tallyhouse.operators import similarity
from tests.building import collect_sorted


def levenshtein_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize(
    "crowded", [0, 4, 10_000], ids=["deletions", "both", "segments"]
)
def test_find_similar_texts_matches_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(similarity, "_CROWDED", crowded)
    monkeypatch.setattr(similarity, "_TILE_ROWS", 10)
    rng, alphabet = Random(7), "abcé\U00010428"

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    stems = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 2, 3, 4, 5, 7, 8, 12, 30)
    ]
    stems += [f"{stem}clinic" for stem in stems[:6]]
    texts = sorted(
        {(rng.randrange(2), add_typos(stem)) for stem in stems for _ in range(20)}
    )
    texts = [(scope, text) for scope, text in texts if text]
    expected = [
        (scope_a, a, b, levenshtein_distance(a, b))
        for (scope_a, a), (scope_b, b) in combinations(texts, 2)
        if scope_a == scope_b and levenshtein_distance(a, b) <= 2
    ]
    matches_df = similarity.find_similar_texts(
        spark.createDataFrame(texts, "scope long, text string")
    )
    assert collect_sorted(matches_df) == expected


def test_near_duplicate_name_comparisons_are_distributed_across_tasks(spark):
    names_df = spark.range(900).selectExpr(
        "0 AS scope", "concat('clinic', lpad(conv(id, 10, 30), 2, '0')) AS text"
    )
    tiles_df = similarity.build_deletion_tiles(names_df).select(
        spark_partition_id().alias("task"), expr("size(low) * size(high) AS pairs")
    )
    pairs_per_task = [
        pairs for _, pairs in collect_sorted(tiles_df.groupBy("task").sum("pairs"))
    ]
    assert (
        sum(pairs_per_task) > 900 * 899 / 2
        and max(pairs_per_task) < sum(pairs_per_task) / 3
    )


def test_pair_members_emits_each_pair_once_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_TILE_ROWS", 3)
    members = list(enumerate("aababaaabacaaabbdd"))
    pairs_df = similarity.pair_members(
        spark.createDataFrame(members, "member long, key string"),
        spark.createDataFrame([("a", "b")], "key_a string, key_b string"),
    )
    expected = [
        (member_a, member_b)
        for (member_a, key_a), (member_b, key_b) in combinations(members, 2)
        if key_a == key_b or {key_a, key_b} == {"a", "b"}
    ]
    assert collect_sorted(pairs_df) == expected
