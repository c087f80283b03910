from itertools import combinations
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tallyhouse.llm import simhash
from tallyhouse.llm.groups import label_connected_components
from tests.building import collect_sorted
from tests.llm.texts import (
    ODD_TEXTS,
    ascii_words,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

ALL_BITS = 2**64 - 1


def fingerprint(text: str | None) -> int:
    words = ascii_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_component_labels(fingerprints: list[int]) -> list[int]:
    labels = list(range(len(fingerprints)))
    for (i, a), (j, b) in combinations(enumerate(fingerprints), 2):
        if ((a ^ b) & ALL_BITS).bit_count() <= 4:
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def test_near_duplicate_groups_match_pairwise_comparison(spark):
    originals = [generate_text(seed, 300) for seed in range(5)]
    near_duplicates = [
        f"{text} {generate_text(seed, seed % 4)}"
        for text in originals
        for seed in range(8)
    ]
    texts = [
        *ODD_TEXTS,
        *near_duplicates,
        "a b c d e",
        generate_text(0, 60_000),
        originals[0].upper(),
    ]
    actual = collect_sorted(
        simhash.near_duplicate_groups(
            with_conflicting_columns(create_documents_df(spark, texts), "fingerprint")
        )
    )
    fingerprints = list(map(fingerprint, texts))
    assert [row[1] & ALL_BITS for row in actual] == fingerprints
    assert [row[2] for row in actual] == connected_component_labels(fingerprints)
    assert len(set(connected_component_labels(fingerprints))) < len(set(fingerprints))


@pytest.mark.parametrize("part_rows", [7, 2048], ids=["tiled", "whole"])
def test_linking_handles_skewed_blocks_and_transitive_matches(
    spark, monkeypatch, part_rows
):
    monkeypatch.setattr(simhash, "_PART_ROWS", part_rows)
    rng = Random(3)
    skewed_block = [
        sum(1 << bit for bit in rng.sample(range(26), 5)) for _ in range(150)
    ]
    chain = [-(1 << shift) for shift in (0, 4, 8, 12, 17, 21)]
    fingerprints = [*skewed_block, *chain]
    nodes_df = spark.createDataFrame(
        list(enumerate(fingerprints)), "id long, node long"
    )
    edges_df = simhash.link_fingerprints(
        nodes_df.withColumnRenamed("node", "fingerprint"), 4
    )
    assert [
        row[-1]
        for row in collect_sorted(label_connected_components(nodes_df, edges_df))
    ] == connected_component_labels(fingerprints)
    assert 3 < len(set(connected_component_labels(fingerprints))) < 50


@given(
    st.sets(st.integers(0, 63), max_size=4),
    st.sampled_from([0, 10**5, 10**7, 10**9, 10**11]),
)
def test_block_masks_tolerate_four_bit_flips_at_any_corpus_size(bits, corpus_size):
    flipped_bits = sum(1 << bit for bit in bits)
    assert any(mask & flipped_bits == 0 for mask in simhash.block_masks(4, corpus_size))


def test_block_mask_width_grows_with_corpus_size():
    assert len(simhash.block_masks(4, 1000)) == 5
    assert {
        (mask & ALL_BITS).bit_count() for mask in simhash.block_masks(4, 10**11)
    } == {32}


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_keys(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    docs_df = create_documents_df(
        spark,
        [a, a, a, a, b, b, c, d, None, ""],
        [2, 2, 3, None, None, None, 2, 9, 5, 4],
    )
    docs_df = with_conflicting_columns(docs_df, "first", "component_id")
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert set(collect_sorted(deduplicated_df, "doc_id", "text")) == {
        (2, a),
        (None, b),
        (2, c),
        (9, d),
        (4, ""),
    }
    assert deduplicated_df.count() == 5


def test_empty_input_produces_no_groups(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
