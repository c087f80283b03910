import math

import numpy as np
import pytest

from tallyhouse.llm import embeddings, queries
from tallyhouse.llm.embeddings import PivotIndexConfig, near_duplicate_vectors
from tests.building import collect_sorted
from tests.llm.texts import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def search(spark, vectors, labels, **options) -> list[tuple]:
    vectors_df = spark.createDataFrame(
        list(zip(range(len(vectors)), vectors.tolist(), labels)), SCHEMA
    )
    return collect_sorted(near_duplicate_vectors(vectors_df, within="label", **options))


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(2000, 64)))
    neighbours = [
        make_vectors_at_cosine(centres[:1000], 0.9801, rng),
        make_vectors_at_cosine(centres[1000:], 0.9799, rng),
    ]
    n_links = np.array(
        [row[1] for row in search(spark, np.vstack([centres, *neighbours]), [0] * 4000)]
    )
    assert n_links.max() == 1 and n_links[:1000].mean() >= 0.98
    assert not n_links[1000:2000].any()


def test_index_stays_selective_for_anisotropic_vectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    fitted = []
    original_fit = embeddings.fit_pivots
    monkeypatch.setattr(
        embeddings,
        "fit_pivots",
        lambda *args: fitted.append(original_fit(*args)) or fitted[0],
    )
    # These vectors have a pairwise cosine similarity of about 0.9.
    base_vectors = make_vectors_at_cosine(
        np.tile(np.eye(1, 64), (10_000, 1)), math.sqrt(0.9), rng
    )
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors[:1000], 0.9801, rng)]
    )
    n_links = np.array([row[1] for row in search(spark, vectors, [0] * len(vectors))])
    posting_list_sizes = np.bincount(
        fitted[0].signatures(vectors)[:, : fitted[0].posted].ravel()
    )
    recall = n_links[:1000].mean()
    comparison_ratio = (posting_list_sizes**2).sum() / len(vectors) ** 2
    assert n_links.max() == 1 and recall >= 0.93 and comparison_ratio < 0.1


def test_query_keeps_lowest_vec_id_per_component(spark, tmp_path):
    rows = [
        (3, [1.0, 0.0], 0),
        (2, [1.0, 0.15], 0),
        (1, [1.0, 0.3], 0),
        (0, [1.0, 0.0], 1),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = queries.embedding_duplicates(spark, str(tmp_path))
    assert collect_sorted(result_df, "vec_id", "n_links", "component_id", "kept") == [
        (0, 0, 0, True),
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
    ]


@pytest.mark.parametrize("part_rows", [16, 768], ids=["tiled", "whole"])
def test_dense_cluster_and_chain_match_all_pairs_comparison(spark, part_rows):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(200, 24)))
    cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 120, axis=0), 0.99, rng
    )
    chain = [base_vectors[1:2]]
    for _ in range(25):
        chain.append(make_vectors_at_cosine(chain[-1], 0.985, rng))
    vectors = np.vstack([base_vectors, cluster, cluster[:30], 3 * cluster[:5], *chain])
    labels = np.where(np.arange(len(vectors)) % 50 == 49, 1, 0)

    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = np.arange(len(vectors))
    for _ in range(40):
        component_ids = np.where(adjacency, component_ids, len(vectors)).min(axis=1)
    expected = list(zip(range(len(vectors)), adjacency.sum(axis=1) - 1, component_ids))
    assert (
        search(
            spark, vectors, labels.tolist(), index=PivotIndexConfig(part_rows=part_rows)
        )
        == expected
    )


def test_invalid_vectors_have_no_links_and_null_or_duplicate_keys_are_preserved(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    expected = [(vec_id, 0, vec_id) for vec_id in range(14)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 0)]
    expected += [(20, 0, 20), (21, 0, 21), (22, 0, 22)]
    rows += [
        (31, [1e300, 2e300], 0),
        (30, [1e-300, 2e-300], 0),
        (30, [1e-300, 2e-300], 0),
        (None, [1.0, 2.0], 0),
    ]
    expected = [(None, 3, 30), *expected, (30, 3, 30), (30, 3, 30), (31, 3, 30)]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "block", "vector", "n_links"
    )
    assert (
        collect_sorted(near_duplicate_vectors(vectors_df, within="label")) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
