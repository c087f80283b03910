import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.batches import iter_chunk_slices
from tallyhouse.llm.fitting import minimise_lbfgs, sample_per_class
from tallyhouse.llm.groups import UnionFind
from tallyhouse.llm.words import Characters, Tokens, TokenizedTexts
from tests.building import collect_sorted
from tests.llm.texts import ascii_words


@given(
    st.lists(
        st.none() | st.text("aZ@[é \t\n\r\x0b\x0c\x1c\x00", max_size=12), min_size=1
    )
)
def test_tokens_are_split_on_ascii_whitespace(texts):
    tokens = Tokens.of(pa.array(["skipped", *texts], pa.string())[1:])
    words = tokens.data.tobytes().decode().split(" ")
    actual = [
        words[start:end] for start, end in zip(tokens.offsets, tokens.offsets[1:])
    ]
    assert actual == list(map(ascii_words, texts))


def test_word_hashes_ignore_case_punctuation_and_chunk_position():
    def tokenize(*texts):
        return TokenizedTexts(Characters.of(pa.array(texts, pa.binary())))

    clean = tokenize("été 42 東 京")
    noisy = tokenize(None, b"\xff", "«ÉTÉ», 42東京!")
    assert noisy.offsets.tolist() == [0, 0, 0, 4]
    assert noisy.hashes().tolist() == clean.hashes().tolist()
    assert len(set(clean.hashes())) == 4
    assert noisy.span(2, 0, 3) == (1, 11)
    assert tokenize("ét").hashes()[0] == clean.hashes(stem=2)[0]


def test_chunking_does_not_split_values():
    values = pa.array(["ab", None, "c", "far too long", "d", "", "", ""])
    bounds = [
        (chunk.start, chunk.stop) for chunk in iter_chunk_slices(values, size=3, rows=3)
    ]
    assert bounds == [(0, 3), (3, 4), (4, 7), (7, 8)]


def test_union_find_merges_shuffled_chain_into_one_component():
    order = np.random.default_rng(0).permutation(500)
    union_find = UnionFind(np.arange(501) * 2)
    union_find.link(order[:-1], order[1:])
    assert union_find.roots().tolist() == [0] * 500 + [1000]
    assert len(union_find.edges()[0]) == 499


def test_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 0 WHEN id > 9 THEN 1 END AS c"
    )
    sample_a, sample_b = (
        collect_sorted(sample_per_class(df.repartition(n), "c", df.id, 20))
        for n in (1, 3)
    )
    assert sample_a == sample_b
    assert [row[0] for row in sample_a] == [0] * 3 + [1] * 20


def test_lbfgs_converges_on_ill_conditioned_quadratic():
    curvature = np.geomspace(0.01, 100, 8)
    target = np.arange(8.0)
    solution = minimise_lbfgs(
        lambda x: (curvature @ (x - target) ** 2, 2 * curvature * (x - target)),
        8,
        200,
        0,
    )
    assert np.allclose(solution, target, atol=1e-5)
