"""Test the queries on the sample tables against reference computations and ground-truth labels."""

import math
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from zlib import crc32

import duckdb
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import queries, settings
from tests.comparison import assert_same_rows
from tests.llm.texts import ascii_words


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def per_document(spark, sample_dir):
    """Run a query, assert it returns one row per document, and join the result to the documents."""

    def run(query) -> pd.DataFrame:
        docs = table(sample_dir, "documents")
        result = query(spark, sample_dir).toArrow().to_pandas()
        assert sorted(result.doc_id) == sorted(docs.doc_id)
        return docs.merge(result).assign(
            checksum=[crc32(str(n).encode()) for n in docs.doc_id]
        )

    return run


def test_benchmark_leaks_finds_quoted_items_with_few_false_positives(
    per_document, sample_dir
):
    rows = per_document(queries.benchmark_leaks)
    items = table(sample_dir, "benchmark")
    quoted_ids = [
        {i for i, item in zip(items.item_id, items.text) if item in text}
        for text in rows.text
    ]
    assert all(
        expected <= set(actual) for expected, actual in zip(quoted_ids, rows.item_ids)
    )
    assert 0 < rows.contaminated.sum() <= 1.1 * sum(map(bool, quoted_ids))


def test_held_out_languages_are_identified(per_document):
    rows = per_document(queries.document_languages)
    assert (rows.held_out == (rows.checksum % 4 == 2)).all() and rows.score.between(
        0, 1
    ).all()
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.98


def test_shards_are_balanced_and_preserve_texts(per_document):
    rows = per_document(queries.shuffled_shards)
    assert sorted(rows.slot * 8 + rows.shard) == list(range(len(rows)))
    expected = [(len(text.encode()) + 1, crc32(text.encode())) for text in rows.text]
    assert list(zip(rows["size"], rows.text_crc32)) == expected


def test_language_model_counts_only_training_documents(per_document):
    rows = per_document(queries.language_model_scores)
    assert (rows.held_out == (rows.checksum % 5 == 1)).all()
    tokens = rows.text.map(lambda text: [*ascii_words(text), ""])
    counts = Counter(token for text in tokens[~rows.held_out] for token in text)
    total = counts.total() + 0.5 * (len(counts) + 1)
    assert set(rows.train_tokens) == {counts.total()}
    assert list(rows.n_known) == [
        sum(token in counts for token in text) for text in tokens
    ]
    base_scores = [
        sum(math.log10((counts[token] + 0.5) / total) for token in text)
        for text in tokens
    ]
    assert list(rows.base_score) == pytest.approx(base_scores, rel=1e-9)
    assert rows.score[rows.held_out].sum() > rows.base_score[rows.held_out].sum()


def test_archive_round_trip_preserves_every_page(spark, sample_dir, tmp_path):
    pages = table(sample_dir, "pages")
    duplicates = pages.head(4).assign(
        page_id=[-1, 10**9, -2, -3], html=[*pages.html[:2], None, ""]
    )
    pages = pd.concat([pages, duplicates])
    pages.to_parquet(tmp_path / "pages.parquet", index=False)
    payloads = dict(
        zip(pages.page_id, (html.encode() for html in pages.html.fillna("")))
    )
    max_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = [
        (page_id, len(payload), b32encode(sha1(payload).digest()).decode())
        + (
            ("response", None)
            if max_ids[payload] == page_id
            else ("revisit", max_ids[payload])
        )
        for page_id, payload in sorted(payloads.items())
    ]
    result_df = queries.archived_pages(spark, str(tmp_path))
    assert sorted(row[:5] for row in result_df.collect()) == expected
    assert dict(result_df.dtypes)["payload_bytes"] == "bigint"


def test_identical_texts_share_fingerprint_and_component(per_document):
    rows = per_document(queries.simhash_duplicates)
    assert rows.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (
        rows.groupby("text")[["fingerprint", "component_id"]].nunique().max(axis=None)
        == 1
    )
    assert (
        rows.groupby("component_id").doc_id.transform("min") == rows.component_id
    ).all()


def test_tokenizer_round_trip_preserves_every_document(per_document):
    rows = per_document(queries.piece_round_trip)
    assert rows.round_trip.all() and (rows.n_tokens == rows.ids.map(len)).all()


def test_toxicity_predictions_agree_with_held_out_labels(spark, sample_dir, tmp_path):
    labels = table(sample_dir, "labels")
    held_out = labels.doc_id % 4 == 0
    labels[~held_out].to_parquet(tmp_path / "labels.parquet", index=False)
    table(sample_dir, "documents").to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    predictions = (
        queries.toxicity_scores(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .toxic
    )
    flagged = predictions[labels.doc_id[held_out]].to_numpy()
    toxic = labels.toxic[held_out].to_numpy() == 1
    assert flagged[~toxic].mean() < 0.03 and flagged[toxic].mean() >= 0.5


def test_url_verdicts_use_longest_matching_rule_or_fall_back_to_model(
    spark, sample_dir
):
    pages = table(sample_dir, "pages")
    rules = settings.URL_RULES
    verdicts = pages.merge(queries.url_verdicts(spark, sample_dir).toPandas())
    assert len(verdicts) == len(pages)
    for page in verdicts.itertuples():
        assert f"://{page.host}{page.path}" in page.url.lower()
        matching_rules = (rule for rule in rules if f".{rule}" in page.host + page.path)
        rule, model_verdict = (
            max(matching_rules, key=len, default=None),
            ["allow", "block"][page.p_block > 0.5],
        )
        assert (page.rule, page.verdict) == (rule, rules.get(rule, model_verdict))
    is_spam = verdicts.host.str.contains("casino|pills|bets|adult|spam|ads-")
    assert (verdicts.p_block[is_spam] > 0.5).mean() > 0.9 and (
        verdicts.p_block[~is_spam] > 0.5
    ).mean() < 0.05


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.filter_interactions, queries.FILTER_INTERACTIONS_SQL),
        (queries.phrase_collocations, queries.PHRASE_COLLOCATIONS_SQL),
    ],
    ids=["filters", "collocations"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        result_df = query(spark, sample_dir)
        spark_types = {"VARCHAR": "string", "INTEGER": "int", "BIGINT": "bigint"}
        assert result_df.columns == expected.columns
        assert [dtype for _, dtype in result_df.dtypes] == [
            spark_types[str(dtype)] for dtype in expected.types
        ]
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_token_counts_match_sentencepiece(per_document):
    rows = per_document(queries.document_token_counts)
    tokenizer = SentencePieceProcessor(model_file=settings.tokenizer_path())
    assert list(rows.n_tokens) == list(map(len, tokenizer.encode(list(rows.text))))
    assert list(rows.n_bytes) == [len(text.encode()) for text in rows.text]
    assert list(rows.over_limit) == list(rows.n_tokens > 4096) and rows.over_limit.any()
