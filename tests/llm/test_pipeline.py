from base64 import b64encode
from random import Random

import pytest

import corpus_pipeline
from tallyhouse.llm import stages
from tests.building import collect_sorted
from tests.llm.texts import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
ITEM = generate_text(1234, 30)


def write_input(
    spark, folder, docs: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    output_columns = [
        "p_toxic",
        "score",
        "lang_pred",
        "fingerprint",
        "leaks",
        "decoded",
        "ids",
    ]
    tables = {
        "documents": with_conflicting_columns(
            spark.createDataFrame(docs, DOCUMENTS_SCHEMA), *output_columns
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_pipeline_applies_all_filters_and_keeps_clean_documents(spark, tmp_path):
    clean = [(n, generate_text(n, 80), "aa") for n in range(40)]
    clean += [(n, generate_text(n, 80, "sch ung ei keit"), "bb") for n in range(40, 60)]
    clean += [(60, generate_text(60, 120_000), "aa"), (61, generate_text(61, 80), None)]
    # "grobnitz" is a synthetic placeholder for an insult.
    toxic = [(n, f"{generate_text(n, 80)} grobnitz", "aa") for n in range(100, 115)]
    unidentified = [
        (200, None, "aa"),
        (201, "", None),
        (202, "12 34", "aa"),
        (203, "Съешь ещё", None),
    ]
    duplicates = [(300, clean[0][1].upper(), "aa"), (None, clean[1][1], None), clean[2]]
    contaminated = [(400, f"{generate_text(400, 50)} {ITEM}", "aa")]
    labels = [(n, n % 2, 0) for n in range(50)] + [
        (n, None, 1) for n in range(100, 110)
    ]
    docs = clean + toxic + unidentified + duplicates + contaminated

    result_df = corpus_pipeline.run(
        spark, write_input(spark, tmp_path, docs, labels, [(1, ITEM)])
    )
    assert collect_sorted(result_df, "doc_id", "text", "lang") == clean
    assert set(
        collect_sorted(result_df, "p_toxic", "score", "leaks", "decoded", "row")
    ) == {("own",) * 5}
    assert result_df.filter(
        "round_trip AND n_tokens = size(ids) AND n_tokens >= 80"
    ).count() == len(clean)


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(spark):
    docs_df = spark.createDataFrame(
        [(1, "kalo", None), (2, "42", None), (3, None, None)], DOCUMENTS_SCHEMA
    )
    assert collect_sorted(stages.drop_unidentified(spark, docs_df, ""), "doc_id") == [
        (1,)
    ]


def test_language_filter_drops_noise_and_excluded_or_unknown_languages(spark):
    rows = [(n, generate_text(n, 80), "aa") for n in range(30)]
    rows += [(n, generate_text(n, 80, "sch ung ei keit"), "bb") for n in range(30, 60)]
    rows += [
        (60, generate_text(60, 20), None),
        (61, "Watoto wanacheza mpira kila jioni", None),
    ]
    # Synthetic noise: base64-encoded random bytes.
    rows += [
        (n, b64encode(Random(n).randbytes(n)).decode(), None) for n in range(62, 100)
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    for languages, expected_ids in ((), range(61)), (["aa"], [*range(30), 60]):
        filtered_df = stages.drop_unidentified(spark, docs_df, "", languages)
        assert collect_sorted(filtered_df, "doc_id") == [
            (doc_id,) for doc_id in expected_ids
        ]


def test_cli_requires_input_and_output_directories(monkeypatch):
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", "input"])
    with pytest.raises(SystemExit):
        corpus_pipeline.main()
