"""Pipeline stages from raw documents to token IDs, each taking ``(spark, docs, data_dir)``.

Filter stages return the retained rows with all columns unchanged, regardless of column names.
Models are trained on the stage's own input, and texts are never truncated. A text whose score
equals a threshold is kept. Empty input produces empty output.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, size, struct

from tallyhouse.llm import (
    decontamination,
    language,
    pieces,
    settings,
    simhash,
    toxicity,
)
from tallyhouse.llm.settings import read_table


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct, so that result columns cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a classifier chain trained on the ``labels`` table.

    Null and empty texts are kept, and nothing is dropped if no document is labelled toxic.
    Duplicate rows are kept or dropped together.
    """
    chain = settings.train_toxicity_classifier(
        docs, read_table(spark, data_dir, "labels")
    )
    scored_df = toxicity.classify(_wrap_row_in_struct(docs), chain)
    return scored_df.filter(col("p_toxic") <= settings.MAX_TOXICITY).select("row.*")


def drop_unidentified(
    spark: SparkSession, docs: DataFrame, data_dir: str, languages: Collection[str] = ()
) -> DataFrame:
    """Keep texts identified as one of ``languages`` (default: any language in the ``lang`` column).

    Drops null texts, texts without letters, noise, and texts in a language absent from ``lang``.
    A row is filtered on its predicted language, not its own ``lang``, which may be null. If no row
    has a language label and none is requested, all texts containing a letter are kept. Duplicate
    rows are kept or dropped together.
    """
    model = language.train_identifier(docs)
    if not (model.languages or languages):
        return docs.filter(col("text").rlike(r"\p{L}"))
    return (
        language.identify_languages(_wrap_row_in_struct(docs), model)
        .filter(col("lang_pred").isin(*(languages or model.languages)))
        .filter(col("score") >= settings.MIN_LANGUAGE_SCORE)
        .filter(col("familiarity") >= settings.MIN_FAMILIARITY)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest ID in each near-duplicate group.

    Null and empty texts form a single group. Duplicate rows always fall in the same group.
    """
    return simhash.drop_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts containing both the question and the answer of an item in the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    leaks_df = decontamination.find_leaks(
        _wrap_row_in_struct(docs), read_table(spark, data_dir, "benchmark")
    )
    return leaks_df.filter(size("leaks") == 0).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``round_trip`` (whether the IDs decode back to the text).

    All rows are preserved. A null text has null ``ids`` and zero tokens. Existing columns with
    these names are replaced.
    """
    wrapped_df = _wrap_row_in_struct(docs.drop("ids", "n_tokens", "round_trip"))
    encoded_df = pieces.encode_and_verify(wrapped_df, settings.load_tokenizer())
    n_tokens = coalesce(array_size("ids"), lit(0)).alias("n_tokens")
    return encoded_df.select("row.*", "ids", n_tokens, "round_trip")
