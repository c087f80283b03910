"""Helpers for building small test corpora. All texts are synthetic."""

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS ",
    "ÀÉ İß ǅ non\u00a0breaking\u2003spaces\x1c\x85 and \x00 nul",
    "表意文字 と かな \U0001f48a e\u0301 \u2581marker \ufffd",
    "12 345 ?!",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po da ve"
) -> str:
    rng = Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_ASCII_LOWER))


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    rows = list(zip(ids or range(len(texts)), texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add constant columns to test for column name collisions.

    Includes names that operators use internally, a name that needs escaping, and ``extra_names``.
    """
    default_names = [
        "id",
        "key",
        "row",
        "count",
        "node",
        "content",
        "_salt",
        "col",
        "a.b `c`",
    ]
    return df.select(
        "*", *(lit("own").alias(name) for name in [*default_names, *extra_names])
    )
