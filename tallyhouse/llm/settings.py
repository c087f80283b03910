"""Table readers, thresholds and models shared by the queries and pipeline stages."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.llm import pieces, toxicity, urls

MAX_TOXICITY = 0.5
MIN_LANGUAGE_SCORE = 0.3
# Unseen texts in a training language score above 0.75, a held-out language below 0.65, and noise
# below 0.2.
MIN_FAMILIARITY = 0.65
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TOKENIZER_FILE = "piece_bpe_32k.model"
URL_RULES = {
    "net/": urls.BLOCK,
    "example.net/en/": urls.ALLOW,
    "example.com/de/": urls.BLOCK,
    "org/fr/": urls.ALLOW,
}
CONTEXT_TOKENS = 4096
MIN_PHRASE_COUNT = 10
COLLOCATIONS_PER_LANGUAGE = 2000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_classifier(
    docs: DataFrame, labels: DataFrame
) -> toxicity.ClassifierChain:
    """Train a classifier chain on ``labels`` that predicts low quality, then toxicity."""
    targets = labels.select(
        "doc_id", (col("quality") == 0).alias("low_quality"), "toxic"
    )
    return toxicity.train_classifier_chain(docs, targets, ["low_quality", "toxic"])


def tokenizer_path(model_file: str | None = None) -> str:
    """Return ``model_file``, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def load_tokenizer(model_file: str | None = None) -> pieces.Tokenizer:
    return pieces.Tokenizer(pieces.read_vocabulary(tokenizer_path(model_file)))
