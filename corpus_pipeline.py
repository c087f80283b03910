"""From raw documents to the token ids of a clean training corpus.

    spark-submit corpus_pipeline.py INPUT OUTPUT

INPUT is a directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import stages
from tallyhouse.llm.settings import read_table
from tallyhouse.session import build_session
from tallyhouse.workspace import scratch_scope, temporary_folder

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("language_id", stages.drop_unidentified),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("sentencepiece", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each stage's output to Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = temporary_folder(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder with the input tables")
    parser.add_argument(
        "output", help="a new folder for the kept documents and their token ids"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
