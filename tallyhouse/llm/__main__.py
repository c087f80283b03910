"""Run a single corpus operator with its production settings and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import queries, warc
from tallyhouse.session import build_session

_QUERIES = (
    queries.benchmark_leaks,
    queries.document_languages,
    queries.shuffled_shards,
    queries.language_model_scores,
    queries.archived_pages,
    queries.embedding_duplicates,
    queries.simhash_duplicates,
    queries.piece_round_trip,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.filter_interactions,
    queries.document_token_counts,
    queries.phrase_collocations,
)
_OPTIONS = {
    queries.language_model_scores: ("--order", int, "the words in an n-gram"),
    queries.url_verdicts: ("--labelled", str, "a Parquet table of url and blocked"),
    queries.document_token_counts: ("--model-file", str, "a .model or .json tokenizer"),
}


def seekable_archives(spark: SparkSession, pattern: str, folder: str) -> DataFrame:
    """Recompress gzipped WARC files per record and list each with its index and any error."""
    return warc.normalise_archives(warc.list_archives(spark, pattern), folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    args_by_job = dict.fromkeys(
        _QUERIES, {"data_dir": "the folder with the input tables"}
    )
    args_by_job[seekable_archives] = {
        "pattern": "the archives to read, such as 'crawl/*.warc.gz'",
        "folder": "the folder for the rewritten archives and their indexes",
    }
    for job, job_args in args_by_job.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, help_text in {
            **job_args,
            "output": "a new folder for the result",
        }.items():
            subparser.add_argument(name, help=help_text)
        if job in _OPTIONS:
            flag, arg_type, help_text = _OPTIONS[job]
            subparser.add_argument(
                flag, type=arg_type, default=argparse.SUPPRESS, help=help_text
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("output")
    spark = SparkSession.getActiveSession() or build_session(job.__name__)
    result_df = job(spark, **args)
    result_df.write.parquet(output_path)
    if job is seekable_archives and (
        num_corrupt := result_df.filter("error IS NOT NULL").count()
    ):
        raise SystemExit(
            f"{num_corrupt} archives are damaged; {output_path} says what is lost"
        )


if __name__ == "__main__":
    main()
