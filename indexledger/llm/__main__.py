"""Run one corpus operator on a data directory, and show or save its per-document report."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from indexledger.llm import queries
from indexledger.session import build_session

REPORTS = (
    queries.archived_pages,
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.document_likelihoods,
    queries.shared_lines,
    queries.repeated_substrings,
    queries.near_duplicates,
    queries.benchmark_overlaps,
    queries.packed_sequences,
    queries.mixed_shards,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one report. Exceptions propagate, so the process exits non-zero on failure."""
    parser = ArgumentParser(prog="indexledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.partition("\n")[0]
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument("--save", help="write the report here as Parquet")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    result = args.report(spark or build_session(), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
