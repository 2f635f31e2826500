"""Run one corpus query and write its result: ``python -m songlab.llm QUERY DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from songlab.llm import queries
from songlab.session import start_session
from songlab.sources.tables import OutputFolder

QUERIES = {
    query.__name__: query
    for query in (
        queries.deduplicated_lines,
        queries.near_duplicates,
        queries.benchmark_overlap,
        queries.quality_scores,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.document_secrets,
        queries.document_licenses,
        queries.url_verdicts,
        queries.source_mix,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result to a table of the same name."""
    parser = argparse.ArgumentParser(
        prog="python -m songlab.llm", description=main.__doc__
    )
    parser.add_argument(
        "query", choices=list(QUERIES), metavar="query", help="one of: %(choices)s"
    )
    parser.add_argument(
        "data_dir", help="folder with the corpus's tables, each <table>.parquet"
    )
    parser.add_argument("output", help="folder for the result")
    parser.add_argument(
        "--replace", action="store_true", help="set an existing result aside"
    )
    args = parser.parse_args(argv)
    spark = start_session(f"songlab {args.query}")
    output_folder = OutputFolder(spark, args.output, replace=args.replace)
    output_folder.write(args.query, QUERIES[args.query](spark, args.data_dir))


if __name__ == "__main__":
    main()
