"""Run one training-data query over a folder of tables and save its whole result."""

import argparse
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.runtime.session import build_session

QUERIES = (
    queries.language_model_scores,
    queries.secret_spans,
    queries.simhash_components,
    queries.archived_pages,
    queries.document_shards,
    queries.toxicity_scores,
    queries.nearest_embeddings,
    queries.piece_encodings,
    queries.contaminated_documents,
    queries.url_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="a folder of <table>.parquet"
        )
        subparser.add_argument("--output", required=True, help="a new Parquet table")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
