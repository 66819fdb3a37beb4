"""The command line: `python -m halfstar.llm <query> <data_dir> <out_dir>`."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getdoc, signature

from halfstar.llm import queries
from halfstar.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.warc_round_trip,
    queries.quality_verdicts,
    queries.simhash_near_duplicates,
    queries.embedding_near_duplicates,
    queries.repeated_passages,
    queries.secret_spans,
    queries.spelling_variants,
    queries.repaired_conversations,
    queries.document_languages,
    queries.token_counts,
    queries.source_mix,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, writing its result to `<out_dir>/result` and archives to `<out_dir>/files`."""
    parser = ArgumentParser(
        prog="halfstar.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    for query in QUERIES:
        query_parser = subparsers.add_parser(query.__name__, help=getdoc(query))
        query_parser.set_defaults(query=query)
        query_parser.add_argument(
            "data_dir", help="folder that holds the tables as <name>.parquet"
        )
        query_parser.add_argument("out_dir", help="new folder for the output")
    args = parser.parse_args(argv)

    writes_files = "out_dir" in signature(args.query).parameters
    options = {"out_dir": f"{args.out_dir}/files"} if writes_files else {}
    args.query(build_session(), args.data_dir, **options).write.parquet(
        f"{args.out_dir}/result"
    )


if __name__ == "__main__":
    main()
