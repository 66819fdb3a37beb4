"""CLI entry point: run `python -m halfstar <command>`, or pass the same args to `spark-submit`."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from functools import partial
from inspect import getdoc, signature

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.analysis import AnalysisSettings, run_analysis
from halfstar.plans.bias_models import load_bias_model
from halfstar.plans.focus import Focus
from halfstar.plans.ingest import ingest_and_split
from halfstar.plans.report import publish_report
from halfstar.queries import all_queries
from halfstar.session import build_session
from halfstar.sources.files import file_fingerprint
from halfstar.sources.store import Store
from halfstar.sources.streams import read_file_stream
from halfstar.sources.tables import read_table
from halfstar.streaming import ratings, scoring

STREAM_JOBS = {
    "ingest": ratings.RatingIngest,
    "latest-ratings": ratings.LatestRatings,
    "rating-distribution": ratings.RatingDistribution,
    "movie-stats": ratings.MovieStats,
    "genre-trend": ratings.GenreTrend,
    "predict": scoring.RequestScorer,
    "error-monitor": scoring.ErrorMonitor,
}

# Loaders for streaming job inputs. Each reads the path given by the CLI option of the same name.
STREAM_INPUTS = {
    "movies": partial(read_table, name="movies"),
    "history": partial(read_table, name="ratings"),
    "model": load_bias_model,
}

SHOWN_ROWS = 30
SHOWN_CHARACTERS = 60


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a ratings file and movie catalogue into train, test and validation tables."""
    snapshot = ingest_and_split(spark, args.ratings, args.movies, args.out_dir)
    return snapshot.row_counts(snapshot.table_names)


def _build_analysis_settings(args: Namespace) -> AnalysisSettings:
    focus = None if args.choose_focus else Focus(tuple(args.genres), args.year)
    return AnalysisSettings(forest_fraction=args.forest_fraction, focus=focus)


def _analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume the full analysis of a ratings file and movie catalogue."""
    return run_analysis(
        spark, args.ratings, args.movies, args.out_dir, _build_analysis_settings(args)
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the report tables for a ratings file and movie catalogue."""
    report = publish_report(
        spark,
        args.ratings,
        args.movies,
        args.out_dir,
        _build_analysis_settings(args),
        args.analysis_dir,
    )
    return report.row_counts(report.table_names)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one named query on a folder of Parquet tables."""
    options = {"out_dir": args.out_dir} if args.out_dir else {}
    result = all_queries()[args.name](spark, args.data_dir, **options)
    if not args.save:
        return result
    result.write.parquet(args.save)
    return spark.read.schema(result.schema).parquet(args.save)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a streaming job that reads from a landing folder."""
    inputs = {
        name: STREAM_INPUTS[name](spark, getattr(args, name))
        for name in _get_required_inputs(args.job)
    }
    if args.history:
        inputs["history_id"] = file_fingerprint(spark, args.history)
    job = STREAM_JOBS[args.job](spark, args.out_dir, **inputs)
    stream_df = read_file_stream(
        spark, args.landing_dir, job.READS, args.files_per_batch
    )
    if args.every:
        job.start(stream_df, args.every).awaitTermination()
        return job.read()
    return job.drain(stream_df)


def _print_paths(spark: SparkSession, args: Namespace) -> None:
    """Print the paths of an output folder's current tables, for use by external tools."""
    snapshot = Store(spark, args.out_dir).latest()
    paths = (
        {"superseded": snapshot.superseded_paths()}
        if args.superseded
        else snapshot.current_paths()
    )
    for name in sorted(paths):
        for path in paths[name]:
            print(f"{name}\t{path}")


def _get_required_inputs(job: str) -> list[str]:
    return [
        name for name in STREAM_INPUTS if name in signature(STREAM_JOBS[job]).parameters
    ]


def _get_argument_error(args: Namespace) -> str | None:
    """Return an error message if the combination of arguments is invalid, otherwise None."""
    if args.command == "query" and args.out_dir:
        if "out_dir" not in signature(all_queries()[args.name]).parameters:
            return f"{args.name} stores nothing; use --save to keep its result"
    if args.command == "stream":
        if _get_required_inputs(args.job) != [
            name for name in STREAM_INPUTS if getattr(args, name)
        ]:
            required_flags = " and ".join(
                f"--{name}" for name in _get_required_inputs(args.job)
            )
            return f"{args.job} takes {required_flags or 'no other input'}"
    return None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="halfstar", description="Analyse and predict movie ratings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    paths_parser = subparsers.add_parser("paths", help=getdoc(_print_paths))
    paths_parser.add_argument("out_dir", help="folder that a job or query published to")
    paths_parser.add_argument(
        "--superseded", action="store_true", help="print the unused folders instead"
    )

    query_parser = subparsers.add_parser("query", help=getdoc(_query))
    query_parser.set_defaults(run=_query)
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query_parser.add_argument(
        "data_dir", help="folder that holds the tables as <name>.parquet"
    )
    query_parser.add_argument(
        "--out-dir", help="folder for the tables that the query stores"
    )
    query_parser.add_argument(
        "--save", help="new folder to write the whole result to, as Parquet"
    )

    stream_parser = subparsers.add_parser("stream", help=getdoc(_stream))
    stream_parser.set_defaults(run=_stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument("landing_dir", help="folder in which the files arrive")
    stream_parser.add_argument(
        "out_dir", help="folder for the job's tables and checkpoint"
    )
    stream_parser.add_argument("--movies", help="the catalogue, as Parquet")
    stream_parser.add_argument(
        "--history", help="the stored ratings to start from, as Parquet"
    )
    stream_parser.add_argument(
        "--model", help="the --out-dir of the query store_bias_model"
    )
    stream_parser.add_argument(
        "--every", help='keep polling at an interval such as "1 minute"'
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files to take at once"
    )

    for name, handler in (
        ("ingest", _ingest),
        ("analyse", _analyse),
        ("report", _report),
    ):
        job_parser = subparsers.add_parser(name, help=getdoc(handler))
        job_parser.set_defaults(run=handler)
        job_parser.add_argument(
            "ratings", help="text file or folder: user_id::movie_id::rating::rated_at"
        )
        job_parser.add_argument(
            "movies", help="text file or folder: movie_id::title::genres"
        )
        job_parser.add_argument("out_dir", help="folder to publish to")
        if handler is not _ingest:
            job_parser.add_argument(
                "--forest-fraction",
                type=float,
                default=AnalysisSettings.forest_fraction,
                help="share of the training rows for the final forest (default: %(default)s)",
            )
            job_parser.add_argument(
                "--genres", nargs="+", default=Focus.genres, help="genres to model"
            )
            job_parser.add_argument(
                "--year", type=int, default=Focus.year, help="release year to study"
            )
            job_parser.add_argument(
                "--choose-focus",
                action="store_true",
                help="take the most-rated genres and release year instead",
            )
        if handler is _report:
            job_parser.add_argument(
                "--analysis-dir", help="folder of an analysis whose stages to reuse"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name}: {getdoc(query)}")
        return
    if args.command == "paths":
        _print_paths(build_session(), args)
        return
    if error := _get_argument_error(args):
        parser.error(error)

    result = args.run(build_session(), args)
    sort_column = "place" if "place" in result.columns else result.columns[0]
    result.orderBy(sort_column).show(SHOWN_ROWS, truncate=SHOWN_CHARACTERS)
