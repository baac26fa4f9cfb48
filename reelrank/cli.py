"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans import (
    baselines,
    catalog,
    charts,
    content,
    full_runs,
    maintenance,
    neighborhood,
    ratings,
    recommendations,
    streams,
    training,
    vectors,
)
from reelrank.session import build_session
from reelrank.sources import ingest
from reelrank.sources.store import load_or_build_table

JOB_MODULES = (
    charts,
    catalog,
    vectors,
    content,
    ratings,
    baselines,
    neighborhood,
    training,
    recommendations,
    maintenance,
)

FOLDER_DESCRIPTIONS = {
    "data": "the input tables",
    "release": "deliveries of line-based rating files",
    "export": "catalog and credits files",
    "source": "a release or an export",
    "inbox": "where files arrive",
    "output": "where results are stored; a rerun finishes what is missing there",
}

LOADERS = {
    "ratings-csv": ingest.load_ratings_csv,
    "movies-csv": ingest.load_movies_csv,
    "dat-release": ingest.load_dat_release,
    "catalog-csv": ingest.load_catalog_csv,
    "credits-csv": ingest.load_credits_csv,
}


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs whose only required parameters are ``spark`` and ``data_dir``, keyed by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            if [param.name for param in parameters if param.default is param.empty] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return jobs


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one job."""
    job = partial(get_table_jobs()[args.job], spark, args.data)
    job_params = inspect.signature(job).parameters
    if args.model:
        if "model_dir" not in job_params:
            raise SystemExit(f"{args.job} takes no --model.")
        job = partial(job, model_dir=args.model)
    if not args.output:
        return job()
    return (
        job(output_dir=args.output)
        if "output_dir" in job_params
        else load_or_build_table(spark, args.output, job)
    )


def _run_similar(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the movies most like the given titles."""
    return content.similar_to_titles(
        spark, args.data, args.titles, args.by, args.output
    )


def _run_try_user(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Recommend to a new user from the given ratings."""
    return recommendations.recommend_for_inline_user(
        spark, args.data, dict(args.ratings), also_predict=args.predict
    )


def _run_collaborative(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune, test and refit the rating model, and recommend."""
    return full_runs.run_collaborative(spark, args.data, args.release, args.output)


def _run_content(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the charts and the similar-movie lists from an export."""
    return full_runs.run_content(spark, args.data, args.export, args.output)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load delivered files into a typed table and a quarantine."""
    return LOADERS[args.kind](spark, args.source, args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table current from arriving files."""
    job, stream = streams.open_stream(
        spark, args.name, args.data, args.inbox, args.output
    )
    if args.every:
        job.start(stream, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream)
    return job.result()


def _parse_rating(text: str) -> tuple[int, float]:
    item_id, rating = text.split("=")
    return int(item_id), float(rating)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelrank", description="Movie recommendations on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--show", type=int, default=25, metavar="ROWS", help="result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        command.set_defaults(handler=handler)
        for folder in folders:
            command.add_argument(
                f"--{folder}",
                required=True,
                metavar="FOLDER",
                help=FOLDER_DESCRIPTIONS[folder],
            )
        return command

    jobs = get_table_jobs()
    run_parser = add_command("run", _run_job, "data")
    summaries = (
        f"{name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    run_parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="\n".join(summaries)
    )
    run_parser.add_argument(
        "--output", metavar="FOLDER", help=FOLDER_DESCRIPTIONS["output"]
    )
    run_parser.add_argument(
        "--model",
        metavar="FOLDER",
        help="a rating model to reuse; it is fitted there if missing",
    )

    similar_parser = add_command("similar", _run_similar, "data")
    similar_parser.add_argument("titles", nargs="+")
    similar_parser.add_argument(
        "--by", choices=["overview", "metadata"], default="overview"
    )
    similar_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="stored lists to answer from; built there if missing",
    )

    try_user_parser = add_command("try-user", _run_try_user, "data")
    try_user_parser.add_argument(
        "ratings", nargs="+", type=_parse_rating, metavar="MOVIE=RATING"
    )
    try_user_parser.add_argument(
        "--predict",
        nargs="+",
        type=int,
        default=(),
        metavar="MOVIE",
        help="also report these",
    )

    add_command("collaborative", _run_collaborative, "data", "release", "output")
    add_command("content", _run_content, "data", "export", "output")
    add_command("load", _run_load, "source", "output").add_argument(
        "kind", choices=LOADERS
    )

    stream_parser = add_command("stream", _run_stream, "data", "inbox", "output")
    stream_parser.add_argument("name", choices=streams.SOURCES)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '1 minute', instead of catching up",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    args.handler(build_session(args.master), args).show(args.show, truncate=60)
