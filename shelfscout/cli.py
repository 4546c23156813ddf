"""Command-line interface. See ``python -m shelfscout --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfscout.bounded import create_local_dataframe
from shelfscout.encoders import HashingEncoder, SentenceModelEncoder, TokenVectorEncoder
from shelfscout.model import APPROXIMATE, EXACT
from shelfscout.operators.indexing import compact_index
from shelfscout.operators.ingest import RawDataset
from shelfscout.operators.neighbours import TOP_K
from shelfscout.plans import (
    approximate,
    builds,
    catalog,
    encoding,
    evaluation,
    indexing,
    ingest,
    search,
    serving,
    streams,
    tuning,
)
from shelfscout.releases import Releases
from shelfscout.session import get_spark
from shelfscout.sources.delivery import read_feed_lines
from shelfscout.sources.index import BASE, TUNED
from shelfscout.sources.tables import SCHEMAS

_JOB_MODULES = (
    builds,
    serving,
    ingest,
    catalog,
    encoding,
    indexing,
    search,
    approximate,
    evaluation,
    tuning,
    streams,
)


def main(argv: Sequence[str] | None = None) -> None:
    _execute(_build_parser(), argv)


def run_jobs(
    program: str,
    description: str,
    jobs: Sequence[Callable],
    argv: Sequence[str] | None = None,
) -> None:
    """Run a CLI that only lists and runs the given jobs. Each job takes a SparkSession and a table directory."""
    parser = argparse.ArgumentParser(program, description=description)
    _add_job_commands(
        parser.add_subparsers(dest="command", required=True),
        {job.__name__: job for job in jobs},
    )
    _execute(parser, argv)


def _execute(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfscout").setLevel(logging.INFO)
    if options.command == "jobs":
        print(
            "\n".join(
                f"{name:28}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in options.jobs.items()
            )
        )
        return
    try:
        result_df = options.action(get_spark(options.master), options)
        if options.save:
            result_df.write.parquet(options.save)
        else:
            result_df.show(options.show, truncate=80)
    except (
        AnalysisException,
        FileNotFoundError,
        FileExistsError,
        LookupError,
        ValueError,
    ) as error:
        parser.exit(1, f"shelfscout: {error}\n")


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``shelfscout.plans``, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
        if "data_dir" in inspect.signature(job).parameters
    }


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    raw_dataset = RawDataset(read_feed_lines(spark, options.files))
    return raw_dataset.account(
        raw_dataset.store(options.tables, options.multiline)
    ).drop("file_id")


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.sentence_model:
        encoder = SentenceModelEncoder(spark, options.sentence_model)
    elif options.token_vectors:
        encoder = TokenVectorEncoder.from_table(
            spark.read.parquet(options.token_vectors)
        )
    else:
        encoder = HashingEncoder()
    return builds.build_base_model(
        read_feed_lines(spark, options.files),
        encoder,
        options.home,
        options.judged_only,
    )


def _tune(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    base_releases = Releases(spark, options.home, BASE)
    encoder = base_releases.load().encoder
    judged_only = base_releases.registry.get().judged_only
    return builds.build_tuned_model(
        spark, f"{options.home}/tables", encoder, options.home, judged_only
    )


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    model = Releases(spark, options.home, options.model).load(options.version)
    if options.table:
        return model.predict(
            spark.read.parquet(options.table), options.k, mode=options.mode
        )
    queries_df = create_local_dataframe(spark, "query string", {"query": options.query})
    return model.predict(queries_df, options.k, mode=options.mode).orderBy(
        "query", "rank"
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    releases = Releases(spark, options.home, options.model)
    releases.update_production(
        spark.read.schema(SCHEMAS["product_updates"]).parquet(options.updates)
    )
    return _list_versions(spark, releases)


def _cells(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    model = Releases(spark, options.home, options.model).load()
    model.build_cells()
    return model.cells.members().selectExpr(
        "count(*) AS products", "count(DISTINCT cell) AS cells"
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    before, after = compact_index(
        Releases(spark, options.home, options.model).load().index
    )
    return create_local_dataframe(
        spark,
        "files_before int, files_after int",
        {"files_before": [before], "files_after": [after]},
    )


def _versions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    releases = Releases(spark, options.home, options.model)
    if options.promote is not None:
        releases.registry.promote(options.promote)
    releases.registry.get()
    return _list_versions(spark, releases)


def _list_versions(spark: SparkSession, releases: Releases) -> DataFrame:
    versions = [asdict(version) for version in releases.registry.versions()]
    columns = {
        name: [version[name] for version in versions]
        for name in ("version", "stage", "run_id")
    }
    versions_df = create_local_dataframe(
        spark, "version int, stage string, run_id string", columns
    )
    return versions_df.join(releases.metrics.by_run(), "run_id", "left").orderBy(
        "version"
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = options.jobs[options.job]
    try:
        bound_args = inspect.signature(job).bind(
            spark, options.tables, **dict(options.settings)
        )
    except TypeError as error:
        raise ValueError(f"{options.job}: {error}") from error
    return job(*bound_args.args, **bound_args.kwargs)


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfscout", description="Semantic search over a product catalogue, on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    add_command = partial(_add_command, commands)

    ingest = add_command(
        "ingest", _ingest, "load tab-separated files into Parquet tables"
    )
    ingest.add_argument(
        "files", help="folder with product.csv, query.csv and label.csv"
    )
    ingest.add_argument("tables", help="folder for the three tables")
    ingest.add_argument(
        "--multiline",
        action="store_true",
        help="let quoted fields run over several lines",
    )

    build = add_command(
        "build", _build, "ingest, index, evaluate and register the base model"
    )
    build.add_argument("files", help="folder with product.csv, query.csv and label.csv")
    build.add_argument(
        "--judged-only",
        action="store_true",
        help="index only products that have a judgment",
    )
    encoder_group = build.add_mutually_exclusive_group()
    encoder_group.add_argument(
        "--sentence-model",
        metavar="FOLDER",
        help="encode with this ONNX model; the default is hashing",
    )
    encoder_group.add_argument(
        "--token-vectors",
        metavar="TABLE",
        help="encode with this table of (token, base_vector)",
    )

    tune = add_command(
        "tune", _tune, "tune the base model on the graded pairs and register the result"
    )

    search = add_command("search", _search, "answer queries with a registered model")
    query_group = search.add_mutually_exclusive_group(required=True)
    query_group.add_argument(
        "--query", action="append", help="a query text; may be repeated"
    )
    query_group.add_argument("--table", help="a Parquet table with a query column")
    search.add_argument(
        "--version", type=int, help="by default the version in production"
    )
    search.add_argument("-k", type=int, default=TOP_K, help="hits per query")
    search.add_argument(
        "--mode",
        choices=[EXACT, APPROXIMATE],
        default=EXACT,
        help="approximate needs 'cells' first",
    )

    update = add_command(
        "update",
        _update,
        "merge listing updates into production, and release that as a new version",
    )
    update.add_argument(
        "updates", help="a Parquet table of changed, new and withdrawn listings"
    )
    cells = add_command(
        "cells", _cells, "build the approximate index of the version in production"
    )
    compact = add_command(
        "compact",
        _compact,
        "fold the changes of the production index into its documents",
    )

    versions = add_command(
        "versions", _versions, "list a model's versions with their logged figures"
    )
    versions.add_argument(
        "--promote",
        metavar="VERSION",
        type=int,
        help="first put this version into production",
    )

    for subparser in (build, tune, search, update, cells, compact, versions):
        subparser.add_argument(
            "home", help="folder of the tables, models, metrics and registry"
        )
    for subparser in (search, update, cells, compact, versions):
        subparser.add_argument("--model", choices=[BASE, TUNED], default=BASE)

    _add_job_commands(commands, available_jobs())
    return parser


def _add_command(
    commands, name: str, action: Callable, summary: str
) -> argparse.ArgumentParser:
    subparser = commands.add_parser(name, help=summary, description=summary)
    subparser.add_argument(
        "--master", help="Spark master; by default that of the environment"
    )
    subparser.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to a new folder"
    )
    subparser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=50,
        help="rows to print without --save",
    )
    subparser.set_defaults(action=action)
    return subparser


def _add_job_commands(commands, jobs: Mapping[str, Callable]) -> None:
    commands.add_parser("jobs", help="list the jobs that 'run' accepts").set_defaults(
        jobs=jobs
    )
    run = _add_command(
        commands, "run", _run, "run one job on a folder of stored tables"
    )
    run.set_defaults(jobs=jobs)
    run.add_argument("job", choices=jobs, metavar="job")
    run.add_argument("tables")
    run.add_argument(
        "settings",
        nargs="*",
        type=_setting,
        metavar="name=value",
        help="arguments of the job, as JSON or text",
    )
