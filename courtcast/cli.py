"""Command-line interface. Run with ``python -m courtcast <command>`` or via ``spark-submit``."""

import argparse
import dataclasses
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courtcast.models.trees import MAX_TRAINING_ROWS
from courtcast.models.trials import CONCURRENT_TRIALS, GRID
from courtcast.plans.end_to_end import STAGES, files_to_submission
from courtcast.plans.evaluation import evaluate_best_run
from courtcast.plans.features import build_features
from courtcast.plans.ingest import ingest
from courtcast.plans.prediction import (
    publish_brackets,
    publish_past_submission,
    publish_predictions,
)
from courtcast.plans.serving import publish, serve
from courtcast.plans.training import train_models
from courtcast.seasons import SeasonSplit
from courtcast.session import build_session
from courtcast.sources.manifest import BASE_TABLES, manifest_of
from courtcast.sources.namespace import Namespace
from courtcast.sources.single_league import SingleLeagueTables

COMMANDS = {
    "run": "run all stages from CSV files to a submission, going on after a stop",
    "ingest": "load the CSV files of a folder",
    "features": "build, store and audit the feature tables",
    "train": "train the grid of models and record the best run",
    "evaluate": "grade the best run on the held-out season and make it champion",
    "predict": "score the current season's pairs and export the submission",
    "predict-past": "export and grade the submission for past seasons",
    "brackets": "fill in the current brackets with the champion model",
    "serve": "list the stored predictions and answer a table of matchup requests from them",
    "publish": "enter the tables in Spark's catalog and write the submission as one file",
    "sql": "run a Spark SQL query over the stored tables",
}
FAMILIES = sorted({config.family for config in GRID})


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("courtcast").setLevel(logging.INFO)
    result = _run_command(SparkSession.getActiveSession() or build_session(), args)
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=60)
    else:
        print(result)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> object:
    namespace = Namespace(spark, args.namespace)
    seasons = SeasonSplit(
        **{f.name: getattr(args, f.name) for f in dataclasses.fields(SeasonSplit)}
    )
    source = SingleLeagueTables(namespace, seasons) if args.single_league else namespace
    grid = [config for config in GRID if config.family in args.families]
    files = dict(args.files)
    manifest = manifest_of(*BASE_TABLES, files=files, declared=not args.single_league)
    match args.command:
        case "run":
            return files_to_submission(
                args.folder,
                namespace,
                grid,
                args.force,
                seasons,
                manifest,
                source,
                args.last_stage,
            )
        case "ingest":
            return ingest(
                args.folder, namespace, args.force, manifest, args.infer_types
            )
        case "features":
            return build_features(namespace, args.force, source, seasons)
        case "train":
            return train_models(
                namespace,
                seasons,
                grid,
                max_training_rows=args.max_training_rows,
                concurrent_trials=args.concurrent_trials,
            ).orderBy("place")
        case "evaluate":
            return evaluate_best_run(namespace, source, seasons)
        case "predict":
            return publish_predictions(
                namespace, source, seasons, single_file=args.single_file
            )
        case "predict-past":
            return publish_past_submission(
                namespace, source, single_file=args.single_file, seasons=seasons
            )
        case "brackets":
            return publish_brackets(namespace, source, seasons)
        case "serve":
            responses = serve(
                namespace, spark.read.parquet(args.requests), source, seasons
            )
            return namespace.store("served", responses)
        case "publish":
            return publish(namespace, args.database, args.submission_folder, seasons)
        case "sql":
            namespace.register_views()
            return spark.sql(args.query)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--namespace", required=True, help="folder of the stored tables"
    )
    common.add_argument(
        "--single-league",
        action="store_true",
        help="the files have single-league columns",
    )
    common.add_argument("--rows", type=int, default=30, help="result rows to print")
    for field in dataclasses.fields(SeasonSplit):
        flag = f"--{field.name.replace('_', '-')}-season"
        common.add_argument(
            flag, dest=field.name, type=int, default=field.default, metavar="YEAR"
        )

    parser = argparse.ArgumentParser(
        prog="courtcast", description="Forecast knockout tournaments."
    )
    parser.set_defaults(families=FAMILIES, files=[])
    subparsers = parser.add_subparsers(dest="command", required=True)
    command_parsers = {
        name: subparsers.add_parser(
            name, parents=[common], help=help_text, description=help_text
        )
        for name, help_text in COMMANDS.items()
    }

    def add_option(command_names: str, flag: str, **kwargs) -> None:
        for name in command_names.split():
            command_parsers[name].add_argument(flag, **kwargs)

    add_option("run ingest", "--folder", required=True, help="folder of the CSV files")
    add_option(
        "run ingest",
        "--files",
        nargs="+",
        type=_parse_table_file_arg,
        default=[],
        metavar="TABLE=FILE",
        help="files that are not named after their table, and further tables to load",
    )
    add_option(
        "run ingest features",
        "--force",
        action="store_true",
        help="rebuild finished tables",
    )
    add_option("run train", "--families", nargs="+", choices=FAMILIES, default=FAMILIES)
    add_option("run", "--last-stage", choices=STAGES, default=STAGES[-1])
    add_option(
        "ingest",
        "--infer-types",
        action="store_true",
        help="ignore the declared schemas",
    )
    add_option(
        "predict predict-past",
        "--single-file",
        action="store_true",
        help="export one file",
    )
    add_option(
        "train",
        "--max-training-rows",
        type=int,
        default=MAX_TRAINING_ROWS,
        help="for trees",
    )
    add_option("train", "--concurrent-trials", type=int, default=CONCURRENT_TRIALS)
    add_option(
        "serve", "--requests", required=True, help="Parquet table of matchup requests"
    )
    add_option(
        "publish", "--database", required=True, help="database in Spark's catalog"
    )
    add_option("publish", "--submission-folder", required=True)
    add_option("sql", "query")
    return parser


def _parse_table_file_arg(argument: str) -> tuple[str, str]:
    table, file_name = argument.split("=", 1)
    return table, file_name
