"""Command-line interface. Every command except ``list`` prints a single-line JSON summary of its result."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from docforge import jobs
from docforge.errors import ConfigError, DocforgeError
from docforge.plans.config import BUNDLED_EXPORTS
from docforge.plans.runner import Deployment
from docforge.session import build_session
from docforge.sinks.documents import Writer
from docforge.sinks.snapshots import Snapshot

TARGET_COMMANDS: dict[str, tuple[Callable[[Deployment], object], str]] = {
    "status": (
        lambda _: None,
        "show what readers of an export see, and which folders nothing uses",
    ),
    "resume": (Deployment.resume, "switch readers to a run that stopped after writing"),
    "rollback": (Deployment.rollback, "move readers back to the previous snapshot"),
    "load": (
        Deployment.load_search_service,
        "have the search service serve the published documents",
    ),
    "compact": (
        lambda deployment: deployment.target.compact(),
        "fold all updates into one load, for faster reads",
    ),
}


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in the ``jobs`` package that take ``(spark, data_dir)``, keyed by name."""
    jobs_by_name = {}
    for module in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                jobs_by_name[name] = function
    return jobs_by_name


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    assignment_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--job", required=True, help="the name of a job in the configuration"
    )
    common_parser.add_argument(
        "--config", default=BUNDLED_EXPORTS, help="any path that Spark can read"
    )
    common_parser.add_argument(
        "--environment", required=True, help="such as dev, qa or prod, in any case"
    )
    common_parser.add_argument(
        "--set", **assignment_kwargs, help="a value for ${NAME} in the configuration"
    )

    parser = argparse.ArgumentParser(
        prog="docforge", description="Build and publish search documents."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    export_parser = subparsers.add_parser(
        "export", parents=[common_parser], help="run a configured export"
    )
    export_parser.add_argument(
        "--run-id", help="repeat a run's id to take up where it stopped"
    )
    export_parser.set_defaults(handler=_export)
    for name, (_, summary) in TARGET_COMMANDS.items():
        subparsers.add_parser(name, parents=[common_parser], help=summary).set_defaults(
            handler=_manage
        )

    subparsers.add_parser("list", help="list the ready-made jobs")
    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job over a folder of Parquet tables"
    )
    run_parser.add_argument("name", choices=available_jobs(), metavar="NAME")
    run_parser.add_argument("--data", required=True, help="the folder of source tables")
    run_parser.add_argument(
        "--target", help="where a job that stores documents keeps them"
    )
    run_parser.add_argument(
        "--output", help="a new folder for the rows that the job returns"
    )
    run_parser.add_argument(
        "--format", default="parquet", help="the format of that folder"
    )
    run_parser.set_defaults(handler=_run)
    return parser


def _load_deployment(spark: SparkSession, options: argparse.Namespace) -> Deployment:
    return Deployment.from_config(
        spark, options.job, options.config, options.environment, dict(options.set)
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> dict:
    deployment = _load_deployment(spark, options)
    return {"target": deployment.target.root, **asdict(deployment.run(options.run_id))}


def _manage(spark: SparkSession, options: argparse.Namespace) -> dict:
    deployment = _load_deployment(spark, options)
    action, _ = TARGET_COMMANDS[options.command]
    action(deployment)

    def describe_snapshot(snapshot: Snapshot | None) -> dict | None:
        return snapshot and {
            "run_id": snapshot.run_id,
            "folders": snapshot.documents.folders(),
        }

    target = deployment.target
    state = deployment.target.state()
    return {
        "target": target.root,
        "current": describe_snapshot(state.current),
        "previous": describe_snapshot(state.previous),
        "staged_runs": target.staged_runs(),
        "unused_folders": target.unused_folders(),
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> dict:
    job = available_jobs()[options.name]
    target_dir_param = inspect.signature(job).parameters.get("target_dir")
    if options.target and not target_dir_param:
        raise ConfigError(f"{options.name} stores no documents and takes no --target")
    if (
        not options.target
        and target_dir_param
        and target_dir_param.default is target_dir_param.empty
    ):
        raise ConfigError(f"{options.name} needs --target")
    if not options.target and not options.output:
        raise ConfigError("give --target, --output or both")
    result = job(
        spark,
        options.data,
        **({"target_dir": options.target} if options.target else {}),
    )
    row_count = (
        Writer(options.format, "errorifexists").write(result, options.output)
        if options.output
        else None
    )
    return {"target": options.target, "output": options.output, "rows": row_count}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in available_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("docforge").setLevel(logging.INFO)
    try:
        print(
            json.dumps(
                options.handler(build_session(f"docforge {options.command}"), options)
            )
        )
    except DocforgeError as error:
        print(f"docforge: {error}", file=sys.stderr)
        return 1
    return 0
