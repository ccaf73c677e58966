"""Command-line interface with one subcommand per job and options generated from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.plans import (
    experiments,
    exports,
    flows,
    ingest,
    maintenance,
    models,
    promotion,
    subsets,
)
from shelfrank.queries.registry import QUERIES, run_query
from shelfrank.schema import BOOKS, Roles
from shelfrank.streaming import serving, tables
from shelfrank.streaming.runner import StreamOptions

JOBS: dict[str, Callable] = {
    "unpack-csv": ingest.unpack_csv_archive,
    "unpack-json": ingest.unpack_json_archive,
    "json-to-csv": ingest.json_to_csv,
    "extract-trial": ingest.extract_trial,
    "audit-csv": ingest.audit_csv,
    "load-csv": ingest.load_csv,
    "index-table": ingest.index_table,
    "index-json": ingest.index_json,
    "build-subset": subsets.build_subset,
    "build-nested-subsets": subsets.build_nested_subsets,
    "store-split": subsets.store_split,
    "merge-changes": maintenance.merge_changes,
    "extend-dictionaries": maintenance.extend_dictionaries,
    "log-runs": maintenance.log_runs,
    "search-grid": experiments.search_grid,
    "holdout-experiment": experiments.holdout_experiment,
    "cross-validated-experiment": experiments.cross_validated_experiment,
    "csv-to-model": flows.csv_to_model,
    "json-to-model": flows.json_to_model,
    "train-model": models.train_model,
    "import-model": models.import_model,
    "refresh-model": models.refresh_model,
    "export-model": exports.export_model,
    "retrain-and-promote": promotion.retrain_and_promote,
    "score": models.score_table,
    "recommend": models.recommend_books,
    "stream-csv": tables.load_csv_lines,
    "stream-json": tables.load_json_lines,
    "stream-splits": tables.route_splits,
    "stream-latest": tables.track_latest,
    "stream-newly-active": tables.track_newly_active,
    "stream-user-index": tables.index_users,
    "stream-scores": serving.score_changes,
    "stream-daily-error": serving.track_daily_error,
    "stream-model-refresh": serving.keep_model_fresh,
    "query": run_query,
}

_MAX_DISPLAY_ROWS = 50
_COLUMN_ROLES = ("user", "item", "rating")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, taking help text, types and defaults from each job's docstring and signature."""
    parser = argparse.ArgumentParser(prog="shelfrank")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_summary(job).replace("%", "%%"),
            description=_get_description(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter, type_hints[parameter.name])
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}: {_get_summary(query)}" for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the session configured by ``spark-submit`` and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    if "interval" in options:
        options["pace"] = StreamOptions(
            options.pop("interval"), options.pop("files_per_batch")
        )
    if "user_column" in options:
        options["roles"] = Roles(
            *(options.pop(f"{role}_column") for role in _COLUMN_ROLES)
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)

    result = job(SparkSession.builder.getOrCreate(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, experiments.Experiment):
        result.predictions.show()
        result.record.show(truncate=False, vertical=True)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS)


def _get_description(func: Callable) -> str:
    return inspect.getdoc(func).replace("``", "")


def _get_summary(func: Callable) -> str:
    return _get_description(func).splitlines()[0]


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: type
) -> None:
    if type_hint is StreamOptions:
        parser.add_argument(
            "--interval", help="such as '5 minutes'; without it, stop when caught up"
        )
        parser.add_argument(
            "--files-per-batch", type=int, default=StreamOptions.files_per_batch
        )
        return
    if type_hint is Roles:
        for role in _COLUMN_ROLES:
            parser.add_argument(
                f"--{role}-column",
                default=getattr(BOOKS, role),
                help="default: %(default)s",
            )
        return
    if isinstance(type_hint, types.UnionType):
        type_hint = typing.get_args(type_hint)[0]

    if type_hint is bool:
        type_kwargs = {"action": "store_true"}
    elif typing.get_origin(type_hint) is Sequence:
        type_kwargs = {"type": typing.get_args(type_hint)[0], "nargs": "+"}
    else:
        type_kwargs = {"type": type_hint}
    if parameter.default is parameter.empty:
        default_kwargs = {"required": True}
    else:
        default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", **type_kwargs, **default_kwargs
    )
