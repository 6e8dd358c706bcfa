"""Command-line interface with one subcommand per job and arguments derived from the job's signature.

Parameters without a default become positional arguments; the rest become options. A settings dataclass, such as
`AlsSettings`, expands to one option per field.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from itemsim.plans import (
    erasure,
    flow,
    intake,
    merge,
    preprocess,
    release,
    seek,
    serving,
    training,
)
from itemsim.queries import get_queries
from itemsim.session import build_session
from itemsim.sources.folders import publishing, write_parts
from itemsim.streaming import model, ratings, retraining, reviews


def write_query(spark: SparkSession, name: str, tables: str, output: str) -> None:
    """Run a predefined query, such as a report, on a directory of the standard tables and write its `result`."""
    queries = get_queries()
    if name not in queries:
        raise ValueError(
            f"no query is named {name}; choose from {', '.join(sorted(queries))}"
        )
    with publishing(spark, output) as staging:
        write_parts(staging, result=queries[name](spark, tables))


COMMANDS: dict[str, Callable] = {
    "flow": flow.run_flow,
    "ratings": preprocess.preprocess_ratings,
    "dictionary": preprocess.build_dictionary,
    "similar": serving.train_and_serve,
    "number-ratings": preprocess.number_ratings,
    "normalise": intake.normalise_uploads,
    "fixed-records": intake.cut_fixed_records,
    "extract": intake.extract_reviews,
    "screen": intake.screen_reviews,
    "export-dump": intake.export_dump,
    "index-dump": seek.index_dump,
    "fetch-records": seek.fetch_records,
    "load-ratings": intake.load_ratings,
    "load-dictionary": intake.load_dictionary,
    "import-ratings": merge.import_ratings,
    "merge-ratings": merge.merge_ratings,
    "export-ratings": merge.export_ratings,
    "import-dictionary": merge.import_dictionary,
    "merge-dictionary": merge.merge_dictionary,
    "export-dictionary": merge.export_dictionary,
    "export-table": merge.export_table,
    "import-release": release.import_release,
    "release": release.release_dump,
    "roll-back": release.roll_back,
    "erase-users": erasure.erase_listed_users,
    "train": training.train_model,
    "tune": training.search_settings,
    "retrain": training.retrain_from,
    "fold-in": training.fold_in,
    "serve": serving.serve_queries,
    "neighbours": serving.list_catalogue,
    "refresh-neighbours": serving.refresh_neighbours,
    "stream-dumps": reviews.stream_dumps,
    "stream-ratings": reviews.stream_ratings,
    "stream-dictionary": reviews.stream_dictionary,
    "stream-intake": reviews.stream_intake_counts,
    "stream-current": ratings.stream_current_ratings,
    "stream-daily": ratings.stream_daily_ratings,
    "stream-answers": model.stream_answers,
    "stream-errors": model.stream_errors,
    "stream-users": model.stream_user_factors,
    "stream-retraining": retraining.stream_retraining,
    "query": write_query,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0 on success, 1 if the job rejected its input."""
    options = vars(_build_parser().parse_args(argv))
    job = COMMANDS[options["command"]]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("itemsim").setLevel(logging.INFO)
    try:
        arguments = {
            parameter.name: _get_option_value(parameter, options)
            for parameter in _get_job_parameters(job)
        }
        job(build_session(f"itemsim {options['command']}"), **arguments)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"itemsim: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="itemsim", description="From product reviews to similar products."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    if annotation is bool:
        kwargs = {"action": "store_true"}
    elif isinstance(default, Mapping):
        kwargs = {
            "nargs": "+",
            "type": lambda entry: entry.split("=", 1),
            "metavar": "NAME=VALUE",
        }
    else:
        element_type = (get_args(annotation) or [annotation])[0]
        kwargs = {
            "nargs": "+" if isinstance(default, tuple) else None,
            "type": element_type,
        }
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _get_option_value(parameter: inspect.Parameter, options: dict) -> object:
    if is_dataclass(parameter.default):
        return replace(
            parameter.default,
            **{field.name: options[field.name] for field in fields(parameter.default)},
        )
    value = options[parameter.name]
    return dict(value) if isinstance(parameter.default, Mapping) else value
