"""Command-line interface.

Commands exit with code 0 on success. On failure they write the error to a ``failure`` file in the output
directory (``failure-2`` and so on for later failures) and exit with code 255, so a scheduler can report the cause.
"""

import argparse
import importlib
import inspect
import itertools
import logging
import pkgutil
import traceback
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame

from tidecast import plans, streaming
from tidecast.plans import ingest
from tidecast.plans.images import tag_photos_with_model_file
from tidecast.plans.load_networks import train_load_networks
from tidecast.plans.plants import score_files, train_tree
from tidecast.plans.probabilistic import forecast_with_saved_model
from tidecast.plans.record_folders import train_from_folders
from tidecast.plans.requested_dates import forecast_at_origins
from tidecast.plans.series import read_series
from tidecast.plans.trading import score_bars
from tidecast.session import build_session
from tidecast.sources.feeds import read_feed_folder
from tidecast.sources.labels import read_label_dictionary_file
from tidecast.sources.observations import read_bars
from tidecast.sources.workspace import Location

logger = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

FAILURE_EXIT_CODE = 255
LOADERS = {
    "bars": ingest.load_bars,
    "meter": ingest.load_readings,
    "matrix": ingest.load_matrices,
    "labeled": ingest.load_labeled,
    "records": ingest.load_records,
}


def find_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name.

    A job is a public function, other than a ``read_*`` helper, that requires only ``spark`` and ``data_dir``
    and is annotated to return a DataFrame.
    """
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        required_params = [
            p.name for p in signature.parameters.values() if p.default is p.empty
        ]
        is_job = (
            required_params == ["spark", "data_dir"]
            and signature.return_annotation is DataFrame
        )
        if (
            is_job
            and function.__module__ == module.__name__
            and not name.startswith(("_", "read_"))
        ):
            jobs[name] = function
    return jobs


def find_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(importlib.import_module(module_info.name))
    return jobs


def describe_jobs(jobs: Mapping[str, Job]) -> str:
    """Format one line per job with its name and docstring summary."""
    return "\n".join(
        f"{name:34}{inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )


def run_job(
    job: Job,
    data_dir: str,
    workspace: Location,
    hyperparameters: Mapping[str, str] | None = None,
) -> None:
    """Run a job and write its DataFrame to ``result`` in the workspace, alongside its other outputs."""
    job_params = inspect.signature(job).parameters
    options = {"output": workspace.path} if "output" in job_params else {}
    if hyperparameters:
        if "hyperparameters" not in job_params:
            raise ValueError(f"The job {job.__name__} takes no hyperparameters")
        options["hyperparameters"] = hyperparameters
    (workspace / "result").store(job(workspace.spark, data_dir, **options))


def _run(arguments: argparse.Namespace, workspace: Location) -> None:
    run_job(find_jobs()[arguments.job], arguments.data, workspace, dict(arguments.set))


def _ingest(arguments: argparse.Namespace, workspace: Location) -> None:
    LOADERS[arguments.feed](
        read_feed_folder(workspace.spark, arguments.input), workspace
    )


def _load_records(arguments: argparse.Namespace, workspace: Location) -> None:
    ingest.load_delivery(arguments.input, workspace)


def _train_tree(arguments: argparse.Namespace, workspace: Location) -> None:
    train_tree(
        read_feed_folder(workspace.spark, arguments.input),
        workspace,
        arguments.hyperparameters,
    )


def _score_files(arguments: argparse.Namespace, workspace: Location) -> None:
    model_location = Location(workspace.spark, arguments.model)
    score_files(
        read_feed_folder(workspace.spark, arguments.input), model_location, workspace
    )


def _train_networks(arguments: argparse.Namespace, workspace: Location) -> None:
    train_load_networks(
        workspace.spark,
        dict(arguments.set),
        arguments.train,
        arguments.test,
        workspace.path,
    )


def _forecast(arguments: argparse.Namespace, workspace: Location) -> None:
    sample_paths_df = forecast_with_saved_model(
        workspace.spark, arguments.data, arguments.model, arguments.samples
    )
    (workspace / "result").store(sample_paths_df)


def _train_records(arguments: argparse.Namespace, workspace: Location) -> None:
    train_from_folders(arguments.train, arguments.test, workspace, dict(arguments.set))


def _forecast_dates(arguments: argparse.Namespace, workspace: Location) -> None:
    spark = workspace.spark
    inputs = (
        Location(spark, arguments.model),
        read_series(spark, arguments.data),
        spark.read.parquet(arguments.origins),
    )
    forecast_df = forecast_at_origins(
        *inputs,
        workspace,
        arguments.samples,
        arguments.confidence,
        arguments.write_paths,
    )
    (workspace / "result").store(forecast_df)


def _score_bars(arguments: argparse.Namespace, workspace: Location) -> None:
    bars_df = read_bars(workspace.spark, arguments.data, workspace / "invalid_bars")
    score_bars(bars_df, Location(workspace.spark, arguments.models), workspace)


def _locate(_: argparse.Namespace, workspace: Location) -> None:
    print(workspace.current().path)


def _tag_photos(arguments: argparse.Namespace, workspace: Location) -> None:
    label_dictionary = (
        read_label_dictionary_file(workspace.spark, arguments.labels)
        if arguments.labels
        else None
    )
    tags_df = tag_photos_with_model_file(
        workspace.spark,
        arguments.data,
        arguments.model,
        workspace.path,
        label_dictionary,
    )
    (workspace / "result").store(tags_df)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidecast", description="Time-series forecasting jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all jobs")

    def add_command(
        name: str, action: Callable, description: str, tunable: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=description)
        subparser.set_defaults(action=action)
        subparser.add_argument("--output", required=True, help="the folder to write to")
        if tunable:
            subparser.add_argument(
                "--set",
                action="append",
                default=[],
                type=_assignment,
                metavar="NAME=VALUE",
                help="a hyperparameter",
            )
        return subparser

    run_parser = add_command(
        "run", _run, "run a job on a folder of tables", tunable=True
    )
    run_parser.add_argument("job", choices=sorted(find_jobs()), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")

    ingest_parser = add_command(
        "ingest", _ingest, "turn a folder of delivered text files into a table"
    )
    ingest_parser.add_argument("feed", choices=LOADERS)
    ingest_parser.add_argument("--input", required=True, help="the folder of files")

    load_records_parser = add_command(
        "load-records",
        _load_records,
        "consolidate series records of mixed formats into one table",
    )
    load_records_parser.add_argument(
        "--input",
        required=True,
        help="a folder of JSON Lines, gzipped JSON Lines and Parquet",
    )

    train_tree_parser = add_command(
        "train-tree",
        _train_tree,
        "fit a decision tree to a folder of labelled CSV files",
    )
    train_tree_parser.add_argument("--input", required=True, help="the folder of files")
    train_tree_parser.add_argument(
        "--hyperparameters", help="a JSON file that may give max_leaf_nodes"
    )

    score_files_parser = add_command(
        "score-files",
        _score_files,
        "predict every line of unlabelled CSV files with a saved tree",
    )
    score_files_parser.add_argument(
        "--input", required=True, help="the folder of files"
    )
    score_files_parser.add_argument(
        "--model", required=True, help="the model folder that train-tree wrote"
    )

    train_networks_parser = add_command(
        "train-networks", _train_networks, "fit a network per load matrix", tunable=True
    )
    train_networks_parser.add_argument(
        "--train", required=True, help="the table of normalised training lines"
    )
    train_networks_parser.add_argument(
        "--test", required=True, help="the table of normalised test lines"
    )

    forecast_parser = add_command(
        "forecast",
        _forecast,
        "draw futures for all series from a saved probabilistic model",
    )
    forecast_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    forecast_parser.add_argument(
        "--model", required=True, help="the model folder that a training job wrote"
    )
    forecast_parser.add_argument(
        "--samples", type=int, default=100, help="the number of paths per series"
    )

    train_records_parser = add_command(
        "train-records",
        _train_records,
        "fit a probabilistic model to a folder of records",
        tunable=True,
    )
    train_records_parser.add_argument(
        "--train",
        required=True,
        help="JSON Lines, gzipped JSON Lines or Parquet records",
    )
    train_records_parser.add_argument(
        "--test", help="records whose last horizon is forecast and scored"
    )

    forecast_dates_parser = add_command(
        "forecast-dates",
        _forecast_dates,
        "forecast from chosen dates with a saved probabilistic model",
    )
    forecast_dates_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    forecast_dates_parser.add_argument(
        "--model", required=True, help="the model folder that a training job wrote"
    )
    forecast_dates_parser.add_argument(
        "--origins", required=True, help="a Parquet table of series_id and origin"
    )
    forecast_dates_parser.add_argument(
        "--samples", type=int, default=100, help="the number of paths per forecast"
    )
    forecast_dates_parser.add_argument(
        "--confidence",
        type=float,
        default=80,
        help="the interval's confidence in percent",
    )
    forecast_dates_parser.add_argument(
        "--write-paths", action="store_true", help="also store the sampled paths"
    )

    score_bars_parser = add_command(
        "score-bars",
        _score_bars,
        "forecast new trade bars with saved models per security",
    )
    score_bars_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    score_bars_parser.add_argument(
        "--models",
        required=True,
        help="the models folder that saved_model_bar_scoring wrote",
    )

    add_command(
        "locate", _locate, "print the folder that holds an output's current version"
    )

    tag_photos_parser = add_command(
        "tag-photos",
        _tag_photos,
        "name each photo's five likeliest classes by an ONNX network",
    )
    tag_photos_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    tag_photos_parser.add_argument("--model", required=True, help="the ONNX file")
    tag_photos_parser.add_argument(
        "--labels", help="the network's label dictionary, one class per line"
    )
    return parser


def _report_failure(workspace: Location, reason: str) -> None:
    file_names = itertools.chain(
        ["failure"], (f"failure-{number}" for number in itertools.count(2))
    )
    next(
        workspace / name for name in file_names if not (workspace / name).exists()
    ).write_bytes(reason.encode())


def execute(command: str, action: Callable[[Location], object], output_dir: str) -> int:
    """Run ``action`` on the output directory and return the exit code. Errors are written to a failure file there."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    workspace = Location(build_session(), output_dir)
    try:
        action(workspace)
    except Exception as error:
        logger.exception("The command %s failed", command)
        _report_failure(workspace, f"{error}\n\n{traceback.format_exc()}")
        return FAILURE_EXIT_CODE
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        print(describe_jobs(find_jobs()))
        return 0
    return execute(
        arguments.command, partial(arguments.action, arguments), arguments.output
    )
