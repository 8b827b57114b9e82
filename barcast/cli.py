"""Run next-bar analytics jobs on Spark."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barcast.models.base import Model
from barcast.models.bundle import is_bundle, load_bundle
from barcast.models.classifiers import CLASSIFIERS
from barcast.models.saved import LIVE_MODEL, load_model
from barcast.plans import dataset, ingest, reports, serving, training, upkeep
from barcast.queries.catalog import QUERIES, run_query
from barcast.session import get_session
from barcast.sources.tables import read_table
from barcast.streaming.ingest import grow_dataset, upsert_bars
from barcast.streaming.requests import serve_requests
from barcast.streaming.runtime import FILES_PER_BATCH, read_table_stream
from barcast.streaming.signals import emit_signals, settle_signals

BATCH_JOBS = (
    ingest.ingest_files,
    ingest.ingest_archives,
    ingest.report_rejected_deliveries,
    ingest.assign_bar_ids,
    dataset.write_dataset,
    dataset.write_narrow_dataset,
    dataset.start_history,
    dataset.merge_feed,
    dataset.start_live_dataset,
    dataset.refresh_live_dataset,
    dataset.write_features_and_labels,
    dataset.pair_features_with_labels,
    training.prepare_tables,
    training.prepare_folder_tables,
    training.train_classifier,
    training.train_logistic,
    training.benchmark_classifiers,
    training.validate_classifier,
    training.backtest_walk_forward,
    training.screen_next_bar,
    training.train_from_archives,
    training.train_by_time,
    serving.score_bars,
    serving.answer_lookups,
    serving.answer_requests,
    reports.describe_folder,
    reports.backtest_folder,
    reports.explain_model,
    reports.rank_bundle_features,
    upkeep.compact_table,
    upkeep.export_table,
    run_query,
)
STREAMING_JOBS = (
    serve_requests,
    emit_signals,
    settle_signals,
    upsert_bars,
    grow_dataset,
)

# CLI options are derived from job parameters. A parameter name means the same in every job.
_OPTIONS = {
    "folder": {"help": "folder tree of raw deliveries"},
    "table": {"help": "an output table of another job"},
    "run": {"help": "the output folder of a job that compared classifiers"},
    "bars": {"help": "table of stored bars"},
    "lookups": {"help": "table of ticker lookups"},
    "feed": {"help": "live bars: a table, or for a stream the folder to watch"},
    "requests": {
        "help": "scoring requests: a table, or for a stream the folder to watch"
    },
    "model": {"help": "a bundle written by a training job, or a table of saved models"},
    "classifier": {"choices": list(CLASSIFIERS), "help": "the classifier to fit"},
    "classifiers": {"choices": list(CLASSIFIERS), "nargs": "+", "help": "default: all"},
    "query": {
        "choices": list(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "tables": {"help": "folder of the standard tables"},
    "max_files": {"type": int, "help": "read only the first files by path"},
    "rows_per_series": {"type": int, "help": "use only each series' newest rows"},
    "train_sample": {
        "type": int,
        "help": "fit on a seeded sample of this many train rows",
    },
    "every": {
        "help": "keep running, with this trigger interval; default: stop when caught up"
    },
    "files_per_batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "default: %(default)s",
    },
    "output": {"help": "folder below which the job writes"},
}
_STREAMING_TABLES = {"feed": "bar_feed", "requests": "api_requests"}
_MAX_ROWS_SHOWN = 20


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="barcast", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in (*BATCH_JOBS, *STREAMING_JOBS):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        for name, parameter in parameters.items():
            if name != "spark":
                flag = f"--{name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(flag, required=required, **_OPTIONS[name])
        if "model" in parameters:
            subparser.add_argument(
                "--model-name", default=LIVE_MODEL, help="which saved model"
            )
        if job in STREAMING_JOBS and "files_per_batch" not in parameters:
            subparser.add_argument("--files-per-batch", **_OPTIONS["files_per_batch"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then show its first rows (batch) or await termination (streaming)."""
    args = build_parser().parse_args(argv)
    job: Callable[..., DataFrame | StreamingQuery] = args.job
    args.spark = get_session()
    provided = [
        name
        for name in inspect.signature(job).parameters
        if vars(args)[name] is not None
    ]
    result = job(**{name: _resolve_argument(name, args) for name in provided})
    if job in STREAMING_JOBS:
        result.awaitTermination()
    else:
        result.show(_MAX_ROWS_SHOWN, truncate=False)


def _resolve_argument(name: str, args: argparse.Namespace) -> object:
    spark, value = args.spark, vars(args)[name]
    match name:
        case "feed" | "requests" if args.job in STREAMING_JOBS:
            return read_table_stream(
                spark, value, _STREAMING_TABLES[name], args.files_per_batch
            )
        case "bars" | "lookups" | "feed" | "requests":
            return read_table(spark, value)
        case "model":
            return _read_model(spark, value, args.model_name)
        case "classifier":
            return CLASSIFIERS[value]
        case "classifiers":
            return {name: CLASSIFIERS[name] for name in value}
    return value


def _read_model(spark: SparkSession, path: str, name: str) -> Model:
    if is_bundle(spark, path):
        return load_bundle(spark, path)
    return load_model(read_table(spark, path), name)
