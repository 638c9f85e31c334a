"""Command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from latebird.catalog import jobs
from latebird.plans.booking import learn_request_features
from latebird.plans.datasets import build_from_delivery
from latebird.plans.ingest import import_delivery
from latebird.plans.inputs import publish_model_rows
from latebird.plans.study import run_study
from latebird.runtime import build_session
from latebird.sources.store import Store
from latebird.streaming.aggregates import track_hourly_traffic, track_origin_history
from latebird.streaming.batches import table_stream
from latebird.streaming.booking_scores import ANSWERS, answer_requests
from latebird.streaming.flight_files import LEDGER, QUARANTINE, ROWS, watch_flight_files

_APPENDED_TABLES = (ROWS, QUARANTINE, LEDGER, ANSWERS)
_FOLDER_HELP = {
    "data": "folder of the input tables, such as flights.parquet",
    "delivery": "folder with CSV files in flights/, airports/ and planes/",
    "landing": "folder in which new files appear",
    "output": "folder for the tables and models that are written",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("latebird").setLevel(logging.INFO)
    args.command(args)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs that `run` accepts."""
    for name, job in jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    """Run a job on the input tables and write its result to OUTPUT/results/JOB."""
    spark = _create_session(args)
    job = jobs()[args.job]
    has_outputs = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, args.data, output_dir=args.output)
        if has_outputs
        else job(spark, args.data)
    )
    result_store = Store(spark, f"{args.output}/results")
    row_count = result_store.write(args.job, result).count()
    print(f"{row_count} rows written to {result_store.current(args.job)}")


def _import_files(args: argparse.Namespace) -> None:
    """Ingest source CSV files as the input tables of a new data folder."""
    import_delivery(_create_session(args), args.delivery, args.data)


def _build_model_table(args: argparse.Namespace) -> None:
    """Build the feature table directly from source CSV files."""
    spark = _create_session(args)
    build_from_delivery(spark, args.delivery, args.output)
    Store(spark, args.output).read("row_funnel").orderBy("step_number").show()


def _run_study(args: argparse.Namespace) -> None:
    """Run or resume the full study on source CSV files."""
    run_study(_create_session(args), args.delivery, args.output).orderBy(
        "model", "split"
    ).show()


def _materialize_model_rows(args: argparse.Namespace) -> None:
    """Materialize the feature table for jobs run with spark.latebird.modelRowsFolder=OUTPUT."""
    publish_model_rows(_create_session(args), args.data, args.output)


def _watch_files(args: argparse.Namespace) -> None:
    """Ingest flight CSV files as they arrive."""
    store = Store(_create_session(args), args.output)
    watch_flight_files(
        store, args.landing, args.files_per_batch, args.every
    ).awaitTermination()


def _watch_flights(args: argparse.Namespace) -> None:
    """Incrementally update hourly traffic or origin history as flight Parquet files arrive."""
    store = Store(_create_session(args), args.output)
    flights = table_stream(store.spark, args.landing, "flights", args.files_per_batch)
    start_query = (
        track_hourly_traffic if args.table == "hourly_traffic" else track_origin_history
    )
    start_query(flights, store, args.every).awaitTermination()


def _watch_requests(args: argparse.Namespace) -> None:
    """Score incoming Parquet files of booking requests with the classifier saved in OUTPUT."""
    store = Store(_create_session(args), args.output)
    requests = table_stream(
        store.spark, args.landing, "booking_requests", args.files_per_batch
    )
    features = learn_request_features(store.spark, args.data)
    answer_requests(requests, store, features, args.every).awaitTermination()


def _compact(args: argparse.Namespace) -> None:
    """Compact the small files that a stream has appended to a table in OUTPUT."""
    merged_count = Store(_create_session(args), args.output).compact(args.table)
    print(f"{merged_count} batches of {args.table} merged")


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(dict(args.conf))


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="latebird",
        description="Flight delay features, models and reports on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, help=_FOLDER_HELP[folder])
        if folders:
            sub.add_argument(
                "--conf",
                type=_parse_setting,
                action="append",
                default=[],
                help="Spark setting KEY=VALUE",
            )
        if "landing" in folders:
            sub.add_argument(
                "--every", help="poll interval, like '1 minute'; default: run once"
            )
            sub.add_argument(
                "--files-per-batch", type=int, help="default: all new files"
            )
        return sub

    add_command("jobs", _list_jobs)
    add_command("run", _run_job, "data", "output").add_argument(
        "job", choices=jobs(), metavar="JOB"
    )
    add_command("import", _import_files, "delivery", "data")
    add_command("model-table", _build_model_table, "delivery", "output")
    add_command("study", _run_study, "delivery", "output")
    add_command("model-rows", _materialize_model_rows, "data", "output")
    add_command("watch-files", _watch_files, "landing", "output")
    add_command("watch-flights", _watch_flights, "landing", "output").add_argument(
        "table", choices=("hourly_traffic", "origin_history")
    )
    add_command("watch-requests", _watch_requests, "data", "landing", "output")
    add_command("compact", _compact, "output").add_argument(
        "table", choices=_APPENDED_TABLES
    )
    return parser
