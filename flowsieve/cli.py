"""The command line: scan files, train, monitor a folder, or run any job on a folder of tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flowsieve.catalog import table_jobs
from flowsieve.errors import InputError
from flowsieve.operators.flows import ATTACK_LABEL
from flowsieve.plans import file_jobs
from flowsieve.session import build_session
from flowsieve.sources.files import FEED_HEADER
from flowsieve.streaming.runner import DEFAULT_INTERVAL, UNTIL_CAUGHT_UP

PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 0 on success, 1 for invalid input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowsieve").setLevel(logging.INFO)
    if options.command == "jobs":
        for name, job in sorted(table_jobs().items()):
            print(f"{name:<31}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        result = options.action(
            SparkSession.getActiveSession() or build_session(), options
        )
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(PREVIEW_ROWS, truncate=60)
    return 0


def _scan(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.each_file:
        return file_jobs.scan_folder(
            spark, options.path, options.output, options.charts
        )
    mode, scored = file_jobs.scan_path(
        spark, options.path, options.output, options.fill_ip
    )
    if options.charts:
        file_jobs.write_scan_charts(mode, scored, options.charts)
    return file_jobs.summarize_scan(mode, scored, options.path)


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return file_jobs.train_from_csv(spark, options.path, options.model)


def _import_model(spark: SparkSession, options: argparse.Namespace) -> None:
    file_jobs.import_model(spark, options.path, options.model)


def _monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    file_jobs.monitor_directory(
        spark,
        options.inbox,
        options.model,
        options.output,
        UNTIL_CAUGHT_UP if options.once else options.interval,
        options.score_unlabelled,
        options.header.split(","),
        options.attack_label,
    ).awaitTermination()


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = table_jobs()[options.job]
    kwargs = {"output_dir": options.output, "dates": options.date}
    kwargs = {name: value for name, value in kwargs.items() if value is not None}
    if unsupported := sorted(kwargs.keys() - inspect.signature(job).parameters.keys()):
        raise InputError(f"{options.job} takes no {' or '.join(unsupported)}")
    return job(spark, options.data_dir, **kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowsieve", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs that 'run' accepts")

    scan = commands.add_parser("scan", help="find outliers in access logs or flow CSVs")
    scan.add_argument(
        "path", help="a file, folder or pattern; flows if it ends in .csv"
    )
    scan.add_argument("--output", required=True, help="folder for the evidence")
    scan.add_argument(
        "--each-file", action="store_true", help="scan every file on its own"
    )
    scan.add_argument("--charts", help="folder for the tables behind the usual charts")
    scan.add_argument(
        "--fill-ip", action="store_true", help="number flows that have no address"
    )
    scan.set_defaults(action=_scan)

    train = commands.add_parser(
        "train", help="train the classifier on labelled flow CSVs"
    )
    train.add_argument("path", help="a file, folder or pattern")
    train.add_argument("--model", required=True, help="folder to save the model in")
    train.set_defaults(action=_train)

    import_model = commands.add_parser(
        "import-model", help="convert a saved MLlib pipeline"
    )
    import_model.add_argument("path", help="folder of the pipeline model")
    import_model.add_argument(
        "--model", required=True, help="folder to save the model in"
    )
    import_model.set_defaults(action=_import_model)

    monitor = commands.add_parser("monitor", help="turn arriving flow CSVs into alerts")
    monitor.add_argument("inbox", help="folder to watch")
    monitor.add_argument("--model", required=True, help="folder of the saved model")
    monitor.add_argument(
        "--output", required=True, help="folder for alerts, status and progress"
    )
    monitor.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="time between batches"
    )
    monitor.add_argument(
        "--once", action="store_true", help="stop when all files are done"
    )
    monitor.add_argument(
        "--score-unlabelled", action="store_true", help="need only the features"
    )
    monitor.add_argument(
        "--header", default=",".join(FEED_HEADER), help="the files' column names"
    )
    monitor.add_argument(
        "--attack-label", default=ATTACK_LABEL, help="the label to alert on"
    )
    monitor.set_defaults(action=_monitor)

    run = commands.add_parser("run", help="run a job on a folder of tables")
    run.add_argument("job", choices=sorted(table_jobs()), metavar="job")
    run.add_argument("data_dir", help="folder that holds the Parquet tables")
    run.add_argument(
        "--output", help="folder for what the job writes: evidence, models, state"
    )
    run.add_argument(
        "--date", action="append", type=date.fromisoformat, help="only this day"
    )
    run.set_defaults(action=_run)

    for command in (scan, train, run):
        command.add_argument(
            "--save", help="write the whole result here instead of a preview"
        )
    return parser
