"""Publish the service-order reports, or run any other batch job or stream."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from gridorders.incremental.history import ReportHistory
from gridorders.jobs import STREAMS, batch_jobs
from gridorders.plans.publishing import Destinations, publish_reports
from gridorders.plans.reports import MAIN_REPORT_SCHEMA
from gridorders.run_file import RunConfig, read_run_file
from gridorders.session import build_session
from gridorders.sinks.reports import logged_stage, require_disjoint_paths, write_parquet
from gridorders.sources.parquet import ParquetFiles
from gridorders.sources.tables import Tables, parquet_folder_sources
from gridorders.streaming.job import read_parquet_stream


def _publish(spark: SparkSession, run: RunConfig, options: argparse.Namespace) -> None:
    destinations = (
        Destinations.below(options.output) if options.output else run.destinations
    )
    if options.history:
        require_disjoint_paths(
            spark, options.history, destinations.main, destinations.repeats
        )
        Tables(spark, run.sources).require_outside(options.history)
    publish_reports(spark, run.sources, run.config, destinations, run.headings).show()
    if options.history:
        report_source = ParquetFiles(destinations.main, columns=run.headings)
        with logged_stage("add the main report to its history"):
            report = report_source.read(spark, MAIN_REPORT_SCHEMA)
            ReportHistory(spark, options.history).add(
                report, run.config.as_of, copy=False
            )


def _restore(spark: SparkSession, run: RunConfig, options: argparse.Namespace) -> None:
    require_disjoint_paths(spark, options.history, options.output)
    history = ReportHistory(spark, options.history)
    as_of = run.config.as_of
    if not any(published_at <= as_of for published_at in history.times()):
        raise ValueError(f"{options.history} has no publication up to {as_of}")
    with logged_stage(f"restore the main report of {as_of}"):
        write_parquet(
            history.restore(as_of).withColumnsRenamed(run.headings), options.output
        )


def _run_job(spark: SparkSession, run: RunConfig, options: argparse.Namespace) -> None:
    job = batch_jobs()[options.job]
    common_kwargs = {"config": run.config, "output": options.output}
    accepted_params = common_kwargs.keys() & inspect.signature(job).parameters.keys()
    job_kwargs = tomllib.loads("\n".join(options.set))
    Tables(spark, run.sources).require_outside(
        *filter(None, [options.output, options.save])
    )
    with logged_stage(options.job):
        result = job(
            spark,
            run.sources,
            **{name: common_kwargs[name] for name in accepted_params},
            **job_kwargs,
        )
        if options.save:
            write_parquet(result, options.save)
        else:
            result.show()


def _run_streaming_job(
    spark: SparkSession, run: RunConfig, options: argparse.Namespace
) -> None:
    job_class = STREAMS[options.job]
    tables = Tables(spark, run.sources)
    job = job_class(
        spark,
        options.state,
        *(tables[name] for name in job_class.static_inputs),
        run.config,
    )
    streams = [
        read_parquet_stream(
            spark, f"{options.inbox}/{name}", name, options.files_per_batch
        )
        for name in job_class.inputs
    ]
    with logged_stage(options.job):
        job.start(*streams, every=options.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--run-file", help="TOML file with sources, outputs and rules")
    common.add_argument(
        "--data", help="folder with <name>.parquet for inputs not in the run file"
    )
    common.add_argument(
        "--as-of", type=datetime.fromisoformat, help="local time; default: now"
    )
    common.add_argument(
        "--log-file", help="file to append the log to, instead of showing it"
    )

    parser = argparse.ArgumentParser(prog="gridorders", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the batch jobs and streams")

    publish = commands.add_parser(
        "publish", parents=[common], help="publish both reports"
    )
    publish.add_argument("--output", help="folder for both reports and the marker")
    publish.add_argument(
        "--history", help="folder that keeps every published main report"
    )
    publish.set_defaults(action=_publish)

    restore = commands.add_parser(
        "restore", parents=[common], help="restore a main report"
    )
    restore.add_argument(
        "--history", required=True, help="folder that publish was given"
    )
    restore.add_argument(
        "--output", required=True, help="folder for the report in force --as-of"
    )
    restore.set_defaults(action=_restore)

    run = commands.add_parser("run", parents=[common], help="run one batch job")
    run.add_argument("job", choices=batch_jobs(), metavar="job")
    run.add_argument(
        "--output", help="folder for the files or the model that the job writes"
    )
    run.add_argument(
        "--save", help="folder to write the job's rows to, instead of showing some"
    )
    run.add_argument(
        "--set", action="append", default=[], help="job parameter, as in metres=250"
    )
    run.set_defaults(action=_run_job)

    stream = commands.add_parser(
        "stream", parents=[common], help="start or resume a stream"
    )
    stream.add_argument("job", choices=STREAMS, metavar="job")
    stream.add_argument(
        "--inbox", required=True, help="folder with a subfolder per arriving input"
    )
    stream.add_argument(
        "--state", required=True, help="folder for the table and the progress"
    )
    stream.add_argument(
        "--every", help="interval such as '5 minutes'; default: catch up and stop"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.set_defaults(action=_run_streaming_job)
    return parser


def _format_job_list() -> str:
    commands = {f"run {name}": job for name, job in batch_jobs().items()}
    commands |= {f"stream {name}": job for name, job in STREAMS.items()}
    lines = (
        f"{name:40}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in commands.items()
    )
    return "\n".join(lines)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate so the process exits with a non-zero status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(_format_job_list())
        return

    run = read_run_file(options.run_file)
    if options.data:
        run = replace(
            run, sources={**parquet_folder_sources(options.data), **run.sources}
        )
    if options.as_of:
        run = replace(run, config=replace(run.config, as_of=options.as_of))
    if options.command in ("publish", "run") and not run.sources:
        parser.error("name the sources with --data or in a run file")
    if options.command == "publish" and not (options.output or run.destinations):
        parser.error("name the destination with --output or in a run file")

    logging.basicConfig(
        filename=options.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("gridorders").setLevel(logging.INFO)
    options.action(build_session(), run, options)
