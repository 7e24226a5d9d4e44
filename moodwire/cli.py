"""The command line: import files, list and run jobs, or collect tweets from a folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from moodwire.operators.collection import DEFAULT_RULES, CollectorRules
from moodwire.plans.catalog import JOBS
from moodwire.plans.daily_run import run_all_jobs, run_and_store
from moodwire.session import build_session
from moodwire.sources.imports import FILE_KINDS, import_files
from moodwire.sources.tables import store_table
from moodwire.streaming import collector
from moodwire.streaming.sinks import Schedule
from moodwire.streaming.sources import read_line_stream

_OPTION_PARSERS = {str: str, str | None: str, int: int}


def main(argv: Sequence[str] | None = None) -> None:
    run_cli(_build_parser(), argv)


def run_cli(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Configure logging, parse `argv` and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("moodwire").setLevel(logging.INFO)
    arguments = parser.parse_args(argv)
    arguments.command(arguments)


def add_job_commands(subparsers, jobs: Mapping[str, Callable]) -> None:
    """Register the ``list`` and ``run`` subcommands for a job catalog."""
    subparsers.add_parser("list", help="list the jobs").set_defaults(
        command=_list, jobs=jobs
    )

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.set_defaults(command=_run, jobs=jobs)
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--output", help="a new folder for the result, which is otherwise shown"
    )
    run_parser.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an optional parameter of the job's function",
    )


def _import(arguments: argparse.Namespace) -> None:
    import_files(build_session(), arguments.kind, arguments.files, arguments.data)


def _list(arguments: argparse.Namespace) -> None:
    for name, job in arguments.jobs.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job = arguments.jobs[arguments.job]
    options = _parse_job_options(job, dict(arguments.option))
    if arguments.output:
        write_output = partial(store_table, path=arguments.output)
        run_and_store(job, write_output, build_session(), arguments.data, **options)
    else:
        job(build_session(), arguments.data, **options).show(truncate=60)


def _parse_job_options(
    job: Callable, raw_options: Mapping[str, str]
) -> dict[str, str | int]:
    """Validate and convert `raw_options` based on the job's optional str and int parameters."""
    parsers = {
        name: _OPTION_PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
        and parameter.annotation in _OPTION_PARSERS
    }
    try:
        return {name: parsers[name](value) for name, value in raw_options.items()}
    except (KeyError, ValueError) as error:
        supported = sorted(parsers) or "none"
        raise SystemExit(
            f"bad option {error}; {job.__name__} takes {supported}"
        ) from error


def _run_all(arguments: argparse.Namespace) -> None:
    run_all_jobs(build_session(), arguments.data, arguments.output).show(truncate=False)


def _collect(arguments: argparse.Namespace) -> None:
    rules = CollectorRules(
        arguments.keywords, arguments.languages, arguments.url_prefix
    )
    lines = read_line_stream(build_session(), arguments.lines)
    config = Schedule(arguments.checkpoint, arguments.every)
    if arguments.monitor:
        monitor_dirs = (
            f"{arguments.monitor}/{name}" for name in ("quarantine", "counts")
        )
        collection = collector.MonitoredCollection(arguments.output, *monitor_dirs)
        collection.start(lines, config, rules).awaitTermination()
    else:
        statuses = collector.decode_status_stream(lines)
        collector.monitor_query(
            collector.collect_to_csv(statuses, arguments.output, config, rules)
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="moodwire", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    import_parser = subparsers.add_parser(
        "import", help="append files to the input table they belong in"
    )
    import_parser.set_defaults(command=_import)
    import_parser.add_argument("kind", choices=FILE_KINDS)
    import_parser.add_argument("files", help="a file, a folder or a glob")
    import_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )

    add_job_commands(subparsers, JOBS)

    run_all_parser = subparsers.add_parser(
        "run-all", help="run and store the thirteen main jobs"
    )
    run_all_parser.set_defaults(command=_run_all)
    run_all_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_all_parser.add_argument(
        "--output", required=True, help="gets one folder per job"
    )

    collect_parser = subparsers.add_parser(
        "collect", help="collect tweets from files of JSON lines"
    )
    collect_parser.set_defaults(command=_collect)
    collect_parser.add_argument(
        "--lines", required=True, help="the folder that the files arrive in"
    )
    collect_parser.add_argument(
        "--output", required=True, help="the CSV folder to append to"
    )
    collect_parser.add_argument(
        "--checkpoint", required=True, help="where progress is kept for restarts"
    )
    collect_parser.add_argument(
        "--monitor",
        help="gets failing lines and hourly counts; give it at every start or at none",
    )
    collect_parser.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    collect_parser.add_argument("--keywords", nargs="+", default=DEFAULT_RULES.keywords)
    collect_parser.add_argument(
        "--languages", nargs="+", default=DEFAULT_RULES.languages
    )
    collect_parser.add_argument("--url-prefix", default=DEFAULT_RULES.url_prefix)
    return parser
