"""The command line: the flow's steps, for a scheduler to call, and every job by its name.

A step prints its counts as one line of JSON, and a stream logs those of each batch. A job
prints its first rows or writes all.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

from tallyrail.entities import ENTITIES, ENTITY_BY_NAME
from tallyrail.functions.times import resolve_run_time, utc
from tallyrail.jobs import discover_jobs, discover_tables
from tallyrail.plans import export, extract, flow, ingest, process, upkeep
from tallyrail.reports import lookups
from tallyrail.session import build_session
from tallyrail.sources.broker import Broker
from tallyrail.sources.catalog import WATERMARKS
from tallyrail.sources.database import Database
from tallyrail.sources.dumps import write_dump
from tallyrail.sources.layers import Installation
from tallyrail.sources.warehouse import ConcurrentChange
from tallyrail.streaming.flow import follow_topics
from tallyrail.streaming.runner import Pace

log = logging.getLogger("tallyrail")

# Failures whose message says all that the user needs; others keep their traceback.
_EXPECTED_ERRORS = (
    AnalysisException,
    ConcurrentChange,
    FileNotFoundError,
    IllegalArgumentException,
    extract.MissingMark,
    flow.LayersDisagree,
)

# How a job's parameter becomes an option, by its annotation. Other parameters keep their defaults.
_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "Sequence[str]": {"nargs": "+"},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": utc},
    "Sequence[datetime]": {"type": utc, "nargs": "+"},
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = options.run(
            SparkSession.getActiveSession() or build_session(), options
        )
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    if result is not None:
        print(json.dumps(_to_serializable(result)))
    return 0


def _install(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Set up an installation over the Parquet tables of a folder."""
    if options.fresh:
        site = flow.install(spark, options.data_dir, options.installation)
    else:
        site = Installation.open(
            spark, options.data_dir, options.installation, [WATERMARKS]
        )
    return {
        "installation": site.root,
        "adopted": sorted(site.warehouse.snapshot(0).adopted),
    }


def _extract(
    spark: SparkSession, options: argparse.Namespace
) -> list[extract.ExtractResult]:
    """Publish the new core rows and move the marks."""
    entities = (
        [ENTITY_BY_NAME[name] for name in options.entity]
        if options.entity
        else ENTITIES
    )
    database = options.jdbc_url and Database(options.jdbc_url, options.jdbc_options)
    site = Installation(spark, options.installation)
    return extract.extract(
        site, entities, database=database, publisher=_build_broker(options)
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> ingest.IngestResult:
    """Land the waiting messages, or those of a dump, in the raw table."""
    site = Installation(spark, options.installation)
    return (
        ingest.replay_dump(site, options.dump_dir)
        if options.dump_dir
        else ingest.ingest(site)
    )


def _process(spark: SparkSession, options: argparse.Namespace) -> process.ProcessResult:
    """Validate the oldest waiting events and upsert them into the stage tables."""
    result = process.process(
        Installation(spark, options.installation),
        None if options.all else options.batch_size,
    )
    if options.export:
        _export(spark, options)
    return result


def _flow(spark: SparkSession, options: argparse.Namespace) -> flow.FlowResult:
    """Extract, ingest and process, one after the other."""
    result = flow.run_flow(Installation(spark, options.installation))
    if options.export:
        _export(spark, options)
    return result


def _export(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Write the changed stage tables out as plain Parquet folders."""
    return {
        e.name: folder
        for e, folder in export.export_stage(
            Installation(spark, options.installation)
        ).items()
    }


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Make the lookup tables anew, so that account lookups have no newer rows to read beside them."""
    for entity in lookups.LOOKUP_TABLES:
        lookups.rebuild_lookup_table(Installation(spark, options.installation), entity)


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the topics as a stream."""
    follow_topics(
        Installation(spark, options.installation),
        _build_stream_config(options),
        _build_broker(options),
        options.and_process,
    )


def _dump(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write all messages to a new folder as JSON lines."""
    write_dump(
        Installation(spark, options.installation).layers().messages(), options.dump_dir
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Merge the parts of the tables that lie in several."""
    site = Installation(spark, options.installation)
    return {
        "compacted": upkeep.compact_tables(
            site, discover_tables().values(), options.max_parts, options.whole
        )
    }


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, options: argparse.Namespace
) -> None:
    given = {
        "now": resolve_run_time(None),
        "pace": _build_stream_config(options) if "every" in options else None,
        **vars(options),
    }
    result = job(
        spark,
        **{
            name: given[name]
            for name in inspect.signature(job).parameters
            if name in given
        },
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyrail", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function: Callable, run: Callable) -> argparse.ArgumentParser:
        text = inspect.getdoc(function).replace("``", "")
        added = commands.add_parser(
            function.__name__.lstrip("_"), help=text.splitlines()[0], description=text
        )
        added.set_defaults(run=run)
        return added

    steps = {}
    for step in (
        _install,
        _extract,
        _ingest,
        _process,
        _flow,
        _follow,
        _export,
        _index,
        _dump,
        _compact,
    ):
        steps[step] = command(step, step)
        steps[step].add_argument("installation", help="the installation's folder")
    _add_step_options(steps)
    for job in discover_jobs().values():
        _add_job_options(command(job, partial(_run_job, job)), job)
    return parser


def _add_step_options(steps: dict[Callable, argparse.ArgumentParser]) -> None:
    with_default = "default: %(default)s"
    from_file = {"type": _json_file, "default": {}, "metavar": "FILE"}
    steps[_install].add_argument(
        "--data-dir", required=True, help="the folder of the tables to start from"
    )
    steps[_install].add_argument(
        "--fresh",
        action="store_true",
        help="take only the core tables, with marks of 0",
    )
    steps[_extract].add_argument(
        "--entity", action="append", choices=list(ENTITY_BY_NAME), help="default: all"
    )
    steps[_extract].add_argument(
        "--jdbc-url", help="read this database instead of the core tables"
    )
    steps[_extract].add_argument(
        "--jdbc-options", **from_file, help="a JSON file of further JDBC options"
    )
    steps[_ingest].add_argument(
        "--dump-dir", help="land this dump instead of the topics"
    )
    steps[_process].add_argument(
        "--batch-size", type=_positive, default=process.BATCH_SIZE, help=with_default
    )
    steps[_process].add_argument(
        "--all", action="store_true", help="take the whole backlog as one batch"
    )
    steps[_follow].add_argument(
        "--and-process",
        action="store_true",
        help="process each batch once it has landed",
    )
    _add_state_partitions_option(steps[_follow])
    steps[_dump].add_argument("dump_dir", help="the folder to make")
    steps[_compact].add_argument(
        "--max-parts", type=_positive, default=upkeep.MAX_PARTS, help=with_default
    )
    steps[_compact].add_argument(
        "--whole", action="store_true", help="rewrite each such table's first part too"
    )
    for step in (_process, _flow):
        steps[step].add_argument(
            "--export",
            action="store_true",
            help="end by exporting the changed stage tables",
        )
    for step in (_extract, _follow):
        steps[step].add_argument(
            "--kafka-servers", help="use this broker instead of the topic folders"
        )
        steps[step].add_argument(
            "--kafka-options", **from_file, help="a JSON file of further Kafka options"
        )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "data_dir", help="a folder of Parquet tables, or an installation"
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        kind = parameter.annotation.removesuffix(" | None")
        if kind == "Pace":
            _add_state_partitions_option(parser)
        elif kind in _ARGPARSE_KWARGS_BY_TYPE:
            default = (
                "the current time" if parameter.name == "now" else parameter.default
            )
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=argparse.SUPPRESS,
                help=f"default: {default}",
                **_ARGPARSE_KWARGS_BY_TYPE[kind],
            )


def _add_state_partitions_option(parser: argparse.ArgumentParser) -> None:
    hint = 'keep running, with a batch at this interval, such as "1 minute"'
    parser.add_argument("--every", metavar="INTERVAL", help=hint)
    parser.add_argument(
        "--state-partitions", type=_positive, help="fixed at a stream's first start"
    )


def _build_stream_config(options: argparse.Namespace) -> Pace:
    return Pace(options.every, state_partitions=options.state_partitions)


def _build_broker(options: argparse.Namespace) -> Broker | None:
    return (
        Broker(options.kafka_servers, options.kafka_options)
        if options.kafka_servers
        else None
    )


def _positive(text: str) -> int:
    if not text.isdigit() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not a positive whole number")
    return int(text)


def _json_file(path: str) -> dict[str, str]:
    """Options come from a file so that credentials stay off the command line."""
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _to_serializable(result: object) -> object:
    if hasattr(result, "_asdict"):
        return {
            name: _to_serializable(value) for name, value in result._asdict().items()
        }
    return (
        [_to_serializable(item) for item in result]
        if isinstance(result, list)
        else result
    )
