"""Command-line interface with one command for each report, job and stream.

Commands and their options are generated from the library functions' names and signatures, so the
CLI stays in sync with the library.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from subtally import views
from subtally.billing import queries as billing_queries
from subtally.functions.dates import DEFAULT_AS_OF, to_utc
from subtally.ingest import queries as ingest_queries
from subtally.learning import queries as learning_queries
from subtally.metrics import queries as metric_queries
from subtally.plans import (
    billing,
    loads,
    publishing,
    rebuild,
    scoring,
    setup,
    summaries,
)
from subtally.quality import queries as quality_queries
from subtally.schema import SchemaError
from subtally.session import build_session, checkpoint, temporary_staging
from subtally.sources.books import ConcurrentCommitError
from subtally.sources.json_records import export_json
from subtally.streaming import events, inbound, payments, settlement
from subtally.streaming.runner import Pace

log = logging.getLogger(__name__)

EXIT_CHECK_FAILED = 1
EXIT_CANNOT_RUN = 2

_REPORTS = (
    metric_queries,
    billing_queries,
    ingest_queries,
    quality_queries,
    learning_queries,
)
_JOBS = (setup, loads, billing, rebuild, summaries, scoring, publishing)
_STREAMS = (events, inbound, payments, settlement)

# Every public function in these modules that takes a ``spark`` parameter becomes a command.
COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_REPORTS, *_JOBS, *_STREAMS, views)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "spark" in inspect.signature(function).parameters
}

_HELP = {
    "source": "folder with the books and feeds",
    "target": "folder to write to; where it may be left out, that makes a trial run",
    "query": "a SELECT statement in Spark SQL",
    "table": "name of the table",
    "url": "JDBC URL of the database",
    "range_column": "date or timestamp column by which the table is divided",
    "ranges": "how many connections read each table",
    "events_table": "name of the event log in the database",
    "first_day": "first day of the span, as YYYY-MM-DD",
    "last_day": "last day of the span, as YYYY-MM-DD",
    "n": "how many rows make the top",
    "as_of": f"time of the run, in ISO format or 'now' (default {DEFAULT_AS_OF:%Y-%m-%d})",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 0 on success, 1 for a failed check, 2 on error."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    if options.get("target") and options.get("as_of") is DEFAULT_AS_OF:
        parser.error("a run that writes to a target must be given --as-of")
    function = COMMANDS[options.pop("command")]
    output = options.pop("output")
    output_format = options.pop("format")
    num_rows = options.pop("show")
    if "interval" in options:
        options["pace"] = Pace(options.pop("interval"), options.pop("files_per_batch"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("subtally").setLevel(logging.INFO)

    spark = build_session()
    try:
        with temporary_staging(spark):
            return _output_result(
                function(spark, **options), output, output_format, num_rows
            )
    except (SchemaError, ConcurrentCommitError) as error:
        log.error("%s", error)
    except AnalysisException as error:
        log.error("%s", error.getMessage())
    except Exception:
        # An uncaught exception would exit with 1 and be mistaken for a failed check.
        log.exception("%s failed", function.__name__)
    return EXIT_CANNOT_RUN


def _output_result(
    result: DataFrame, output: str | None, output_format: str, num_rows: int
) -> int:
    """Print or save a result, and return the exit code."""
    has_checks = "passed" in result.columns
    if has_checks:
        result = checkpoint(result)
    if output is None:
        result.show(num_rows, truncate=False)
    elif output_format == "json":
        export_json(result, output)
    else:
        result.write.parquet(output)
    has_failure = has_checks and not result.where(~col("passed")).isEmpty()
    return EXIT_CHECK_FAILED if has_failure else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="subtally", description=__doc__.partition("\n")[0]
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="new folder to save the whole result in"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "json"), default="parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="rows to print without --output"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is Pace:
        parser.add_argument(
            "--interval", help="keep running, with a batch every e.g. '1 minute'"
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="most files in one batch"
        )
        return
    converters = {date: date.fromisoformat, int: int, float: float}
    converters |= dict.fromkeys((datetime, datetime | None), _timestamp)
    is_required = parameter.default is inspect.Parameter.empty
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=converters.get(parameter.annotation, str),
        required=is_required,
        default=None if is_required else parameter.default,
        help=_HELP.get(parameter.name),
    )


def _timestamp(text: str) -> datetime:
    return (
        datetime.now(timezone.utc)
        if text == "now"
        else to_utc(datetime.fromisoformat(text))
    )
