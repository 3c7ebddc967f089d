"""Command-line interface. Run ``roadpulse <command> --help`` for details on each job."""

import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadpulse.cli import batch, streams
from roadpulse.cli.options import build_parser
from roadpulse.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command using ``spark`` or a new session, and return its exit code."""
    options = vars(build_parser([*batch.COMMANDS, *streams.COMMANDS]).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("roadpulse").setLevel(logging.INFO)
    command = options.pop("command")
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = spark or build_session()
    return command(**options) or 0
