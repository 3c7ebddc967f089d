"""Build an argument parser from command functions.

A function's name, docstring and parameters become a subcommand, its help text and its flags.
Parameters without a default are required, and a ``spark`` parameter receives the Spark session.
"""

import inspect
import re
from argparse import ArgumentParser
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta

from roadpulse.operators.gauge_rules import Threshold
from roadpulse.plans.catalog import discover_queries


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _interval(text: str) -> timedelta | None:
    return None if text == "once" else _seconds(text)


def _rule(text: str) -> tuple[str, list[Threshold]]:
    name, conditions = text.split(":", 1)
    parts = (
        re.split("([<>!=]=|[<>])", condition) for condition in conditions.split(",")
    )
    return name, [
        Threshold(metric.strip(), operator, float(bound))
        for metric, operator, bound in parts
    ]


_OPTIONS = {
    "data": {"help": "folder that holds the input tables as <name>.parquet"},
    "readings": {"help": "Parquet table of decoded readings"},
    "measurements": {"help": "Parquet table of queued measurements"},
    "samples": {"help": "Parquet table of gauge samples"},
    "commits": {"help": "Parquet table of offset commits"},
    "links": {"help": "Parquet table of the links between roads"},
    "reports": {"help": "Parquet table of reported incidents"},
    "topic": {
        "help": "kafka://host:port[/topic], or a folder that stands in for the topic"
    },
    "raw": {"help": "folder of the raw zone"},
    "out": {"help": "folder in which the job publishes its tables"},
    "job": {"help": "the job's own folder: its checkpoint, table and log"},
    "table": {"help": "folder of a published table"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "as listed by `queries`",
    },
    "load": {"help": "name of this load; a name that was used before is skipped"},
    "group": {"help": "consumer group whose commits count"},
    "names": {"nargs": "+", "help": "names of batches in the raw zone's manifest"},
    "destination": {
        "help": "road to travel to; by default the one with the most readings"
    },
    "rule": {
        "type": _rule,
        "action": "append",
        "help": "such as 'jam:traffic_speed<30,traffic_occupancy>50'; by default the dashboard's",
    },
    "offset_bits": {
        "type": int,
        "help": "bits of seq for the offset; the partition has the rest",
    },
    "rows": {"type": int, "help": "number of rows to print"},
    "size": {"type": int, "help": "readings per JSON array"},
    "arrays_per_file": {"type": int, "help": "most arrays in one file; 0 for no limit"},
    "as_of": {
        "type": _instant,
        "help": "ignore readings after this ISO time, by default in UTC",
    },
    "scheduled_at": {
        "type": _instant,
        "help": "ISO time for which the run was scheduled",
    },
    "retry_delay": {"type": _seconds, "help": "seconds to wait before retrying a step"},
    "within": {
        "type": _seconds,
        "help": "seconds to remember a reading; by default for good",
    },
    "every": {
        "type": _interval,
        "help": "seconds between micro-batches, or 'once' to catch up",
    },
    "by_time": {"action": "store_true", "help": "land in folders by date and hour"},
    "first_registered": {
        "action": "store_true",
        "help": "show each series' first sensor only, as a gauge registry does",
    },
}


def build_parser(commands: Iterable[Callable]) -> ArgumentParser:
    """Build a parser whose namespace holds the selected function (``command``) and its options."""
    parser = ArgumentParser(
        prog="roadpulse", description="Road-traffic analytics on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        command_name = _to_kebab_case(command.__name__)
        help_text = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            command_name, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name == "spark":
                continue
            is_required = parameter.default is inspect.Parameter.empty
            extra_kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{_to_kebab_case(name)}", **_OPTIONS[name], **extra_kwargs
            )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
