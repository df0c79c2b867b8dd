"""Command-line interface with one subcommand per function in `batch` and `streams`.

The function name, with dashes, becomes the subcommand and its docstring the help text. Each
parameter after the Spark session becomes an option, configured in `OPTIONS` and required unless it
has a default.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kickstand import plans
from kickstand.cli import batch, streams
from kickstand.jobs.usage import VIEW_NAMES
from kickstand.session import build_session
from kickstand.sources.topics import open_topic

COMMANDS = {
    handler.__name__.replace("_", "-"): handler
    for handler in (*batch.COMMANDS, *streams.COMMANDS)
}

_TOPIC_HELP = (
    "topic: a Parquet folder or kafka://host:port/name, optionally with ?batch_size=N"
)
OPTIONS = {
    "status": {"type": open_topic, "help": f"the status {_TOPIC_HELP}"},
    "info": {"type": open_topic, "help": f"the station information {_TOPIC_HELP}"},
    "weather": {
        "type": open_topic,
        "help": f"the weather {_TOPIC_HELP} or ?zone=Area/City",
    },
    "topic": {"type": open_topic, "help": f"the target {_TOPIC_HELP}"},
    "feed": {
        "choices": batch.FEEDS_BY_NAME,
        "help": "the feed to which the responses belong",
    },
    "responses": {"help": "the Parquet folder in which the HTTP answers land"},
    "landings": {
        "nargs": 3,
        "metavar": ("STATUS", "INFO", "WEATHER"),
        "help": "the three folders in which the HTTP answers land",
    },
    "archive": {"help": "a Parquet table of decoded older messages"},
    "model": {"help": "the folder of a saved model"},
    "data": {
        "help": "a folder with the tables <feed>_<archive|topic|responses>.parquet"
    },
    "name": {
        "choices": plans.catalog(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": f"Spark SQL over the views {', '.join(VIEW_NAMES)}"},
    "table": {"help": "the name of the table that takes the result"},
    "target_mb": {"type": int, "help": "the size up to which files are merged"},
    "keep_days": {"type": int, "help": "for how many days readings are kept whole"},
    "output": {"help": "the folder under which results and checkpoints are kept"},
    "every": {"help": 'keep running at this interval, such as "30 seconds"'},
    "jdbc_url": {"help": "also replace the tables in this database"},
    "jdbc_connections": {
        "type": int,
        "help": "how many writers it takes at once; 1 for SQLite",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kickstand").setLevel(logging.INFO)
    COMMANDS[options.pop("command")](spark or build_session(), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("kickstand")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser
