"""Helpers for defining CLI commands and their shared options."""

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from saleslens.plans.publishing.batches import DEFAULT_BATCH_SIZE, DEFAULT_DELAY_SECONDS
from saleslens.sources.topics import FolderTopic, KafkaTopic, Topic

Option = Callable[[ArgumentParser], object]
Action = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand that runs a job."""

    name: str
    description: str
    options: Sequence[Option]
    run: Action

    def add_to(self, subparsers) -> None:
        """Register this command as a subparser."""
        parser = subparsers.add_parser(
            self.name,
            help=self.description.splitlines()[0],
            description=self.description,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for add_option in self.options:
            add_option(parser)
        parser.add_argument(
            "--log-level", help="Spark's log level, such as INFO or ERROR"
        )
        parser.add_argument(
            "--spark-ui", action="store_true", help="serve Spark's web page"
        )
        parser.set_defaults(run=self.run)


def command(*options: Option) -> Callable[[Action], Command]:
    """Return a decorator that wraps a function in a ``Command`` using its name and docstring."""
    return lambda func: Command(
        func.__name__.replace("_", "-"), func.__doc__, options, func
    )


def option(flag: str, help: str, **kwargs) -> Option:
    """Define a CLI option, which is required unless ``default`` or ``action`` is given."""
    required = not {"default", "action"} & kwargs.keys()
    return lambda parser: parser.add_argument(
        flag, help=help, required=required, **kwargs
    )


def broker(parser: ArgumentParser) -> None:
    """Add the topic location and client authentication options."""
    location_group = parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument(
        "--bootstrap-servers", help="Kafka brokers as host:port,host:port"
    )
    location_group.add_argument(
        "--topic-folder", help="a folder with one Parquet subfolder per topic"
    )
    parser.add_argument(
        "--client-config",
        type=Path,
        help="file of Kafka client properties, KEY=VALUE per line",
    )
    parser.add_argument(
        "--client-option",
        type=_key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Kafka client property; may be repeated, and overrides the file",
    )


def read_topic(default: str) -> Option:
    """Define the option for a job's input topic."""
    return option("--read-topic", "the topic to read", default=default)


def write_topic(default: str) -> Option:
    """Define the option for a job's output topic."""
    return option("--write-topic", "the topic to append to", default=default)


HISTORY_OPTION = option("--history", "Parquet table of earlier payments")
OUTPUT_OPTION = option("--output", "folder of the job's output")
THROTTLE_OPTIONS = (
    option(
        "--batch-size",
        "most messages to send at once",
        type=int,
        default=DEFAULT_BATCH_SIZE,
    ),
    option(
        "--delay", "seconds between batches", type=float, default=DEFAULT_DELAY_SECONDS
    ),
)


def open_topic(args: Namespace, name: str) -> Topic:
    """Return the named folder or Kafka topic, as configured by the ``broker`` options."""
    if args.topic_folder:
        return FolderTopic.inside(args.topic_folder, name)
    file_properties = _read_properties(args.client_config) if args.client_config else []
    return KafkaTopic(
        args.bootstrap_servers,
        name,
        client=dict([*file_properties, *args.client_option]),
        partitions=getattr(args, "partitions", None),
        messages_per_batch=getattr(args, "messages_per_batch", None),
    )


def _read_properties(path: Path) -> list[tuple[str, str]]:
    """Parse a properties file into key-value pairs, supporting backslash line continuations."""
    lines = path.read_text(encoding="utf-8").replace("\\\n", "").splitlines()
    return [
        _key_and_value(line) for line in lines if line.strip()[:1] not in ("", "#", "!")
    ]


def _key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key.strip(), value.strip()
