"""Helpers for registering CLI commands and their arguments, and for writing or displaying results."""

from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tilth.sources.table import Table

Action = Callable[[SparkSession, Namespace], None]
Argument = tuple[str, dict]


def argument(name: str, help_text: str, **kwargs) -> Argument:
    """Define a CLI argument. ``kwargs`` are passed to ``ArgumentParser.add_argument``."""
    return name, {"help": help_text, **kwargs}


class CommandGroup:
    """A group of subcommands. Each is named after its function and uses the function's docstring as help text."""

    def __init__(self) -> None:
        self._declared: list[tuple[Action, tuple[Argument, ...], str | None]] = []

    def add(
        self, *arguments: Argument, epilog: str | None = None
    ) -> Callable[[Action], Action]:
        def register(action: Action) -> Action:
            self._declared.append((action, arguments, epilog))
            return action

        return register

    def add_to(self, subparsers) -> None:
        for action, arguments, epilog in self._declared:
            parser = subparsers.add_parser(
                action.__name__,
                help=action.__doc__,
                description=action.__doc__,
                epilog=epilog,
                formatter_class=RawDescriptionHelpFormatter,
            )
            parser.set_defaults(action=action)
            for name, kwargs in arguments:
                parser.add_argument(name, **kwargs)


OUTPUT_ARGS = (
    argument(
        "--output",
        "publish the result as a table at this path, and do not show it",
        metavar="PATH",
    ),
    argument(
        "--show",
        "how many rows to show; default: 100",
        type=int,
        default=100,
        metavar="ROWS",
    ),
)


def publish_or_show(df: DataFrame, args: Namespace) -> None:
    """Overwrite the table at ``--output`` if given; otherwise show the DataFrame. See ``OUTPUT_ARGS``."""
    if args.output:
        version = Table(df.sparkSession, args.output).overwrite(df)
        print(f"{args.output}: {version.rows_written} rows")
    else:
        df.show(args.show, truncate=False)
