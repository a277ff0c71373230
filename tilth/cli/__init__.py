"""Command-line interface: ``python -m tilth <command>``, or ``spark-submit tilth/__main__.py <command>``."""

import argparse
import logging
from collections.abc import Sequence

from tilth.cli import layers, reports, upkeep
from tilth.session import start_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tilth", description="Soil and crop analytics on PySpark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (layers, upkeep, reports):
        module.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tilth").setLevel(logging.INFO)
    args.action(start_session(), args)
