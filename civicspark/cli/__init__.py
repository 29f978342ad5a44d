"""Command-line interface. Each command runs one job to completion and exits non-zero on failure."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from civicspark.cli import jobs, loads, options, reports
from civicspark.session import build_session

log = logging.getLogger(__name__)

COMMANDS = loads.COMMANDS | jobs.COMMANDS | reports.COMMANDS


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each handler's docstring as its command's help text."""
    parser = argparse.ArgumentParser(
        "civicspark", description="City open-data analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, *arguments) in COMMANDS.items():
        doc = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(run=handler)
        for add_argument in (*arguments, options.NOW, options.MASTER):
            add_argument(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("civicspark").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
