"""The command line: `python -m apptally COMMAND`. Every command prints one line of JSON."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, is_dataclass

from apptally.cli.commands import COMMANDS
from apptally.cli.options import Invocation
from apptally.session import build_session


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _to_json_serializable(value: object) -> object:
    return asdict(value) if is_dataclass(value) else str(value)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="apptally", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("apptally").setLevel(logging.INFO)
    try:
        result = args.action(Invocation(build_session(dict(args.conf or ())), args))
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.error(str(error))
    print(json.dumps(result, default=_to_json_serializable))
