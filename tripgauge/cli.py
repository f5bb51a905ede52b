"""Command-line interface, with one subcommand per function registered in ``tripgauge.commands``.

A function's keyword-only parameters become the subcommand's options. The exit status is 0 on
success, 1 if a quality gate or reproducibility check fails, and 2 if the job cannot run.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from pathlib import Path

from tripgauge.commands import COMMANDS, Context
from tripgauge.errors import CheckFailedError, TripgaugeError
from tripgauge.session import get_or_create_session
from tripgauge.settings import DEFAULTS, Settings

log = logging.getLogger("tripgauge")

_OPTION_PARSERS = {
    float: float,
    int | None: int,
    datetime | None: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    overrides = options.pop("settings") + options.pop("set")
    spark_options = dict(pair.partition("=")[::2] for pair in options.pop("spark"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        settings = reduce(Settings.updated_from_toml, overrides, DEFAULTS)
        spark = get_or_create_session(f"tripgauge {name}", spark_options)
        COMMANDS[name](Context(spark, settings), **options)
    except TripgaugeError as error:
        log.error("%s", error)
        return 1 if isinstance(error, CheckFailedError) else 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    repeatable = {"action": "append", "default": []}
    common.add_argument(
        "--settings",
        type=_read_text_file,
        metavar="FILE",
        help="TOML settings",
        **repeatable,
    )
    common.add_argument(
        "--set", metavar="KEY=VALUE", help="one setting, after the files", **repeatable
    )
    common.add_argument(
        "--spark", metavar="KEY=VALUE", help="one option of the session", **repeatable
    )

    parser = argparse.ArgumentParser(prog="tripgauge")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=docstring.splitlines()[0],
            description=docstring,
        )
        for param in inspect.signature(function, eval_str=True).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(flag, **_argument_kwargs(param))
    return parser


def _argument_kwargs(param: inspect.Parameter) -> dict:
    if param.annotation is bool:
        return {"action": "store_true"}
    arg_type = _OPTION_PARSERS.get(param.annotation, str)
    if param.default is param.empty:
        return {"type": arg_type, "required": True}
    return {"type": arg_type, "default": param.default}


def _read_text_file(path: str) -> str:
    try:
        return Path(path).read_text()
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
