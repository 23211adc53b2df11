"""Build a command-line interface from function signatures.

A command is a function that takes a SparkSession as its first argument. Its remaining positional parameters become
positional arguments, its keyword-only parameters become options, and its docstring becomes the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from claimloom.session import get_session
from claimloom.sources.parquet import write_parquet

MAX_DISPLAY_ROWS = 50

Command = Callable[..., DataFrame | None]


@dataclass(frozen=True)
class CommandLine:
    """A CLI with one subcommand for each function decorated with :meth:`command`."""

    program: str
    description: str
    commands: dict[str, Command] = field(default_factory=dict)

    def command(self, func: Command) -> Command:
        """Register a function as a subcommand. If it returns a DataFrame, that is shown or written to ``--output``."""
        self.commands[func.__name__.replace("_", "-")] = func
        return func

    def run(self, argv: Sequence[str] | None = None) -> None:
        """Parse the arguments and run the selected subcommand."""
        args = vars(self._parser().parse_args(argv))
        name = args.pop("command")
        output_path = args.pop("output", None)
        logging.basicConfig()
        logging.getLogger("claimloom").setLevel(logging.INFO)
        try:
            result = self.commands[name](get_session(f"{self.program} {name}"), **args)
        except (ValueError, FileNotFoundError) as exc:
            raise SystemExit(f"{self.program} {name}: {exc}") from exc
        if output_path:
            write_parquet(result, output_path)
        elif result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=False)

    def _parser(self) -> argparse.ArgumentParser:
        parser = argparse.ArgumentParser(self.program, description=self.description)
        subparsers = parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )
        for name, func in self.commands.items():
            subparser = subparsers.add_parser(
                name, help=func.__doc__, description=func.__doc__
            )
            signature = inspect.signature(func)
            for parameter in list(signature.parameters.values())[1:]:
                _add_argument(subparser, parameter)
            if signature.return_annotation is DataFrame:
                subparser.add_argument(
                    "--output",
                    help=f"a Parquet folder for all rows; else show {MAX_DISPLAY_ROWS}",
                )
        return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        choices = (
            get_args(parameter.annotation)
            if get_origin(parameter.annotation) is Literal
            else None
        )
        help_text = "one of: %(choices)s" if choices else None
        parser.add_argument(
            parameter.name,
            metavar=parameter.name.upper(),
            choices=choices,
            help=help_text,
        )
    elif parameter.default is False:
        parser.add_argument(option, action="store_true")
    elif isinstance(parameter.default, int | float):
        parser.add_argument(
            option, default=parameter.default, type=type(parameter.default)
        )
    else:
        is_multi_value = isinstance(parameter.default, tuple)
        parser.add_argument(
            option, default=parameter.default, nargs="+" if is_multi_value else None
        )
