"""A small CLI framework whose command handlers take a SparkSession and the parsed arguments."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shortlist.session import build_session

Args = argparse.Namespace
Handler = Callable[[SparkSession, Args], object]


class CommandLineApp:
    """Register and dispatch subcommands.

    A handler may return a streaming query, which is awaited, or a report, which is printed as JSON.
    """

    def __init__(self, name: str, description: str):
        self._parser = argparse.ArgumentParser(name, description=description)
        self._choice = self._parser.add_subparsers(
            dest="command", required=True, metavar="command"
        )

    def command(
        self, required: str, *settings_classes: type
    ) -> Callable[[Handler], Handler]:
        """Register a command with its ``required`` options, plus one option per settings field."""

        def register(handler: Handler) -> Handler:
            name = _to_kebab_case(handler.__name__)
            help_text = handler.__doc__
            subparser = self._choice.add_parser(
                name, help=help_text, description=help_text
            )
            subparser.set_defaults(handler=handler)
            _add_options(subparser, required.split(), settings_classes)
            return handler

        return register

    def main(self, argv: Sequence[str] | None = None) -> None:
        args = self._parser.parse_args(argv)
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("shortlist").setLevel(logging.INFO)
        app_name = f"{self._parser.prog} {args.command}"
        result = args.handler(
            SparkSession.getActiveSession() or build_session(app_name), args
        )
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif result is not None:
            print(json.dumps(result, indent=1))


def settings_from_args(settings_cls: type, args: Args):
    return settings_cls(
        **{field.name: getattr(args, field.name) for field in fields(settings_cls)}
    )


def _add_options(
    parser: argparse.ArgumentParser,
    required: Sequence[str],
    settings_classes: Sequence[type],
) -> None:
    defaults = {
        field.name: field.default for cls in settings_classes for field in fields(cls)
    }
    for option in dict.fromkeys([*required, *defaults]):
        flag = f"--{_to_kebab_case(option)}"
        default = defaults.get(option)
        if option in required:
            parser.add_argument(flag, required=True)
        else:
            arg_type = str if default is None else type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
