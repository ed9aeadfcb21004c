"""Declaring a command next to the function that carries it out."""

from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, Namespace], DataFrame | None]
Argument = tuple[str, dict]


@dataclass(frozen=True)
class Command:
    """A command that takes its name and its description from ``job``."""

    job: Job
    arguments: tuple[Argument, ...]
    epilog: str | None

    def add_to(self, commands) -> None:
        """Register the command with a parser's subcommands."""
        parser = commands.add_parser(
            self.job.__name__.replace("_", "-"),
            help=self.job.__doc__,
            description=self.job.__doc__,
            epilog=self.epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for name, options in self.arguments:
            parser.add_argument(name, **options)
        parser.set_defaults(job=self.job)


def argument(name: str, purpose: str, **options) -> Argument:
    """An argument, with the options of ``ArgumentParser.add_argument``."""
    if options.get("default"):
        purpose += " (default: %(default)s)"
    return name, {"help": purpose, **options}


def command(
    *arguments: Argument, epilog: str | None = None
) -> Callable[[Job], Command]:
    """Turn a function of the session and the parsed arguments into a :class:`Command`."""
    return lambda job: Command(job, arguments, epilog)
