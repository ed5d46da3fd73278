"""Command-line interface: one command per streaming job, plus commands for batch loads and predefined queries."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from streamguard.cli import live, places, stored
from streamguard.cluster import get_session


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands. `@FILE` reads arguments from a file, one per line."""
    help_options = {
        "epilog": places.__doc__,
        "formatter_class": RawDescriptionHelpFormatter,
    }
    parser = ArgumentParser("streamguard", fromfile_prefix_chars="@", **help_options)
    subparsers = parser.add_subparsers(
        title="commands", dest="command", metavar="COMMAND", required=True
    )
    for name, (action, *arguments) in (live.COMMANDS | stored.COMMANDS).items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, **help_options
        )
        subparser.set_defaults(action=action)
        for argument in (*arguments, *places.CONNECTOR_ARGS):
            subparser.add_argument(argument.flag, **argument.details)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A streaming job runs until it is stopped or any of its queries fails."""
    args = build_parser().parse_args(argv)
    spark = get_session(f"streamguard {args.command}")
    if job := args.action(args, places.Places.from_args(spark, args)):
        job.wait()
