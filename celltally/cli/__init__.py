"""Command-line interface, with one subcommand per schedulable job."""

import logging
from collections.abc import Sequence

from celltally.cli.arguments import build_parser
from celltally.cli.settings import SettingsError
from celltally.session import build_session
from celltally.storage.workspace import scratch_space


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    settings = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("celltally").setLevel(logging.INFO)
    spark = build_session(f"celltally {settings.command}")
    try:
        with scratch_space(spark):
            settings.run(spark, settings)
    except SettingsError as error:
        parser.error(str(error))
