"""Command-line interface for the file-based jobs: ``python -m hopgraph <job> ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from hopgraph.jobs import edge_files, state_files
from hopgraph.session import build_session


def _run_preview(spark: SparkSession, **options: object) -> None:
    """Show the nearest vertices after one round on edge files with a literal separator."""
    state = edge_files.preview_first_round(spark, **options)
    state.orderBy(state.dist.asc_nulls_last(), "id").show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hopgraph", description="Search follower graph files."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        command = subparsers.add_parser(name, help=summary, description=summary)
        for positional in positionals:
            command.add_argument(positional)
        command.add_argument(
            "--strict", action="store_true", help="fail on any rejected line"
        )
        command.set_defaults(job=job)
        return command

    search = add_command(
        "search", edge_files.search_edge_files, "input_dir", "source", "output_dir"
    )
    search.add_argument(
        "--single-file", action="store_true", help="write exactly one data file"
    )
    preview = add_command(
        "preview", _run_preview, "input_dir", "source", "separator", "quarantine_dir"
    )
    preview.add_argument(
        "--output-dir", help="also write the whole state there, as state files"
    )
    add_command(
        "init", edge_files.write_initial_state, "input_dir", "source", "output_dir"
    )
    add_command("fixpoint", state_files.run_state_files, "state_dir", "output_root")
    add_command(
        "two-phase", state_files.two_phase_search, "input_dir", "source", "output_root"
    )
    add_command("load-edges", edge_files.load_edge_table, "input_dir", "output_dir")
    add_command("load-state", state_files.load_state_table, "state_dir", "output_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and log its progress. Exit with an error on invalid input or existing output."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hopgraph").setLevel(logging.INFO)
    try:
        options.pop("job")(build_session(), **options)
    except (FileExistsError, ValueError) as error:
        raise SystemExit(f"hopgraph: {error}") from error
