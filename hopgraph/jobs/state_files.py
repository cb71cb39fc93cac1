"""Jobs that read, write and advance BFS state stored as text files."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hopgraph.filesystem import require_path_absent
from hopgraph.functions.colors import IS_GRAY
from hopgraph.jobs.edge_files import write_initial_state
from hopgraph.operators import state as S
from hopgraph.operators.adjacency import adjacency_text
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.scratch import scratch_scope
from hopgraph.sources import state_text
from hopgraph.sources.text import default_quarantine_dir, read_lines, write_lines
from hopgraph.sources.versions import Version, VersionStore

log = logging.getLogger(__name__)

_MAX_CONCURRENT_ROUNDS = 4


@dataclass(frozen=True)
class Fixpoint:
    """Result of a converged file-based search: the last round, its directory and its state."""

    last_round: int
    folder: str
    state: DataFrame


def load_state_table(
    spark: SparkSession,
    state_dir: str,
    output_dir: str,
    *,
    quarantine_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Store state files as a typed Parquet table, one row per accepted line, and return it."""
    require_path_absent(spark, output_dir)
    parsed = state_text.parse_state_lines(read_lines(spark, state_dir))
    valid_df = parsed.quarantine(
        quarantine_dir or default_quarantine_dir(output_dir), strict
    )
    state = state_text.with_neighbor_arrays(valid_df)
    state.write.parquet(output_dir)
    return spark.read.schema(state.schema).parquet(output_dir)


def export_state(
    state: DataFrame,
    output_dir: str,
    *,
    infinity: int = state_text.INFINITY_32,
    quarantine_dir: str | None = None,
) -> None:
    """Write a typed state as state files, quarantining rows the format cannot represent."""
    valid_df = _quarantine_unwritable_rows(
        state, state_text.STATE_RESERVED_CHARS, output_dir, quarantine_dir
    )
    write_lines(state_text.state_lines(valid_df, infinity), output_dir)


def export_tuples(
    state: DataFrame,
    output_dir: str,
    *,
    single_file: bool = False,
    infinity: int = state_text.INFINITY_64,
    quarantine_dir: str | None = None,
) -> None:
    """Write a typed state as tuple lines, quarantining rows the format cannot represent."""
    valid_df = _quarantine_unwritable_rows(
        state, state_text.TUPLE_RESERVED_CHARS, output_dir, quarantine_dir
    )
    write_lines(
        state_text.format_tuple_lines(valid_df, infinity), output_dir, single_file
    )


def run_state_files(
    spark: SparkSession, state_dir: str, output_root: str, *, strict: bool = False
) -> Fixpoint:
    """Run BFS on state files until two consecutive rounds produce the same state.

    Lines with the same id are merged first. The full state after round ``k`` is written as text to
    ``<output_root>/round-<k>``, and rejected lines go to ``<output_root>/rejected-00000``. A rerun
    on the same root resumes after the last complete round, and fails if that round's output is
    corrupted.
    """
    parsed = state_text.parse_state_lines(read_lines(spark, state_dir))
    if strict:
        parsed.require_clean()
    VersionStore(spark, output_root, "rejected").once(
        parsed.quarantine, state_dir=state_dir
    )
    return _run_to_fixpoint(
        spark, output_root, lambda: _merge_state_rows(parsed.accepted)
    )


def two_phase_search(
    spark: SparkSession,
    input_dir: str,
    source: str,
    output_root: str,
    *,
    strict: bool = False,
) -> Fixpoint:
    """Build an initial state from edge files, then run it to convergence, all as text files.

    A rerun on the same root skips completed phases and rounds. It fails if the root was
    initialized with a different input or source.
    """
    initial = VersionStore(spark, output_root, "initial").once(
        lambda path: write_initial_state(spark, input_dir, source, path, strict=strict),
        input_dir=input_dir,
        source=source,
    )
    return _run_to_fixpoint(spark, output_root, lambda: _read_state(spark, initial))


def _quarantine_unwritable_rows(
    state: DataFrame, reserved: str, output_dir: str, quarantine_dir: str | None
) -> DataFrame:
    require_path_absent(state.sparkSession, output_dir)
    validated = state_text.validate_for_text_output(state, reserved)
    return validated.quarantine(quarantine_dir or default_quarantine_dir(output_dir))


def _read_state(spark: SparkSession, stored: Version) -> DataFrame:
    return state_text.parse_state_lines_strict(read_lines(spark, stored.path))


def _merge_state_rows(rows: DataFrame) -> DataFrame:
    """Merge rows by id, keeping the minimum distance, darkest color and all neighbors, sorted."""
    adjacency_lists = adjacency_text(
        S.explode_edges(state_text.with_neighbor_arrays(rows))
    )
    return S.with_adjacency_lists(S.aggregate_status(rows), adjacency_lists)


@scratch_scope()
def _run_to_fixpoint(
    spark: SparkSession, output_root: str, first_state: Callable[[], DataFrame]
) -> Fixpoint:
    """Run to convergence from the last complete round, or from ``first_state`` if there is none."""
    rounds = VersionStore(spark, output_root, "round", first=1)
    latest = rounds.latest()
    if latest is None:
        _write_rounds(materialize(first_state(), active=IS_GRAY), rounds)
    else:
        resumed = materialize(_read_state(spark, latest), active=IS_GRAY)
        latest.require(n_lines=resumed.rows)
        if not latest.facts["unchanged"]:
            _write_rounds(resumed, rounds)
    latest = rounds.latest()
    log.info("the state stopped changing after %d rounds", latest.number)
    return Fixpoint(latest.number, latest.path, _read_state(spark, latest))


def _write_rounds(start: Materialized, rounds: VersionStore) -> None:
    """Run the search on typed rows, then write each round's state as text, concurrently.

    A round changes the state if and only if it starts with a gray vertex, which then turns black.
    The round that confirms convergence is therefore known without comparing two full states.
    """
    candidates = S.compute_candidates_by_round(
        state_text.with_neighbor_arrays(start.df)
    )
    timeline_df = S.with_round_candidates(start.df, candidates).fillna(
        {"neighbors": ""}
    )
    timeline = materialize(timeline_df, metrics={"n_busy": S.LAST_ACTIVE_ROUND})
    first_round = rounds.next_number()
    round_numbers = range(
        first_round, max(first_round + timeline.metrics["n_busy"], 2) + 1
    )

    def write_round(round_no: int) -> tuple[str, dict[str, int]]:
        path = rounds.free_path(round_no)
        observation = Observation()
        observed_df = S.get_state_after_round(
            timeline.df, round_no - first_round + 1
        ).observe(
            observation,
            F.expr(f"count_if({IS_GRAY}) AS n_gray"),
            F.expr("count(1) AS n_lines"),
        )
        write_lines(state_text.state_lines(observed_df), path)
        return path, observation.get

    with ThreadPoolExecutor(_MAX_CONCURRENT_ROUNDS) as pool:
        for round_no, (path, metrics) in zip(
            round_numbers, pool.map(write_round, round_numbers)
        ):
            rounds.seal(
                round_no,
                path,
                unchanged=round_no == round_numbers[-1],
                n_lines=metrics["n_lines"],
            )
            log.info("round %d: %d on the frontier", round_no, metrics["n_gray"])
