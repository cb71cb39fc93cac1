"""Jobs that read raw edge files.

Each job takes a ``quarantine_dir`` for rejected lines (next to the output by default) and a
``strict`` flag that fails the job on any rejected line before results are written. Jobs never write
into an existing directory, and a job that failed before creating its output is safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.filesystem import require_path_absent
from hopgraph.operators import search
from hopgraph.operators.adjacency import adjacency_text
from hopgraph.operators.state import init_state
from hopgraph.plans.materialize import materialize
from hopgraph.plans.scratch import scratch_scope
from hopgraph.sources import edge_text, state_text
from hopgraph.sources.text import default_quarantine_dir, read_lines, write_lines

EDGE_TABLE_SCHEMA = "src STRING, dst STRING"


def load_edge_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    separator: str | None = edge_text.TAB,
    quarantine_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load edge files into a Parquet table and return it. Split on whitespace if no separator."""
    require_path_absent(spark, output_dir)
    lines = read_lines(spark, input_dir)
    if separator is None:
        parsed = edge_text.parse_tokens(lines)
    else:
        parsed = edge_text.parse_fields(lines, separator)
    edges = parsed.quarantine(
        quarantine_dir or default_quarantine_dir(output_dir), strict
    )
    edges.write.parquet(output_dir)
    return spark.read.schema(EDGE_TABLE_SCHEMA).parquet(output_dir)


@scratch_scope()
def search_edge_files(
    spark: SparkSession,
    input_dir: str,
    source: str,
    output_dir: str,
    *,
    single_file: bool = False,
    quarantine_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Search tab-separated edge files from ``source`` and write the result as tuple lines.

    Progress is logged after each round. Returns ``(id, dist, color, neighbors, line)``, read back
    from the output.
    """
    require_path_absent(spark, output_dir)
    lines = read_lines(spark, input_dir)
    parsed = edge_text.parse_fields(lines, reserved=state_text.TUPLE_RESERVED_CHARS)
    edges = materialize(
        parsed.quarantine(quarantine_dir or default_quarantine_dir(output_dir), strict)
    )
    result = _compute_search_state(edges.df, source)
    write_lines(state_text.format_tuple_lines(result), output_dir, single_file)
    return state_text.parse_tuple_lines(read_lines(spark, output_dir))


def preview_first_round(
    spark: SparkSession,
    input_dir: str,
    source: str,
    separator: str,
    quarantine_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return ``(id, dist, color, neighbors)`` after one BFS round over the edge files.

    ``separator`` is matched literally. If ``output_dir`` is set, the full state is also written
    there as state files.
    """
    if output_dir is not None:
        require_path_absent(spark, output_dir)
    lines = read_lines(spark, input_dir)
    parsed = edge_text.parse_fields(
        lines, separator, reserved=state_text.STATE_RESERVED_CHARS
    )
    edges = materialize(parsed.quarantine(quarantine_dir, strict))
    state = _compute_search_state(edges.df, source, max_rounds=1)
    if output_dir is not None:
        write_lines(state_text.state_lines(state), output_dir)
    return state


@scratch_scope()
def write_initial_state(
    spark: SparkSession,
    input_dir: str,
    source: str,
    output_dir: str,
    *,
    quarantine_dir: str | None = None,
    strict: bool = False,
) -> None:
    """Turn whitespace-separated edge files into state files, with ``source`` on the frontier."""
    require_path_absent(spark, output_dir)
    parsed = edge_text.parse_tokens(
        read_lines(spark, input_dir), state_text.STATE_RESERVED_CHARS
    )
    edges = materialize(
        parsed.quarantine(quarantine_dir or default_quarantine_dir(output_dir), strict)
    )
    write_lines(
        state_text.state_lines(init_state(adjacency_text(edges.df), source)), output_dir
    )


def _compute_search_state(
    edges: DataFrame, source: str, max_rounds: int | None = None
) -> DataFrame:
    """Run BFS on the edge list, joining the adjacency lists only to the final result."""
    reached = search.find_reachable(edges, source, max_rounds)
    state = search.with_colors(
        search.with_unreached(reached.df, adjacency_text(edges)), max_rounds
    )
    return state.select(
        "id", "dist", "color", F.expr("coalesce(neighbors, '') AS neighbors")
    )
