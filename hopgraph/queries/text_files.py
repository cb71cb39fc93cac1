"""Queries that run the file-based jobs on archived edge and state files and ``vertex_states``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.jobs import edge_files, graph_tables, state_files
from hopgraph.operators.state import with_neighbors_as_text
from hopgraph.plans.scratch import scratch_path
from hopgraph.queries import sql
from hopgraph.sources import edge_text, state_text
from hopgraph.sources.archive import unpack_lines
from hopgraph.sources.tables import read_table
from hopgraph.sources.text import read_lines

DEFAULT_SOURCE = "1"


def _delimited_edges_cte(
    table: str = "edge_lines", separator: str = "chr(9)", reserved: str = ""
) -> str:
    reserved_filter = (
        f" AND NOT regexp_matches(line, '[{reserved}]')" if reserved else ""
    )
    return f"""edges AS (
    SELECT fields[1] AS src, nullif(fields[2], '') AS dst
    FROM (SELECT line, string_split(line, {separator}) AS fields FROM {table})
    WHERE len(fields) = 2{reserved_filter})"""


def _whitespace_edges_cte(reserved: str = "") -> str:
    reserved_filter = (
        f" AND NOT regexp_matches(src || dst, '[{reserved}]')" if reserved else ""
    )
    return rf"""edges AS (
    SELECT tokens[1] AS src, tokens[2] AS dst
    FROM (SELECT regexp_extract_all(line, '[^ \t\f]+') AS tokens FROM edge_lines)
    WHERE len(tokens) >= 2{reserved_filter})"""


def _serialized_states_cte(reserved: str, infinity: int) -> str:
    valid_id_pattern = rf"'[^\t\r\n{reserved}]+'"
    neighbors_sql = sql.list_text(
        f"list_filter(neighbors, lambda x: regexp_full_match(x, {valid_id_pattern}))"
    )
    return f"""{sql.STATE}, packed AS (
    SELECT id, concat_ws('|', coalesce(dist, {infinity}), ['BLANCO', 'GRIS', 'NEGRO'][shade],
                         {neighbors_sql}) AS value
    FROM state WHERE regexp_full_match(id, {valid_id_pattern}) AND coalesce(dist, 0) >= 0)"""


_TUPLE_RESERVED = r",|''\\"
_ADJACENCY_LISTS = """lists AS (
    SELECT src AS id, string_agg(dst, ',' ORDER BY dst) AS neighbors FROM edges GROUP BY src)"""
_REACHED = sql.hops(
    "reached", "SELECT DISTINCT src FROM edges WHERE src = '1'", "edges"
)
_STATE_ROWS = r"""state_rows AS (
    SELECT f.id,
           nullif(nullif(try_cast(f.dist AS BIGINT), 2147483647), 9223372036854775807) AS dist,
           list_position(['BLANCO', 'GRIS', 'NEGRO'], f.color) AS shade,
           list_filter(string_split(f.list, ','), lambda x: x <> '') AS neighbors
    FROM (SELECT regexp_extract(line, '^([^\t,|]+)\t([0-9]+)\|(BLANCO|GRIS|NEGRO)\|([^\t|]*)$',
                                ['id', 'dist', 'color', 'list']) AS f FROM state_lines)
    WHERE try_cast(f.dist AS BIGINT) IS NOT NULL)"""


def _load_edges(
    spark: SparkSession,
    data_dir: str,
    table: str,
    separator: str | None,
    output_dir: str | None,
) -> DataFrame:
    input_path = unpack_lines(spark, data_dir, table)
    output_path = output_dir or scratch_path(spark, "edges")
    return edge_files.load_edge_table(
        spark, input_path, output_path, separator=separator
    )


def _read_state_file_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_lines(spark, path).selectExpr(
        r"substring_index(line, '\t', 1) AS id", "line"
    )


def _export_and_read_tuples(
    spark: SparkSession, data_dir: str, single_file: bool, output_dir: str | None
) -> DataFrame:
    state = read_table(spark, data_dir, "vertex_states")
    output_path = output_dir or scratch_path(spark, "tuples")
    state_files.export_tuples(state, output_path, single_file=single_file)
    return state_text.parse_tuple_lines(read_lines(spark, output_path)).select(
        "id", "line"
    )


def read_edges_tsv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load tab-separated edge files into a typed table, quarantining malformed lines."""
    return _load_edges(spark, data_dir, "edge_lines", edge_text.TAB, output_dir)


READ_EDGES_TSV_SQL = f"WITH {_delimited_edges_cte()} SELECT src, dst FROM edges"


def read_edges_whitespace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load edge files using the first two whitespace-separated tokens of each line."""
    return _load_edges(spark, data_dir, "edge_lines", None, output_dir)


READ_EDGES_WHITESPACE_SQL = f"WITH {_whitespace_edges_cte()} SELECT src, dst FROM edges"


def read_edges_delimited(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load edge files in the legacy format, delimited by four spaces, into a table."""
    return _load_edges(
        spark, data_dir, "spaced_lines", edge_text.FOUR_SPACES, output_dir
    )


READ_EDGES_DELIMITED_SQL = f"""
WITH {_delimited_edges_cte("spaced_lines", "'    '")} SELECT src, dst FROM edges
"""


def edge_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per file that either edge parser rejects or that the two parse differently."""
    return edge_text.validate_lines(read_table(spark, data_dir, "edge_lines"))


EDGE_FILE_VALIDATION_SQL = r"""
WITH checked AS (
    SELECT file_name, line_no,
           string_split(line, chr(9)) AS fields, regexp_extract_all(line, '[^ \t\f]+') AS tokens,
           len(fields) <> 2 AS bad_fields, len(tokens) < 2 AS bad_tokens,
           NOT bad_fields AND NOT bad_tokens AND fields <> tokens[1:2] AS differing,
           NOT bad_fields AND NOT regexp_full_match(line, '[0-9]+\t[0-9]+') AS not_numeric
    FROM edge_lines)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (bad_fields) AS n_bad_fields, count(*) FILTER (bad_tokens) AS n_bad_tokens,
       count(*) FILTER (differing) AS n_differing, count(*) FILTER (not_numeric) AS n_not_numeric,
       min(line_no) FILTER (bad_fields OR bad_tokens OR differing OR not_numeric) AS first_bad_line
FROM checked GROUP BY file_name
"""


def encode_vertex_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map string ids to dense integers, store the mapping with the encoded edges, and return it."""
    edges = edge_text.parse_fields(read_table(spark, data_dir, "edge_lines")).accepted
    id_mapping, _ = graph_tables.encode_ids(
        edges, output_dir or scratch_path(spark, "encoded")
    )
    return id_mapping


def edge_files_to_distances(
    spark: SparkSession,
    data_dir: str,
    source: str = DEFAULT_SOURCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run single-source BFS on tab-separated edge files, write tuple lines and read them back."""
    input_path = unpack_lines(spark, data_dir, "edge_lines")
    output_path = output_dir or scratch_path(spark, "result")
    return edge_files.search_edge_files(spark, input_path, source, output_path).drop(
        "line"
    )


EDGE_FILES_TO_DISTANCES_SQL = f"""
WITH RECURSIVE {_delimited_edges_cte(reserved=_TUPLE_RESERVED)}, {_ADJACENCY_LISTS}, {_REACHED}
SELECT id, dist, {sql.FINAL_COLOR} AS color, coalesce(neighbors, '') AS neighbors
FROM lists FULL JOIN reached USING (id)
"""


def edge_files_to_single_file(
    spark: SparkSession,
    data_dir: str,
    source: str = DEFAULT_SOURCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run BFS on tab-separated edge files, write a single text file and return its lines."""
    input_path = unpack_lines(spark, data_dir, "edge_lines")
    output_path = output_dir or scratch_path(spark, "result")
    result = edge_files.search_edge_files(
        spark, input_path, source, output_path, single_file=True
    )
    return result.select("id", "line")


EDGE_FILES_TO_SINGLE_FILE_SQL = f"""
SELECT id, printf('(''%s'', ''%d|%s|%s'')', id, coalesce(dist, 9223372036854775807),
                  if(dist IS NULL, 'BLANCO', 'NEGRO'), neighbors) AS line
FROM ({EDGE_FILES_TO_DISTANCES_SQL})
"""


def edge_files_to_initial_state(
    spark: SparkSession,
    data_dir: str,
    source: str = DEFAULT_SOURCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the initial BFS state files from the edge files and return the written lines."""
    input_path = unpack_lines(spark, data_dir, "edge_lines")
    output_path = output_dir or scratch_path(spark, "initial")
    edge_files.write_initial_state(spark, input_path, source, output_path)
    return _read_state_file_lines(spark, output_path)


EDGE_FILES_TO_INITIAL_STATE_SQL = f"""
WITH {_whitespace_edges_cte(",|")}, {_ADJACENCY_LISTS}
SELECT id, id || chr(9) || if(id = '1', '0|GRIS|', '2147483647|BLANCO|') || neighbors AS line
FROM lists
"""


def spaced_files_one_round(
    spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Return the state after one BFS round on edge files delimited by four spaces."""
    input_path = unpack_lines(spark, data_dir, "spaced_lines")
    quarantine_path = scratch_path(spark, "rejected")
    return edge_files.preview_first_round(
        spark, input_path, source, edge_text.FOUR_SPACES, quarantine_path
    )


SPACED_FILES_ONE_ROUND_SQL = f"""
WITH RECURSIVE {_delimited_edges_cte("spaced_lines", "'    '", ",|")}, {_ADJACENCY_LISTS}, {_REACHED}
SELECT id, dist, CASE dist WHEN 0 THEN 'BLACK' WHEN 1 THEN 'GRAY' ELSE 'WHITE' END AS color,
       coalesce(neighbors, '') AS neighbors
FROM lists FULL JOIN (FROM reached WHERE dist <= 1) USING (id)
"""


def two_phase_search(
    spark: SparkSession,
    data_dir: str,
    source: str = DEFAULT_SOURCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the initial state from edge files, then compute distances. Each step is restartable."""
    input_path = unpack_lines(spark, data_dir, "edge_lines")
    output_path = output_dir or scratch_path(spark, "search")
    result = state_files.two_phase_search(spark, input_path, source, output_path)
    return result.state.select(
        "id", "dist", "color", F.lit(result.last_round).alias("last_round")
    )


TWO_PHASE_SEARCH_SQL = f"""
WITH RECURSIVE {_whitespace_edges_cte(",|")}, {_ADJACENCY_LISTS}, {_REACHED}
SELECT id, dist, {sql.FINAL_COLOR} AS color, (coalesce(max(dist) OVER (), 0) + 2)::INT AS last_round
FROM lists FULL JOIN reached USING (id)
"""


def read_state_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load state files into a typed table, accepting 32-bit and 64-bit infinity sentinels."""
    input_path = unpack_lines(spark, data_dir, "state_lines")
    output_path = output_dir or scratch_path(spark, "state")
    return with_neighbors_as_text(
        state_files.load_state_table(spark, input_path, output_path)
    )


READ_STATE_TEXT_SQL = f"""
WITH {_STATE_ROWS}
SELECT id, dist, {sql.color()} AS color, {sql.list_text()} AS neighbors FROM state_rows
"""


def state_files_to_fixpoint(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run BFS from state files until convergence, storing the state after each round."""
    input_path = unpack_lines(spark, data_dir, "state_lines")
    output_path = output_dir or scratch_path(spark, "search")
    return state_files.run_state_files(spark, input_path, output_path).state


STATE_FILES_TO_FIXPOINT_SQL = f"""
WITH RECURSIVE {_STATE_ROWS},
state AS (
    SELECT id, min(dist) AS dist, max(shade) AS shade, flatten(list(neighbors)) AS neighbors
    FROM state_rows GROUP BY id),
{sql.HISTORY}
{sql.state_after()}
"""


def write_state_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``vertex_states`` as state files and return the written lines."""
    output_path = output_dir or scratch_path(spark, "state")
    state_files.export_state(read_table(spark, data_dir, "vertex_states"), output_path)
    return _read_state_file_lines(spark, output_path)


WRITE_STATE_TEXT_SQL = f"""
WITH {_serialized_states_cte(",|", state_text.INFINITY_32)}
SELECT id, id || chr(9) || value AS line FROM packed
"""


def write_result_tuples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``vertex_states`` as tuples, one file per task, and return the written lines."""
    return _export_and_read_tuples(
        spark, data_dir, single_file=False, output_dir=output_dir
    )


WRITE_RESULT_TUPLES_SQL = f"""
WITH {_serialized_states_cte(_TUPLE_RESERVED, state_text.INFINITY_64)}
SELECT id, '(''' || id || ''', ''' || value || ''')' AS line FROM packed
"""


def write_single_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``vertex_states`` as tuples to a single file and return the written lines."""
    return _export_and_read_tuples(
        spark, data_dir, single_file=True, output_dir=output_dir
    )


WRITE_SINGLE_FILE_SQL = WRITE_RESULT_TUPLES_SQL
