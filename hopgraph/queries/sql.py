"""Shared SQL fragments for the DuckDB reference queries."""

SOURCE = "(SELECT min(source_id) FROM search_sources)"
SOURCE_IF_USER = f"SELECT DISTINCT src FROM follows WHERE src = {SOURCE}"
VALID_SOURCES = "SELECT DISTINCT src FROM follows WHERE src IN (FROM search_sources)"

EDGES = "edges AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst)"
VERTICES = """vertices AS (
    SELECT id FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows)
    WHERE id IS NOT NULL)"""
VALID_EVENTS = """valid_events AS (
    SELECT DISTINCT * FROM follow_events
    WHERE src IS NOT NULL AND dst IS NOT NULL AND event_ts IS NOT NULL
      AND kind IN ('follow', 'unfollow'))"""

FINAL_COLOR = "CASE WHEN dist IS NULL THEN 'WHITE' ELSE 'BLACK' END"


def hops(name: str, sources_sql: str = SOURCE_IF_USER, edges: str = "follows") -> str:
    """Build a recursive CTE ``name(id, dist)`` of minimum hop distances from ``sources_sql``."""
    return f"""{name}(id, dist) USING KEY (id) AS (
    SELECT *, 0::BIGINT FROM ({sources_sql})
    UNION ALL
    SELECT e.dst, min(f.dist) + 1 FROM {name} f JOIN {edges} e ON e.src = f.id
    WHERE e.dst IS NOT NULL AND NOT EXISTS (FROM recurring.{name} seen WHERE seen.id = e.dst)
    GROUP BY e.dst)"""


def hops_from_each(
    name: str, sources_sql: str = VALID_SOURCES, edges: str = "edges"
) -> str:
    """Build a recursive CTE ``name(source_id, id, dist, n_paths)``. ``edges`` must be distinct."""
    return f"""{name}(source_id, id, dist, n_paths) USING KEY (source_id, id) AS (
    SELECT *, *, 0::BIGINT, 1::DOUBLE FROM ({sources_sql})
    UNION ALL
    SELECT f.source_id, e.dst, min(f.dist) + 1, sum(f.n_paths)
    FROM {name} f JOIN {edges} e ON e.src = f.id
    WHERE NOT EXISTS (
        FROM recurring.{name} seen WHERE seen.source_id = f.source_id AND seen.id = e.dst)
    GROUP BY f.source_id, e.dst)"""


def reverse_edges(edges: str) -> str:
    """Build a subquery that swaps each edge's ``src`` and ``dst``."""
    return f"(SELECT dst AS src, src AS dst FROM {edges})"


def undirected(edges: str) -> str:
    """Build a subquery that returns each edge in both directions."""
    return f"(SELECT src, dst FROM {edges} UNION SELECT dst, src FROM {edges})"


def shade(color_sql: str = "color") -> str:
    """Build an expression that maps white, gray and black to ranks 1, 2 and 3."""
    return f"CASE {color_sql} WHEN 'BLACK' THEN 3 WHEN 'GRAY' THEN 2 ELSE 1 END"


def color(rank_sql: str = "shade") -> str:
    """Build an expression that maps a color rank back to its name."""
    return f"['WHITE', 'GRAY', 'BLACK'][{rank_sql}]"


def list_text(list_sql: str = "neighbors") -> str:
    """Build an expression that formats a list as a sorted comma-separated string, empty if null."""
    return f"coalesce(array_to_string(list_sort({list_sql}), ','), '')"


STATE = f"""state AS (
    SELECT id, dist, {shade()} AS shade, list_filter(neighbors, lambda x: x <> '') AS neighbors
    FROM vertex_states)"""
RECORDS = f"""records AS (
    SELECT id, dist, {shade()} AS shade FROM vertex_states
    UNION ALL SELECT id, dist, {shade()} FROM candidates)"""

# Distances and color ranks of ``state`` per round, from round 0 until no gray vertices remain.
HISTORY = """entries AS (SELECT id AS src, unnest(neighbors) AS dst FROM state),
history(round_no, id, dist, shade) AS (
    SELECT 0, id, dist, shade FROM state
    UNION ALL
    SELECT round_no + 1, id, min(dist), max(shade) FROM (
        SELECT round_no, id, dist, if(shade = 1, 1, 3) AS shade FROM history
        UNION ALL
        SELECT round_no, dst, dist + 1, 2 FROM history JOIN entries ON src = id WHERE shade = 2)
    WHERE round_no = 0 OR EXISTS (FROM history WHERE shade = 2)
    GROUP BY round_no, id)"""


def state_after(round_no: str = "(SELECT max(round_no) FROM history)") -> str:
    """Build a query for the full vertex state after a round of ``HISTORY``, by default the last."""
    return f"""SELECT id, h.dist, {color("h.shade")} AS color, {list_text()} AS neighbors
FROM history h LEFT JOIN state USING (id) WHERE round_no = {round_no}"""
