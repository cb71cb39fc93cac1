"""BFS vertex colors: white (undiscovered), gray (on the frontier) and black (expanded)."""

WHITE, GRAY, BLACK = "WHITE", "GRAY", "BLACK"
IS_GRAY = f"color = '{GRAY}'"


def color_rank_sql(color: str = "color") -> str:
    """Return SQL ranking white as 0, gray as 1 and black as 2. Other values count as white."""
    return f"CASE {color} WHEN '{BLACK}' THEN 2 WHEN '{GRAY}' THEN 1 ELSE 0 END"


def color_from_rank_sql(rank: str) -> str:
    """Return SQL that maps a rank back to its color."""
    return f"CASE {rank} WHEN 2 THEN '{BLACK}' WHEN 1 THEN '{GRAY}' ELSE '{WHITE}' END"


def color_after_sql(max_rounds: int | None) -> str:
    """Return SQL deriving the color from ``dist`` after a full search or ``max_rounds`` rounds."""
    on_frontier = "false" if max_rounds is None else f"dist = {max_rounds}"
    return f"IF(dist IS NULL, '{WHITE}', IF({on_frontier}, '{GRAY}', '{BLACK}'))"


NORMALIZED_COLOR = color_from_rank_sql(color_rank_sql())
DARKEST_COLOR = color_from_rank_sql(f"max({color_rank_sql()})")
SETTLED_COLOR = f"IF(color IN ('{GRAY}', '{BLACK}'), '{BLACK}', '{WHITE}')"
