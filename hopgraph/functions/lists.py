"""Expressions over the ``neighbors`` list of a search state."""

# Null and empty entries are not valid vertex ids. The cast makes the filter work on numeric ids.
NON_EMPTY_NEIGHBORS = "filter(neighbors, entry -> CAST(entry AS STRING) <> '')"


def comma_joined_sql(array_expr: str) -> str:
    """Return SQL that joins an array into a comma-separated string, preserving order."""
    return f"array_join(CAST({array_expr} AS ARRAY<STRING>), ',')"


NEIGHBORS_TEXT = comma_joined_sql(f"sort_array({NON_EMPTY_NEIGHBORS})")
