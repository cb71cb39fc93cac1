"""Execution helpers: materialized intermediate results, size-checked broadcasts, skew handling."""
