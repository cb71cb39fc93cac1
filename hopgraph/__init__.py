"""Breadth-first analysis of large follower graphs with Spark DataFrames.

Edges point from a user (``src``) to a follower (``dst``), the direction in which posts propagate.
"""

__version__ = "0.1.0"
