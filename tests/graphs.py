"""Small test graphs and helpers for creating and collecting DataFrames."""

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopgraph.sources.tables import SCHEMAS

FIVE_USER_EDGES = [
    (1, 2),
    (1, 4),
    (2, 3),
    (2, 4),
    (3, 5),
    (4, 3),
    (4, 2),
    (4, 5),
    (5, 3),
    (5, 1),
]
# Includes a duplicate edge, a self-loop, sinks 4 and 8, and user 7 (unreachable from user 1).
EDGES_WITH_SINKS = [
    (1, 2),
    (1, 2),
    (1, 3),
    (2, 2),
    (2, 4),
    (3, 4),
    (3, 1),
    (7, 8),
    (7, 1),
]


def make_messy_graph(seed, n_vertices=30, n_edges=55):
    """Generate a random disconnected graph with hubs, a huge id, duplicates, self-loops and nulls."""
    rng = random.Random(seed)
    ids = [*range(1, n_vertices), 2**60 + 1]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(n_edges)]
    edges += [(2, follower) for follower in rng.sample(ids, n_vertices // 3)]
    edges += [(user, 3) for user in rng.sample(ids, n_vertices // 3)]
    edges += [(1, 2), (1, 4), (5, 5), (901, 902), (902, 901), (902, 903), (904, 904)]
    edges += [(905, None), (None, 906), (1, None), (None, None)]
    return edges + rng.sample(edges, 10)


def make_dense_graph(n_vertices, n_followers):
    """Generate a random low-diameter graph where every vertex has the same number of followers."""
    rng = random.Random(0)
    ids = rng.sample(range(10**6), n_vertices)
    return [
        (user, follower) for user in ids for follower in rng.sample(ids, n_followers)
    ]


def make_event(event_id, src, dst, event_type, hour):
    """Build a ``follow_events`` row timestamped at half past the given UTC hour."""
    return event_id, src, dst, event_type, datetime(2024, 3, 4, hour, 30, tzinfo=UTC)


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples, given a DDL schema or a table name from ``SCHEMAS``."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_edges_df(spark, edges):
    return make_df(spark, edges, "follows")


def make_sources_df(spark, *ids):
    return make_df(spark, [(source,) for source in ids], "search_sources")


def collect_sorted(df):
    """Collect all rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_table_rows(data_dir, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def write_file(directory, name, lines):
    """Write lines to a text file and return the path of its directory."""
    directory.mkdir(exist_ok=True)
    (directory / name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(directory)


def read_sorted_lines(directory):
    """Return the sorted lines of all part files in a directory."""
    texts = (
        part.read_text(encoding="utf-8") for part in Path(directory).glob("part-*")
    )
    return sorted(line for text in texts for line in text.split("\n")[:-1])


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
