"""Check that each built-in query with a reference SQL statement returns the same rows as the SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

import hopgraph.queries
from tests.conftest import LARGE_DATA_CONF
from tests.duck import assert_matches_sql
from tests.graphs import EDGES_WITH_SINKS, make_df


def queries_with_sql():
    for module_info in pkgutil.iter_modules(
        hopgraph.queries.__path__, "hopgraph.queries."
    ):
        members = vars(importlib.import_module(module_info.name))
        for name, query in members.items():
            if callable(query) and f"{name.upper()}_SQL" in members:
                yield pytest.param(query, members[f"{name.upper()}_SQL"], id=name)


def march_timestamp(day, hour=0, minute=0):
    return datetime(2024, 3, day, hour, minute, tzinfo=UTC)


# Synthetic test data; many rows are intentionally malformed.
EDGE_LINES = [
    *(
        f"1\t{follower}"
        for follower in ("2", "2", "2", "2", "1", "01", "GRIS", "é", "🦉", "ｚ", "")
    ),
    *(
        "2\t9",
        "9\t",
        "\t1",
        "\t",
        "",
        " ",
        "8\t1",
        "1\t5\t6",
        " 1\t7",
        "1 4",
        "1\f3",
        "1\xa06",
    ),
    *("1\ta,b", "a|b\t1", "1\to'x", "1\t\\N", "2\t5 ", "user\tfollower"),
]
STATE_LINES = [
    *(
        "a\t0|GRIS|b,,b,null,b,b",
        "a\t3|BLANCO|é",
        "b\t2147483647|BLANCO|c",
        "c\t005|GRIS|d",
    ),
    *(
        "d\t9223372036854775807|BLANCO|",
        "e\t2147483647|GRIS|f",
        "g \t1|NEGRO|h",
        "g \t1|NEGRO|h",
    ),
    *(
        "",
        "\t1|GRIS|",
        "x\t-1|GRIS|",
        "x\t9223372036854775808|GRIS|",
        "x\t1|gris|",
        "x\t１|GRIS|",
    ),
    *("x\t1|GRIS", "x\t1|GRIS|a|", "x\t1|GRIS|a\t", "x,y\t1|GRIS|"),
]
EDGE_CASE_TABLES = {
    "follows": [
        *EDGES_WITH_SINKS,
        *((user, follower) for user in (2, 3, 7) for follower in range(20, 30)),
        *(
            (2, 2**60 + 1),
            (40, None),
            (None, 41),
            (None, None),
            (1, None),
            (42, 43),
            (44, 44),
        ),
    ],
    "search_sources": [(1,), (1,), (4,), (7,), (40,), (99,)],
    "follow_events": [
        (1, 1, 7, "follow", march_timestamp(10, 23, 59)),
        (2, 1, 2, "unfollow", march_timestamp(11)),
        (2, 1, 2, "unfollow", march_timestamp(11)),
        (3, 8, 42, "follow", march_timestamp(5)),
        (4, 3, 4, "follow", march_timestamp(26, 1, 20)),
        (5, 3, 4, "unfollow", march_timestamp(26, 1, 20)),
        (6, 5, 6, "unfollow", march_timestamp(6)),
        (7, 3, 3, "follow", march_timestamp(6)),
        (8, 1, 3, "unfollow ", march_timestamp(19)),
        (9, 1, 3, None, march_timestamp(19)),
        (10, 1, 44, "follow", None),
        (11, None, 44, "follow", march_timestamp(7)),
        (12, 1, 2, "follow", march_timestamp(4)),
    ],
    "accounts": [
        (1, "north", "active", None, False),
        (2, "north", "suspended", None, None),
        (4, None, None, None, True),
        (20, None, "private", None, None),
        (8, "süd", "suspended", None, None),
        (77, "North", "active", None, None),
    ],
    "distance_requests": [
        (request_id, start, end)
        for request_id, (start, end) in enumerate(
            [
                (7, 4),
                (7, 4),
                (7, 20),
                (7, 8),
                (4, 7),
                (3, 3),
                (None, 1),
                (1, None),
                (98, 1),
                (3, 2),
            ]
        )
    ],
    "vertex_states": [
        ("a", 0, "GRAY", ["b", "b", "b", "b", None, "", "a", "new", "x,y", "é"]),
        ("b", None, "WHITE", ["c"]),
        ("c", 5, "GRAY", ["d"]),
        ("d", 9, "gray", []),
        ("e", None, "GRAY", ["f", "it's"]),
        ("g", 1, "BLACK", ["b", "c", "gone"]),
        ("h|", None, "BLACK", ["a"]),
        ("", -1, "GRAY", ["g"]),
    ],
    "candidates": [
        *[("b", 10, "GRAY")] * 8,
        *(("b", 2, "GRAY"), ("b", None, "BLACK"), ("g", 0, "GRAY"), ("z", None, "odd")),
    ],
    "edge_lines": [(f"file-{i % 2}", i + 1, line) for i, line in enumerate(EDGE_LINES)],
    "spaced_lines": [
        ("f", i + 1, line.replace("\t", "    ")) for i, line in enumerate(EDGE_LINES)
    ],
    "state_lines": [("f", i + 1, line) for i, line in enumerate(STATE_LINES)],
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in EDGE_CASE_TABLES.items():
        pq.write_table(
            make_df(spark, rows, name).toArrow(), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir):
    """Run the selected cases concurrently, since one query on tiny tables leaves most cores idle."""

    def compare(query, statement, tables):
        session = spark.newSession()
        data_dir = small_dir if tables == "sample" else odd_dir
        for name, value in () if tables == "sample" else LARGE_DATA_CONF.items():
            session.conf.set(name, value)
        assert_matches_sql(query(session, data_dir), data_dir, statement)

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(6)
    yield {item: pool.submit(compare, **item.callspec.params) for item in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd rows with shuffles"])
@pytest.mark.parametrize(("query", "statement"), list(queries_with_sql()))
def test_query_matches_reference_sql(request, comparisons, query, statement, tables):
    comparisons[request.node].result()
