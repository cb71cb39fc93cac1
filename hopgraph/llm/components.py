"""Connected components of the links between duplicates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hopgraph.llm.tasks import Columns, map_batches, materialize_step
from hopgraph.operators import edges as E
from hopgraph.operators.components import compose_label_mappings, relabel_edges
from hopgraph.plans.materialize import Materialized
from hopgraph.plans.sizes import hot_key_rows

# A link is only 16 bytes, so a task can handle several times more links than ordinary rows.
_LINKS_PER_ROW = 10


def connected_components(links: Materialized) -> Materialized:
    """Return ``(id, label)`` for the endpoints of ``(src, dst)`` links.

    A label is the ID of a vertex in the same component. Each round contracts every vertex into the
    member of its closed neighborhood with the lowest hash, which shrinks the graph by a constant
    factor. Once the remaining link count fits one task's row budget, a single task resolves the
    rest, which avoids a long tail of tiny rounds.
    """
    mappings = []
    while links.rows > _LINKS_PER_ROW * hot_key_rows(links.df.sparkSession):
        rank_exprs = [
            f"struct(xxhash64({len(mappings)}, {endpoint}), {endpoint} AS id)"
            for endpoint in ("src", "dst")
        ]
        neighborhoods = links.df.selectExpr(
            "explode(array(src, dst)) AS id", "src", "dst"
        )
        label_expr = F.expr(f"min(least({', '.join(rank_exprs)})).id AS label")
        mappings.append(materialize_step(neighborhoods.groupBy("id").agg(label_expr)))
        links = materialize_step(E.links(relabel_edges(links.df, mappings[-1])))
    local_labels = map_batches(
        links.df.coalesce(1), _resolve_components_locally, "id BIGINT, label BIGINT"
    )
    return compose_label_mappings([*mappings, materialize_step(local_labels)])


def _resolve_components_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Hook each root to its smallest neighboring root and compress paths until no links remain."""
    endpoints = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    ids, pairs = np.unique(np.hstack(endpoints), return_inverse=True)
    parents = np.arange(len(ids))
    while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
        np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        pairs = parents[pairs]
    yield {"id": ids, "label": ids[parents]}
