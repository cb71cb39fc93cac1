"""The shared traversal loop: expand the frontier, aggregate messages, drop visited vertices.

Each round materializes only the new frontier, and only its size metrics reach the driver.
Adjacency lists are never built.
"""

import itertools
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.operators.graph import Graph
from hopgraph.plans.materialize import Materialized, UnionAccumulator, materialize

log = logging.getLogger(__name__)

HOPS = {"dist": "min(dist) + 1"}
COUNT_PATHS = {**HOPS, "n_paths": "sum(n_paths)"}
AT_START = "0L AS dist"


@dataclass(frozen=True)
class Rule:
    """Defines how a traversal propagates and aggregates messages along edges.

    Attributes:
        carry: maps each column to the SQL aggregate over a vertex's incoming messages. A message
            holds the sender's columns, the edge's columns, and the sender's id as ``src``.
        lanes: key columns of independent traversals, which share every pass over the edges.
        along: a SQL predicate that filters the messages.
        lowers: if set, a vertex is revisited whenever this column's value can be decreased.
            Otherwise its first visit is final.
    """

    carry: Mapping[str, str] = field(default_factory=HOPS.copy)
    lanes: Sequence[str] = ()
    along: str | None = None
    lowers: str | None = None

    @property
    def keys(self) -> list[str]:
        """The columns that identify a visit."""
        return [*self.lanes, "id"]

    @property
    def visits_once(self) -> bool:
        """Whether each vertex is visited at most once."""
        return not self.lanes and not self.lowers

    @property
    def remembered(self) -> list[str]:
        """The columns retained in the visited set to detect stale messages."""
        return [*self.keys, self.lowers] if self.lowers else self.keys

    def combine(self, messages: DataFrame) -> DataFrame:
        """Aggregate messages to one row per visit. Partial aggregation handles hot keys."""
        agg_exprs = (F.expr(f"{sql} AS {name}") for name, sql in self.carry.items())
        return messages.groupBy(*self.keys).agg(*agg_exprs)

    def is_stale(self) -> Column:
        """Return the join condition under which a ``past`` visit makes a ``new`` one redundant."""
        conditions = [f"past.{key} = new.{key}" for key in self.keys]
        if self.lowers:
            conditions.append(f"past.{self.lowers} <= new.{self.lowers}")
        return F.expr(" AND ".join(conditions))


def iter_frontiers(
    graph: Graph,
    start: Materialized,
    rule: Rule = Rule(),
    *,
    known: Sequence[Materialized] = (),
    store: Callable[[DataFrame], Materialized] | None = None,
) -> Iterator[Materialized]:
    """Yield the frontier after each round, up to and including the first empty one.

    Args:
        start: the initial frontier, with the rule's key and ``carry`` columns.
        known: earlier visits that seed the visited set and are not repeated.
        store: materializes a frontier; the default writes it to scratch space.
    """
    frontier = start
    visited = UnionAccumulator([part.select(*rule.remembered) for part in known])
    with ExitStack() as pruned_graphs:
        while frontier.rows:
            n_expanded = visited.all.rows if visited.all else 0
            if rule.visits_once and graph.is_mostly_spent(n_expanded, frontier.rows):
                graph = pruned_graphs.enter_context(graph.beyond(visited.all, frontier))
                visited = UnionAccumulator()
            else:
                visited.add(frontier.select(*rule.remembered))
            messages = graph.expand(frontier)
            if rule.along:
                messages = messages.where(rule.along)
            visits = _get_new_visits(messages, visited.all, rule, frontier)
            frontier = store(visits) if store else materialize(visits, like=frontier)
            yield frontier


def traverse(
    edges: DataFrame | Graph,
    start: DataFrame,
    rule: Rule = Rule(),
    *,
    known: Sequence[Materialized] = (),
    max_rounds: int | None = None,
) -> Materialized:
    """Run a traversal until its frontier is empty, or for ``max_rounds``, and return all visits."""
    initial_frontier = materialize(start, few_rows=True)
    if not initial_frontier.rows or max_rounds == 0:
        return initial_frontier
    visits = UnionAccumulator([initial_frontier])
    with Graph(edges) if isinstance(edges, DataFrame) else nullcontext(edges) as graph:
        frontiers = itertools.islice(
            iter_frontiers(graph, initial_frontier, rule, known=known), max_rounds
        )
        for round_no, frontier in enumerate(frontiers, start=1):
            visits.add(frontier)
            log.info("round %d: %d on the frontier", round_no, frontier.rows)
    return visits.all


def _get_new_visits(
    messages: DataFrame,
    visited: Materialized | None,
    rule: Rule,
    frontier: Materialized,
) -> DataFrame:
    """Aggregate the messages and drop stale ones, minimizing shuffles of the visited set."""
    if visited is None:
        return rule.combine(messages)
    if visited.small and not rule.lowers:
        return rule.combine(messages.join(visited.hinted(), rule.keys, "anti"))
    aggregated = rule.combine(messages)
    if frontier.small and not visited.small:
        materialized = materialize(aggregated, like=frontier)
        aggregated = materialized.df
        if materialized.small:
            # The stale keys are a subset of the materialized ones, so they can be broadcast too.
            past_visits = visited.df.alias("past")
            stale = past_visits.join(
                materialized.hinted().alias("new"), rule.is_stale(), "semi"
            )
            return aggregated.join(
                F.broadcast(stale.select(rule.keys).distinct()), rule.keys, "anti"
            )
    return aggregated.alias("new").join(
        visited.hinted().alias("past"), rule.is_stale(), "anti"
    )
