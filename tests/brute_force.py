"""Brute-force reference implementations for verifying the Spark operators."""

from collections import Counter, defaultdict, deque

COLORS = ["WHITE", "GRAY", "BLACK"]


def vertices(edges):
    return {vertex for edge in edges for vertex in edge if vertex is not None}


def followers(edges):
    """Map each user to its set of followers, ignoring self-loops and null endpoints."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src is not None and dst is not None and src != dst:
            adjacency[src].add(dst)
    return adjacency


def undirected_adjacency(edges):
    return followers([*edges, *((dst, src) for src, dst in edges)])


def distances(adjacency, source, without=None):
    dist, queue = {source: 0}, deque([source])
    while queue:
        vertex = queue.popleft()
        for neighbor in adjacency.get(vertex, ()):
            if neighbor not in dist and neighbor != without:
                dist[neighbor] = dist[vertex] + 1
                queue.append(neighbor)
    return dist


def all_pairs_distances(edges):
    adjacency = followers(edges)
    return {vertex: distances(adjacency, vertex) for vertex in vertices(edges)}


def shortest_paths(adjacency, source):
    """Return all shortest paths from the source, grouped by destination vertex."""
    dist = distances(adjacency, source)
    paths = defaultdict(list, {source: [(source,)]})
    for vertex in dist:
        for neighbor in adjacency.get(vertex, ()):
            if dist[neighbor] == dist[vertex] + 1:
                paths[neighbor] += [(*path, neighbor) for path in paths[vertex]]
    return paths


def betweenness(adjacency, sources):
    totals = Counter()
    for source in sources:
        for paths in shortest_paths(adjacency, source).values():
            for path in paths:
                for vertex in path[1:-1]:
                    totals[vertex] += 1 / len(paths)
    return totals


def suggestions(edges, top_k):
    following = followers([(dst, src) for src, dst in edges])
    rows = []
    for account, followees in sorted(following.items()):
        scores = Counter(
            c
            for b in followees
            for c in following.get(b, ())
            if c not in {account, *followees}
        )
        ranked = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:top_k]
        rows += [(account, i + 1, *item) for i, item in enumerate(ranked)]
    return rows


def step(state):
    """Run one BFS iteration on ``{id: (dist, color, neighbors)}``."""
    messages_by_vertex = defaultdict(list)
    for vertex, (dist, color, neighbors) in state.items():
        messages_by_vertex[vertex].append(
            (dist, "WHITE" if color == "WHITE" else "BLACK")
        )
        for neighbor in neighbors if color == "GRAY" else ():
            messages_by_vertex[neighbor].append(
                (None if dist is None else dist + 1, "GRAY")
            )
    return {
        vertex: (
            min((dist for dist, _ in messages if dist is not None), default=None),
            max((color for _, color in messages), key=COLORS.index),
            state[vertex][2] if vertex in state else [],
        )
        for vertex, messages in messages_by_vertex.items()
    }


def area_under_roc(predictions):
    """Compute ROC AUC from ``(score, label)`` pairs, giving ties half credit."""
    counts = Counter(predictions)
    u_statistic, lower_negatives = 0.0, 0
    for score in sorted({score for score, _ in counts}):
        u_statistic += counts[score, True] * (
            lower_negatives + counts[score, False] / 2
        )
        lower_negatives += counts[score, False]
    return u_statistic / (lower_negatives * (counts.total() - lower_negatives))
