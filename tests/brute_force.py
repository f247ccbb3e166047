"""Brute-force reference implementations of the algorithms that cannot be expressed in SQL."""

import math
import unicodedata
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Node(NamedTuple):
    node_id: int
    depth: int
    feature: int | None
    threshold: float | None
    left_id: int | None
    labels: Counter

    @property
    def majority(self) -> int:
        return min(self.labels, key=lambda label: (-self.labels[label], label))


def tree(
    rows: Sequence[tuple], max_depth: int = 80, min_samples_split: int = 2
) -> list[Node]:
    """Fit a decision tree on (features..., label) rows and return its nodes breadth-first."""
    nodes = []
    queue = deque([(rows, 0)] if rows else [])
    while queue:
        samples, depth = queue.popleft()
        label_counts = Counter(row[-1] for row in samples)
        can_split = (
            len(label_counts) > 1
            and depth < max_depth
            and len(samples) >= min_samples_split
        )
        splits = list(_candidate_splits(samples, label_counts)) if can_split else []
        if not splits:
            nodes.append(Node(len(nodes), depth, None, None, None, label_counts))
            continue
        best_gain = max(gain for _, _, gain in splits)
        feature, threshold, _ = min(
            split for split in splits if split[2] >= best_gain - 1e-12
        )
        left_id = len(nodes) + len(queue) + 1
        nodes.append(Node(len(nodes), depth, feature, threshold, left_id, label_counts))
        queue.append(([row for row in samples if row[feature] <= threshold], depth + 1))
        queue.append(([row for row in samples if row[feature] > threshold], depth + 1))
    return nodes


def _candidate_splits(
    rows: Sequence[tuple], label_counts: Counter
) -> Iterator[tuple[int, float, float]]:
    for feature in range(len(rows[0]) - 1):
        sorted_rows = sorted(rows, key=lambda row: row[feature])
        left_counts = Counter()
        for row, next_row in zip(sorted_rows, sorted_rows[1:]):
            left_counts[row[-1]] += 1
            if row[feature] < next_row[feature]:
                left_weight = left_counts.total() / len(rows)
                split_entropy = left_weight * _entropy(left_counts) + (
                    1 - left_weight
                ) * _entropy(label_counts - left_counts)
                yield feature, row[feature], _entropy(label_counts) - split_entropy


def _entropy(counts: Counter) -> float:
    return -sum(
        n / counts.total() * math.log2(n / counts.total()) for n in counts.values()
    )


def find_leaf(nodes: Sequence[Node], row: Sequence[float]) -> Node:
    node = nodes[0]
    while node.feature is not None:
        node = nodes[node.left_id + (row[node.feature] > node.threshold)]
    return node


def find_known_mentions(text: str, names: Iterable[str]) -> list[str]:
    def is_alnum(position: int) -> bool:
        return (
            0 <= position < len(text)
            and unicodedata.category(text[position])[0] in "LN"
        )

    mentions, position = [], 0
    while position < len(text):
        matches = [
            name
            for name in (names if not is_alnum(position - 1) else ())
            if name
            and text.startswith(name, position)
            and not is_alnum(position + len(name))
        ]
        mentions += [max(matches, key=len)] if matches else []
        position += len(mentions[-1]) if matches else 1
    return mentions


def strong_components(edges: Sequence[tuple]) -> dict:
    successors = {vertex: set() for edge in edges for vertex in edge}
    for src, dst in edges:
        successors[src].add(dst)
    reachable = {}
    for vertex in successors:
        reachable[vertex], frontier = set(), {vertex}
        while frontier:
            reachable[vertex] |= frontier
            frontier = (
                set().union(*(successors[u] for u in frontier)) - reachable[vertex]
            )
    return {v: min(u for u in reachable[v] if v in reachable[u]) for v in successors}


def pagerank(edges: Sequence[tuple], iterations: int) -> dict:
    ranks = {vertex: 1.0 for edge in edges for vertex in edge}
    out_degree = Counter(src for src, _ in edges)
    for _ in range(iterations):
        contributions = Counter()
        for src, dst in edges:
            contributions[dst] += ranks[src] / out_degree[src]
        ranks = {vertex: 0.15 + 0.85 * contributions[vertex] for vertex in ranks}
    mean_rank = sum(ranks.values()) / len(ranks)
    return {vertex: rank / mean_rank for vertex, rank in ranks.items()}


def distances(edges: Sequence[tuple], source: str) -> dict:
    hop_counts, frontier = {}, {source}
    while frontier:
        hop_counts |= dict.fromkeys(frontier, max(hop_counts.values(), default=-1) + 1)
        frontier = {dst for src, dst in edges if src in frontier} - hop_counts.keys()
    return hop_counts
