"""Merge branches of a host's path trie whose label distributions are statistically indistinguishable."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from statistics import NormalDist


@dataclass
class PathTrieNode:
    """Trie node with the label counts of all paths through a segment. Children are keyed by segment shape."""

    n_labelled: int = 0
    n_good: int = 0
    children: dict[str, PathTrieNode] = field(default_factory=dict)

    @classmethod
    def of_path(
        cls, shapes: Sequence[str], n_labelled: int, n_good: int
    ) -> PathTrieNode:
        """Build a trie containing a single path."""
        return cls(
            n_labelled,
            n_good,
            {shapes[0]: cls.of_path(shapes[1:], n_labelled, n_good)} if shapes else {},
        )

    @classmethod
    def pooled(cls, nodes: Iterable[PathTrieNode]) -> PathTrieNode:
        """Merge tries recursively, summing their label counts."""
        merged = cls()
        children_by_shape = defaultdict(list)
        for node in nodes:
            merged.n_labelled += node.n_labelled
            merged.n_good += node.n_good
            for shape, child in node.children.items():
                children_by_shape[shape].append(child)
        merged.children = {
            shape: cls.pooled(children)
            for shape, children in sorted(children_by_shape.items())
        }
        return merged

    def similar_children(self, significance: float) -> Iterator[list[str]]:
        """Yield the groups of child shapes that should be merged.

        Directories and files are handled separately. Children are first bucketed by whether they are significantly
        worse than their siblings, significantly better, or neither. Each bucket becomes one group, except that a child
        that also differs significantly from the rest of its bucket gets its own group.
        """

        def group_by_direction(shapes: list[str]) -> dict[int, list[str]]:
            pool = PathTrieNode.pooled(self.children[shape] for shape in shapes)
            return _group_shapes(
                shapes, lambda shape: self.children[shape]._side(pool, significance)
            )

        for same_type_shapes in _group_shapes(
            self.children, lambda shape: shape.endswith("/")
        ).values():
            for bucket in group_by_direction(same_type_shapes).values():
                for direction, shapes in group_by_direction(bucket).items():
                    yield from ([shape] for shape in shapes) if direction else [shapes]

    def _side(self, pool: PathTrieNode, significance: float) -> int:
        """Compare this subtree with the rest of ``pool`` at the node where they differ most.

        Return -1 if it is significantly worse, 1 if it is significantly better, and 0 otherwise.
        """
        g_statistics = list(self._departures(pool))
        extreme_statistic = max(g_statistics, key=abs)
        # The log term corrects for multiple comparisons.
        critical_value = NormalDist().inv_cdf(significance / 2) ** 2 + 2 * math.log(
            len(g_statistics)
        )
        return (extreme_statistic > critical_value) - (
            extreme_statistic < -critical_value
        )

    def _departures(self, pool: PathTrieNode) -> Iterator[float]:
        """Yield the G statistic against the rest of ``pool`` for this node and each descendant, negated if worse."""
        rest_counts = pool.n_good - self.n_good, pool.n_labelled - self.n_labelled
        split_log_likelihood = _log_likelihood(
            self.n_good, self.n_labelled
        ) + _log_likelihood(*rest_counts)
        g_statistic = 2 * (
            split_log_likelihood - _log_likelihood(pool.n_good, pool.n_labelled)
        )
        yield math.copysign(
            g_statistic, self.n_good * pool.n_labelled - pool.n_good * self.n_labelled
        )
        for shape, child in self.children.items():
            yield from child._departures(pool.children[shape])


def _log_likelihood(n_good: int, n_labelled: int) -> float:
    return sum(
        count * math.log(count / n_labelled)
        for count in (n_good, n_labelled - n_good)
        if count
    )


def _group_shapes(
    shapes: Iterable[str], key: Callable[[str], Hashable]
) -> dict[Hashable, list[str]]:
    groups = defaultdict(list)
    for shape in shapes:
        groups[key(shape)].append(shape)
    return groups
