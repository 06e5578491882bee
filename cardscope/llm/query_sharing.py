"""Build a DAG of the term sets shared between queries, so partial scores can be reused.

A score that is additive over a query's terms can be computed from partial sums over any partition of those terms.
Terms that occur in exactly the same queries form a leaf node. The pair of nodes shared by the most queries is then
merged repeatedly (greedy common subexpression elimination, as in Paar, 1997, for sums in circuits). Each query becomes
a root node over its remaining nodes.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

# Only the most used nodes are merge candidates. The rest are summed individually, which gives the same result.
_MAX_MERGE_CANDIDATES = 128
# A merge costs one addition and saves one for each query that uses it.
_MIN_SHARING_QUERIES = 2


class Node(NamedTuple):
    """DAG node that sums its own ``terms`` and the child nodes indexed by ``parts``, which precede it."""

    terms: list[str]
    parts: list[int]


def _merge_most_shared_nodes(nodes: list[Node], query_masks: list[int]) -> None:
    """Append merged nodes in place and update ``query_masks``, each node's bitmask of queries that use it directly."""

    def make_heap_entry(left: int, right: int) -> tuple[int, int, int]:
        return -(query_masks[left] & query_masks[right]).bit_count(), left, right

    candidates = heapq.nlargest(
        _MAX_MERGE_CANDIDATES,
        range(len(nodes)),
        key=lambda node: query_masks[node].bit_count(),
    )
    heap = sorted(make_heap_entry(*pair) for pair in combinations(candidates, 2))
    while heap and -heap[0][0] >= _MIN_SHARING_QUERIES:
        _, left, right = heap[0]
        # Refresh stale entries lazily. Counts only decrease, so an up-to-date top entry is the best pair.
        if (current_entry := make_heap_entry(left, right)) != heap[0]:
            heapq.heapreplace(heap, current_entry)
            continue
        shared_mask = query_masks[left] & query_masks[right]
        query_masks[left], query_masks[right] = (
            query_masks[left] ^ shared_mask,
            query_masks[right] ^ shared_mask,
        )
        nodes.append(Node([], [left, right]))
        query_masks.append(shared_mask)
        candidates = [
            node
            for node in candidates
            if query_masks[node].bit_count() >= _MIN_SHARING_QUERIES
        ]
        for node in candidates:
            if (query_masks[node] & shared_mask).bit_count() >= _MIN_SHARING_QUERIES:
                heapq.heappush(heap, make_heap_entry(node, len(nodes) - 1))
        candidates.append(len(nodes) - 1)


def build_sharing_dag(queries: Sequence[Sequence[str]]) -> list[Node]:
    """Return shared nodes in topological order, then one root per query that sums its terms, including duplicates."""
    term_masks = defaultdict(int)
    for query_index, terms in enumerate(queries):
        for term, count in Counter(terms).items():
            for occurrence in range(count):
                term_masks[term, occurrence] |= 1 << query_index
    terms_by_mask = defaultdict(list)
    for (term, _), mask in term_masks.items():
        terms_by_mask[mask].append(term)
    unshared_terms = [
        terms_by_mask.pop(1 << query_index, []) for query_index in range(len(queries))
    ]
    nodes = [Node(terms, []) for terms in terms_by_mask.values()]
    query_masks = list(terms_by_mask)
    _merge_most_shared_nodes(nodes, query_masks)
    return nodes + [
        Node(
            terms,
            [
                node
                for node, query_mask in enumerate(query_masks)
                if query_mask >> query_index & 1
            ],
        )
        for query_index, terms in enumerate(unshared_terms)
    ]
