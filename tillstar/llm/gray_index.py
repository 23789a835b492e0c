"""A hierarchical index for Hamming-distance search (based on Tang et al., EDBT 2015).

Fingerprints that are adjacent in Gray order share many bits. Each node stores a mask and a pattern
for the bits that are common to its subtree and not already covered by an ancestor. A search
accumulates Hamming distance as it descends and prunes a subtree once the limit is exceeded.
"""

import numpy as np

_FAN_OUT = 4


def find_shared_bits(
    fingerprints: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask and pattern of the bits shared within each run of ``fingerprints``."""
    set_in_all = np.bitwise_and.reduceat(fingerprints, run_starts)
    return ~(set_in_all ^ np.bitwise_or.reduceat(fingerprints, run_starts)), set_in_all


class GrayIndex:
    """An index over unsigned 64-bit ``fingerprints`` that are already sorted by Gray rank."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        span = 1
        while span < len(fingerprints):
            span *= _FAN_OUT
        self._levels = []
        parent_mask = np.zeros(1, np.uint64)
        while span:
            shared_mask, pattern = find_shared_bits(
                fingerprints, np.arange(0, len(fingerprints), span)
            )
            node_mask = (
                shared_mask & ~np.repeat(parent_mask, _FAN_OUT)[: len(shared_mask)]
            )
            self._levels.append((span, node_mask, pattern))
            span, parent_mask = span // _FAN_OUT, shared_mask

    def search(
        self,
        queries: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        max_distance: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query indices and fingerprint positions for pairs within ``max_distance`` bits.

        Query ``i`` searches only the positions in ``[starts[i], ends[i])``.
        """
        query_ids = np.flatnonzero(starts < ends)
        nodes = np.zeros_like(query_ids)
        distances = np.zeros(len(query_ids), np.uint8)
        for span, mask, pattern in self._levels:
            children = nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)
            offsets = children * span
            in_range = (offsets < ends[query_ids, None]) & (
                offsets + span > starts[query_ids, None]
            )
            parents = np.nonzero(in_range)[0]
            query_ids = query_ids[parents]
            nodes = children[in_range]
            differing_bits = np.bitwise_count(
                (queries[query_ids] ^ pattern[nodes]) & mask[nodes]
            )
            distances = distances[parents] + differing_bits
            within_limit = distances <= max_distance
            query_ids = query_ids[within_limit]
            nodes = nodes[within_limit]
            distances = distances[within_limit]
        return query_ids, nodes
