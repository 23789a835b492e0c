"""Multikey quicksort (Bentley and Sedgewick, 1997) for the rows of a byte matrix.

Each group of rows is partitioned three ways around a pivot, comparing one eight-byte word at a
time. Only rows equal to the pivot advance to the next word. Each step is vectorized across all
groups, so no recursion is needed.
"""

import numpy as np

from tillstar.llm.arrays import sizes_to_offsets, concat_ranges


def multikey_sort(*matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of the horizontally concatenated byte ``matrices``.

    Returns the row indices in sorted order and the boundaries of each run of equal rows.
    """
    n_rows = len(matrices[0])
    padding = np.zeros(
        (n_rows, -sum(matrix.shape[1] for matrix in matrices) % 8), np.uint8
    )
    keys = np.hstack([*matrices, padding]).view(">u8")
    order = np.empty(n_rows, np.int64)
    is_run_start = np.zeros(n_rows + 1, bool)
    rng = np.random.default_rng(0)

    # Rows still to be sorted, stored contiguously by group, and their current comparison words.
    rows, words = np.arange(n_rows), keys[:, 0].astype(np.uint64)
    # Per group: start offset in the output, size, and common prefix length in words.
    starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    while len(rows):
        bounds = sizes_to_offsets(sizes)
        pivots = np.repeat(
            words[bounds[:-1] + (rng.random() * sizes).astype(np.int64)], sizes
        )
        partitions = [
            np.flatnonzero(mask)
            for mask in (words < pivots, words == pivots, words > pivots)
        ]
        n_less, n_equal, n_greater = (
            np.diff(np.searchsorted(part, bounds)) for part in partitions
        )
        starts = np.concatenate([starts, starts + n_less, starts + n_less + n_equal])
        sizes = np.concatenate([n_less, n_equal, n_greater])
        depths = np.concatenate([depths, depths + 1, depths])
        permutation = np.concatenate(partitions)

        is_active_group = (sizes > 1) & (depths < keys.shape[1])
        is_sorted = ~is_active_group & (sizes > 0)
        is_active_row = np.repeat(is_active_group, sizes)
        order[concat_ranges(starts[is_sorted], sizes[is_sorted])] = rows[
            permutation[~is_active_row]
        ]
        is_run_start[starts[is_sorted]] = True

        next_depths = np.minimum(
            depths[len(n_equal) : 2 * len(n_equal)], keys.shape[1] - 1
        )
        words[partitions[1]] = keys[
            rows[partitions[1]], np.repeat(next_depths, n_equal)
        ]
        permutation = permutation[is_active_row]
        rows, words = rows[permutation], words[permutation]
        starts = starts[is_active_group]
        sizes = sizes[is_active_group]
        depths = depths[is_active_group]
    is_run_start[n_rows] = True
    return order, np.flatnonzero(is_run_start)
