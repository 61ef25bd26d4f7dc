"""Exact verification for a set similarity join, comparing bounded blocks of sets by matrix multiplication."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa

MATRIX_CELLS = 4_000_000
LINKS_PER_BATCH = 50_000

Link = tuple[object, object, float | None]


def check_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, all_links: bool
) -> Iterator[pa.RecordBatch]:
    """Yield batches of (id, other_id, similarity) links for pairs in a tile that meet the Jaccard `threshold`.

    Input rows are (tile, side, id, shingles) and must be sorted by tile. Sets on side 0 are compared with those on
    side 1; a tile with null sides is self-joined. Unless `all_links` is set, each id is linked only to the smallest
    id in its connected component, with a null similarity.
    """
    id_types = []

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            *keys, sets = batch.columns
            id_types.append(keys[-1].type)
            yield from zip(
                *(key.to_pylist() for key in keys),
                (shingles.values.to_numpy() for shingles in sets),
            )

    tiles = (list(tile_rows) for _, tile_rows in groupby(iter_rows(), itemgetter(0)))
    links = (
        link
        for tile_rows in tiles
        for link in _find_tile_links(tile_rows, threshold, all_links)
    )
    while link_batch := list(islice(links, LINKS_PER_BATCH)):
        columns = map(
            pa.array, zip(*link_batch), [id_types[0], id_types[0], pa.float64()]
        )
        yield pa.record_batch(list(columns), ["id", "other_id", "similarity"])


def intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray] | None
) -> np.ndarray:
    """Return pairwise intersection sizes between `left` and `right`, or within `left` if `right` is None."""
    sets = left + (right or [])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])[order]
    group_starts = np.flatnonzero(np.append(True, elements[1:] != elements[:-1]))
    counts = np.diff(group_starts, append=len(elements))
    if right is None:
        is_shared = counts > 1
    else:
        left_counts = np.add.reduceat(set_ids < len(left), group_starts, dtype=np.int64)
        is_shared = (left_counts > 0) & (left_counts < counts)
    set_ids = set_ids[np.repeat(is_shared, counts)]
    n_columns = int(is_shared.sum())
    columns = np.repeat(np.arange(n_columns), counts[is_shared])

    intersections = np.zeros((len(left), len(right or left)), np.int64)
    block_size = max(MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_columns, block_size):
        block = slice(*np.searchsorted(columns, [start, start + block_size]))
        incidence = np.zeros(
            (len(sets), min(block_size, n_columns - start)), np.float32
        )
        incidence[set_ids[block], columns[block] - start] = 1
        intersections += (
            incidence[: len(left)] @ incidence[-intersections.shape[1] :].T
        ).astype(np.int64)
    return intersections


def _find_tile_links(
    tile_rows: list[tuple], threshold: Fraction, all_links: bool
) -> list[Link]:
    if len(tile_rows) < 2:
        return []
    _, sides, ids, sets = map(
        list, zip(*sorted(tile_rows, key=lambda row: row[1] or 0))
    )
    sizes = np.array([len(shingles) for shingles in sets])
    right_start = sides.count(0)
    if sides[0] is None:
        intersections = np.triu(intersection_sizes(sets, None), 1)
    elif 0 < right_start < len(sets):
        intersections = intersection_sizes(sets[:right_start], sets[right_start:])
    else:
        return []
    unions = sizes[: len(intersections), None] + sizes[right_start:] - intersections
    rows, columns = np.nonzero(
        intersections * threshold.denominator >= unions * threshold.numerator
    )
    if not all_links:
        unique_ids, nodes = np.unique(np.array(ids, object), return_inverse=True)
        roots = _find_component_roots(
            nodes[rows], nodes[right_start + columns], len(unique_ids)
        )
        return [
            (node_id, root, None)
            for node_id, root in zip(unique_ids, unique_ids[roots])
            if node_id != root
        ]
    similarities = (intersections[rows, columns] / unions[rows, columns]).tolist()
    return [
        (ids[a], ids[right_start + b], similarity)
        for a, b, similarity in zip(rows, columns, similarities)
    ]


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        pairs = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*pairs), np.minimum(*pairs))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
