"""Executor-side scoring for the similarity search, on tiles of bounded size."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEM_BATCH_SIZE = 2048


def _build_membership_matrix(sets: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Build a binary matrix marking which sets contain which items. ``items`` must be sorted."""
    row_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    flat_items = np.concatenate(sets)
    mask = np.isin(flat_items, items)
    matrix = np.zeros((len(sets), len(items)), np.float32)
    matrix[row_indices[mask], np.searchsorted(items, flat_items[mask])] = 1
    return matrix


def _count_overlaps(query_sets: np.ndarray, candidate_sets: np.ndarray) -> np.ndarray:
    common_items = np.intersect1d(
        np.concatenate(query_sets), np.concatenate(candidate_sets)
    )
    overlaps = np.zeros((len(query_sets), len(candidate_sets)), np.float32)
    for start in range(0, len(common_items), _ITEM_BATCH_SIZE):
        batch = common_items[start : start + _ITEM_BATCH_SIZE]
        overlaps += (
            _build_membership_matrix(query_sets, batch)
            @ _build_membership_matrix(candidate_sets, batch).T
        )
    return overlaps


def score_tiles(members: pd.DataFrame) -> pd.DataFrame:
    """Return each query's best candidate within each ``tile``, breaking ties by lowest ID.

    All sets in a tile share a prefix of ``depth`` items in addition to any overlap in ``rest``.
    """
    members = members.sort_values("id")
    columns = ("id", "is_offer", "size", "rest", "depth")
    ids, is_candidate, sizes, suffixes, depths = (
        members[name].to_numpy() for name in columns
    )
    match_ids = np.zeros_like(ids)
    similarities = np.zeros(len(ids))
    for indices in members.groupby("tile").indices.values():
        queries = indices[~is_candidate[indices]]
        candidates = indices[is_candidate[indices]]
        if not (len(queries) and len(candidates)):
            continue
        overlaps = _count_overlaps(suffixes[queries], suffixes[candidates])
        overlaps += int(depths[indices[0]])
        # Overlap divided by the sum of set sizes gives the same ranking as Jaccard similarity.
        scores = np.add.outer(sizes[queries], sizes[candidates], dtype=np.float32)
        best = np.divide(overlaps, scores, out=scores).argmax(axis=1)
        overlap = overlaps[np.arange(len(queries)), best].astype(int)
        match_ids[queries] = ids[candidates[best]]
        similarities[queries] = overlap / (
            sizes[queries] + sizes[candidates[best]] - overlap
        )
    matches = pd.DataFrame(
        {"id": ids, "match_id": match_ids, "similarity": similarities}
    )
    return matches[similarities > 0]


def assign_neighbour_tiles(
    sorted_members: pd.DataFrame, offers_per_tile: int
) -> pd.Series:
    """Split each block and band into contiguous tiles of at most ``offers_per_tile`` candidates."""
    chunk_id = sorted_members["is_offer"].cumsum() // offers_per_tile
    return sorted_members.groupby(["block", "band", chunk_id], dropna=False).ngroup()


def score_neighbours(
    batches: Iterator[pd.DataFrame], offers_per_tile: int
) -> Iterator[pd.DataFrame]:
    """Tile each sorted batch with ``assign_neighbour_tiles`` and score it with ``score_tiles``."""
    for batch in batches:
        yield score_tiles(
            batch.assign(tile=assign_neighbour_tiles(batch, offers_per_tile), depth=0)
        )
