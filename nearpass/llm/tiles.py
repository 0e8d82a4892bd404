"""Executor-side processing for near-duplicate search. A tile is a bounded-size subset of one LSH bucket.

Input rows are sorted by tile and then by shingle set size. A tile holds blocks ``low`` and ``high`` of a bucket
and covers the pairs between them, or within the block if they are equal. Candidate pairs are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from nearpass.llm.batches import Columns, iter_chunk_slices, lengths_to_offsets
from nearpass.llm.sketches import COORDINATE, SimilarityConfig, shingle_sets

TILE_KEY_COLUMNS = ("bucket", "low", "high")
BAND_SHIFT = 56

Pairs = tuple[np.ndarray, np.ndarray]


def contenders(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield rows whose sketch is similar to another in the same tile. Only these rows need their full text."""
    for tiles in _rebatch_by_tile(batches, "sketch"):
        yield from tiles.filter(_has_candidate(tiles, rule)).to_batches()


def confirmed_links(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[Columns]:
    """Yield edges between ``component`` values, verified by exact Jaccard similarity.

    Redundant edges are omitted, so there are fewer edges than rows.
    """
    for tiles in _rebatch_by_tile(batches, "text"):
        yield _spanning_edges(tiles, rule)


def _has_candidate(tiles: pa.Table, rule: SimilarityConfig) -> np.ndarray:
    is_candidate = np.zeros(tiles.num_rows, bool)
    for left, right in _iter_candidate_pairs(
        tiles, rule, lambda i, j: ~(is_candidate[i] & is_candidate[j])
    ):
        is_candidate[left] = is_candidate[right] = True
    return is_candidate


def _spanning_edges(tiles: pa.Table, rule: SimilarityConfig) -> Pairs:
    shingles = shingle_sets(tiles["text"].combine_chunks(), rule.shingle_words)
    shingle_keys = shingles.owners << 32 | shingles.codes
    offsets = lengths_to_offsets(shingles.sizes)
    components, component_indices = np.unique(
        tiles["component"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(components))
    for left, right in _iter_candidate_pairs(
        tiles,
        rule,
        lambda i, j: roots[component_indices[i]] != roots[component_indices[j]],
    ):
        left_sizes = shingles.sizes[left]
        pair_offsets = lengths_to_offsets(left_sizes)
        left_codes = shingles.codes[
            np.arange(pair_offsets[-1])
            + np.repeat(offsets[left] - pair_offsets[:-1], left_sizes)
        ]
        lookup_keys = np.repeat(right << 32, left_sizes) | left_codes
        intersection_sizes = np.add.reduceat(
            shingle_keys.take(shingle_keys.searchsorted(lookup_keys), mode="clip")
            == lookup_keys,
            pair_offsets[:-1],
        )
        is_match = 100 * intersection_sizes >= rule.percent * (
            left_sizes + shingles.sizes[right] - intersection_sizes
        )
        _union_sets(
            roots, component_indices[left[is_match]], component_indices[right[is_match]]
        )
    is_merged = roots != np.arange(len(roots))
    return components[is_merged], components[roots[is_merged]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every entry points to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left_roots = roots[left[is_disjoint]]
        right_roots = roots[right[is_disjoint]]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _iter_candidate_pairs(
    tiles: pa.Table,
    rule: SimilarityConfig,
    should_compare: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[Pairs]:
    """Yield candidate pairs of row indices by increasing row distance, starting with adjacent rows.

    A pair that matches in several LSH bands is emitted only for the first. ``should_compare`` lets the caller
    skip pairs that it has already resolved during iteration.
    """
    tile_ids = np.cumsum(_is_tile_start(tiles))
    sizes, component, block = (
        tiles[name].to_numpy() for name in ("n_shingles", "component", "block")
    )
    band = tiles["bucket"].to_numpy() >> BAND_SHIFT
    is_single_block = tiles["low"].to_numpy() == tiles["high"].to_numpy()
    sketches = np.frombuffer(b"".join(tiles["sketch"].to_numpy()), COORDINATE).reshape(
        tiles.num_rows, -1
    )
    rows = np.arange(tiles.num_rows)
    min_agreement = rule.least_agreement
    for distance in range(1, tiles.num_rows):
        rows = rows[rows + distance < tiles.num_rows]
        passes_size_filter = 100 * sizes[rows] >= rule.percent * sizes[rows + distance]
        rows = rows[passes_size_filter & (tile_ids[rows] == tile_ids[rows + distance])]
        if not len(rows):
            return
        paired_rows = rows + distance
        is_eligible = (is_single_block[rows] | (block[rows] != block[paired_rows])) & (
            component[rows] != component[paired_rows]
        )
        left = rows[is_eligible & should_compare(rows, paired_rows)]
        hash_matches = sketches[left] == sketches[left + distance]
        is_similar = (
            np.bitwise_count(np.packbits(hash_matches, axis=1)).sum(axis=1)
            >= min_agreement
        )
        left = left[is_similar]
        shared_bands = (
            hash_matches[is_similar].reshape(-1, rule.bands, rule.band_rows).all(axis=2)
        )
        left = left[shared_bands.argmax(axis=1) == band[left]]
        if len(left):
            yield left, left + distance


def _is_tile_start(table: pa.Table) -> np.ndarray:
    return np.any(
        [np.diff(table[name].to_numpy(), prepend=-1) != 0 for name in TILE_KEY_COLUMNS],
        axis=0,
    )


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], payload_column: str
) -> Iterator[pa.Table]:
    """Regroup the batches into small tables that end on tile boundaries."""
    pending = []
    for batch in batches:
        for chunk in iter_chunk_slices(batch[payload_column]):
            table = pa.Table.from_batches([*pending, batch[chunk]])
            last_tile_start = int(np.flatnonzero(_is_tile_start(table))[-1])
            if last_tile_start:
                yield table[:last_tile_start]
            pending = table[last_tile_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
