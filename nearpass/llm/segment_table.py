"""A fixed-size cache from short text segments to token ids, with batched lookups and inserts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from nearpass.llm.batches import lengths_to_offsets

# The last byte of a key stores the segment's byte length, and the last element of a value stores its token count.
_KEY_BYTES, _VALUE_PLACES = 24, 12
# Arbitrary odd multipliers, one per 64-bit word of a key.
_HASH_MULTIPLIERS = np.array(
    [0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64
)


class SegmentCache:
    """Direct-mapped cache that evicts on collision. Full keys are compared, so there are no false hits."""

    def __init__(self, n_slots: int, id_dtype: str):
        self._keys = np.zeros((n_slots, len(_HASH_MULTIPLIERS)), np.uint64)
        self._values = np.zeros((n_slots, _VALUE_PLACES), id_dtype)

    def ids_of(
        self, segments: pa.LargeStringArray, encode: Callable[[str], bytes]
    ) -> pa.ListArray:
        """Return each segment's token ids. On a miss, ``encode`` supplies packed ids, which are cached if they fit."""
        keys = _build_cache_keys(segments)
        slots = ((keys ^ keys >> 32) @ _HASH_MULTIPLIERS >> 32) * len(self._keys) >> 32
        is_miss = (self._keys[slots] != keys).any(axis=1)
        cached = self._values[slots[~is_miss]]
        encoded = [encode(segment) for segment in segments.filter(is_miss).to_pylist()]
        new_ids = np.frombuffer(b"".join(encoded), self._values.dtype)

        counts = np.empty(len(segments), np.int64)
        counts[~is_miss], counts[is_miss] = cached[:, -1], [
            len(packed) // new_ids.itemsize for packed in encoded
        ]
        ids = np.empty(counts.sum(), np.int32)
        is_new_id = np.repeat(is_miss, counts)
        ids[~is_new_id], ids[is_new_id] = (
            cached[np.arange(_VALUE_PLACES) < cached[:, -1:]],
            new_ids,
        )
        self._store(
            slots[is_miss],
            keys[is_miss],
            _pack_padded_rows(
                new_ids, lengths_to_offsets(counts[is_miss]), _VALUE_PLACES
            ),
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), ids)

    def _store(self, slots: np.ndarray, keys: np.ndarray, values: np.ndarray) -> None:
        cacheable = np.flatnonzero(
            (keys.view(np.uint8)[:, -1] < _KEY_BYTES) & (values[:, -1] < _VALUE_PLACES)
        )
        unique_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        self._keys[unique_slots], self._values[unique_slots] = (
            keys[cacheable[first_indices]],
            values[cacheable[first_indices]],
        )


def _build_cache_keys(segments: pa.LargeStringArray) -> np.ndarray:
    _, offsets_buffer, data_buffer = segments.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[segments.offset :][
        : len(segments) + 1
    ]
    return _pack_padded_rows(
        np.frombuffer(data_buffer or b"", np.uint8), offsets, _KEY_BYTES
    ).view(np.uint64)


def _pack_padded_rows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Pack each slice of ``values`` into a zero-padded row ending in the slice's length, capped at ``width``."""
    lengths = np.diff(offsets)
    padded = np.concatenate([values, np.zeros(width, values.dtype)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[offsets[:-1]]
    rows *= np.arange(width) < lengths[:, None]
    rows[:, -1] = np.minimum(lengths, width)
    return rows
