"""Word-shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import math
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nearpass.llm.batches import distinct_pairs, lengths_to_offsets, split_words

COORDINATE = np.dtype("<u2")

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB
_EMPTY_BIN = np.iinfo(np.uint64).max
_FILTER_FALSE_NEGATIVE_RATE = 1e-9
_MAX_BANDS = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    With the default bands, a pair at exactly 80% similarity shares no band with a probability of about 5e-8.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 4

    def __post_init__(self):
        if min(astuple(self)) < 1 or self.percent > 100 or self.bands > _MAX_BANDS:
            raise ValueError(
                f"sizes must be positive, percent at most 100 and bands at most {_MAX_BANDS}"
            )

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """Minimum matching coordinates for a candidate pair, with a false-negative rate below 1e-9 (Chernoff bound)."""
        sketch_size = self.coordinates
        threshold = self.percent / 100
        if self.percent == 100:
            return sketch_size
        for n_matches in range(int(sketch_size * threshold), 0, -1):
            rate = n_matches / sketch_size
            kl_divergence = rate * math.log(rate / threshold) + (1 - rate) * math.log(
                (1 - rate) / (1 - threshold)
            )
            if math.exp(-sketch_size * kl_divergence) <= _FILTER_FALSE_NEGATIVE_RATE:
                return n_matches + 1
        return 0


class ShingleSets(NamedTuple):
    """Each text's distinct shingles, encoded as collision-free integer ``codes`` and sorted per text."""

    owners: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Extract each text's distinct ``width``-word shingles. A shorter text has one, or none if it has no words."""
    words = split_words(texts)
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    offsets = lengths_to_offsets(padded_lengths)
    positions = (
        np.arange(len(words.codes))
        + (offsets - lengths_to_offsets(words.counts))[words.owners]
    )
    word_codes = np.zeros(offsets[-1], np.int64)
    word_hashes = np.zeros(offsets[-1], np.uint64)
    word_codes[positions], word_hashes[positions] = words.codes + 1, words.hashes()
    text_indices = np.repeat(np.arange(len(texts)), padded_lengths)
    starts = np.flatnonzero(np.arange(offsets[-1]) + width <= offsets[text_indices + 1])

    codes = np.zeros(len(starts), np.int64)
    hashes = np.zeros(len(starts), np.uint64)
    base = len(words.vocabulary) + 1
    for word_offset in range(width):
        if (int(codes.max(initial=0)) + 1) * base >= 2**63:
            codes = _dictionary_encode(codes)
        codes = codes * base + word_codes[starts + word_offset]
        hashes = _mix_hash(hashes + word_hashes[starts + word_offset])
    codes = _dictionary_encode(codes)
    hash_by_code = np.empty_like(hashes)
    hash_by_code[codes] = hashes
    text_indices, codes = distinct_pairs(text_indices[starts], codes)
    return ShingleSets(
        text_indices,
        codes,
        np.bincount(text_indices, minlength=len(texts)),
        hash_by_code[codes],
    )


def similarity_sketches(shingles: ShingleSets, size: int) -> np.ndarray:
    """Compute ``size`` coordinates per set; two sets match in each with probability equal to their Jaccard similarity.

    Each round assigns every shingle to a bin, and a bin keeps the minimum hash from the earliest round that hit
    it. The first ``size`` rounds choose bins by hash; each later round targets one bin, so all bins get filled. A
    large set finishes in one round. Coordinates are stored as the low 16 bits of the minimum hashes.
    """
    bins = np.full((len(shingles.sizes), size), _EMPTY_BIN)
    active_sets = np.flatnonzero(shingles.sizes)
    hashes = shingles.hashes
    row_offsets = shingles.owners * size
    for round_number in range(2 * size):
        if not len(active_sets):
            break
        round_hashes = _mix_hash(
            hashes + np.uint64((round_number + 1) * _GOLDEN % 2**64)
        )
        bin_indices = (
            ((round_hashes >> 40) * size >> 24).astype(np.int64)
            if round_number < size
            else round_number - size
        )
        np.minimum.at(
            bins.reshape(-1),
            row_offsets + bin_indices,
            round_hashes & (2**40 - 1) | round_number << 40,
        )
        has_empty_bin = bins[active_sets].max(axis=1) == _EMPTY_BIN
        if not has_empty_bin.all():
            shingle_mask = np.repeat(has_empty_bin, shingles.sizes[active_sets])
            active_sets = active_sets[has_empty_bin]
            hashes = hashes[shingle_mask]
            row_offsets = row_offsets[shingle_mask]
    return bins.astype(COORDINATE)


def _dictionary_encode(codes: np.ndarray) -> np.ndarray:
    return pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * np.uint64(_FIRST_MIXER)
    values = (values ^ values >> 27) * np.uint64(_SECOND_MIXER)
    return values ^ values >> 31
