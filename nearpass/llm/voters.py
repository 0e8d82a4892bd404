"""Labelling functions for weak supervision: lexicons and regex patterns that either vote a text toxic or abstain."""

import unicodedata
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearpass.llm.batches import (
    TokenizedTexts,
    code_points,
    distinct_pairs,
    lengths_to_offsets,
    split_words,
)

# Common English abusive terms, by category. Other languages and jargon are learned from labelled documents.
SEED_LEXICONS = {
    "insults": "clown cretin dimwit dumbass fool idiot idiots imbecile jerk loser losers moron morons".split(),
    "contempt": "brainless despicable disgusting dumb pathetic repulsive stupid vile worthless".split(),
    "dehumanising": "filth lowlife scum scumbag subhuman trash vermin".split(),
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucker fucking shit".split(),
}

# Abusive expressions that word lookups would miss, as RE2 patterns matched against ASCII-lowercased text.
SEED_PATTERNS = {
    "threat": r"\b(i('ll| will| am going to) (kill|hurt|destroy) you|you (should|deserve to) die|kill yourself)\b",
    "dismissal": r"\b(shut up|go to hell|nobody (likes|wants) you|i hate you|you suck)\b",
    "masked_profanity": r"\b(f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)",
}

STEM_LENGTHS = (5, 7)
STEM_MARK = "*"


def _normalize_character(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "


# Code points above the Basic Multilingual Plane are clipped to the last entry, which is a space.
_NORMALIZATION_TABLE = np.array(
    [ord(_normalize_character(chr(code_point))) for code_point in range(0x10000)], "<u2"
)


class Terms(NamedTuple):
    """The terms in a batch of texts: lowercase alphanumeric tokens and their stems.

    ``spellings`` concatenates vocabulary-sized segments: one for the full words, then one per stem length.
    """

    words: TokenizedTexts
    spellings: pa.Array

    def numbered(self, term_ids: pa.Array) -> np.ndarray:
        """Reshape ids aligned with ``spellings`` into one row per segment, replacing nulls with -1."""
        return term_ids.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)

    def among(self, vocabulary: pa.Array) -> np.ndarray:
        """Look up each term's index in ``vocabulary``, in the layout returned by :meth:`numbered`."""
        return self.numbered(pc.index_in(self.spellings, vocabulary))

    def occurrences(self, term_id_lookup: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term id) pairs for the terms in each text."""
        text_indices, term_ids = [], []
        for term_id_by_word in term_id_lookup:
            positions = np.flatnonzero((term_id_by_word >= 0)[self.words.codes])
            text_indices.append(self.words.owners[positions])
            term_ids.append(term_id_by_word[self.words.codes[positions]])
        return distinct_pairs(np.concatenate(text_indices), np.concatenate(term_ids))


def extract_terms(texts: pa.Array) -> Terms:
    """Split texts into terms. A stem is a fixed-length prefix of a longer word, followed by ``STEM_MARK``."""
    char_codes, lengths = code_points(texts)
    normalized = (
        _NORMALIZATION_TABLE.take(char_codes, mode="clip").tobytes().decode("utf-16-le")
    )
    offsets = lengths_to_offsets(lengths)
    words = split_words(
        pa.array(
            [normalized[start:stop] for start, stop in zip(offsets, offsets[1:])],
            pa.string(),
        )
    )
    segments = [words.vocabulary]
    word_lengths = pc.utf8_length(words.vocabulary)
    for stem_length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.vocabulary, 0, stem_length), STEM_MARK, ""
        )
        segments.append(pc.if_else(pc.greater(word_lengths, stem_length), stems, None))
    return Terms(words, pa.concat_arrays(segments))


class LabellingFunctionSet:
    """A set of labelling functions. A text's votes are a bitmask with one bit per function, in ``names`` order."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self.names = [*patterns, *lexicons]
        self._patterns = list(patterns.values())
        mask_by_term: dict[str, int] = {}
        for bit, terms in enumerate(lexicons.values(), start=len(patterns)):
            mask_by_term |= {
                term: mask_by_term.get(term, 0) | 1 << bit for term in terms
            }
        self.terms = pa.array(mask_by_term, pa.string())
        self._term_ballots = np.array(list(mask_by_term.values()), np.int64)

    def ballots(self, texts: pa.Array, terms: Terms) -> np.ndarray:
        vote_masks = pattern_matches(texts, self._patterns) @ (
            1 << np.arange(len(self._patterns))
        )
        text_indices, term_ids = terms.occurrences(terms.among(self.terms))
        np.bitwise_or.at(vote_masks, text_indices, self._term_ballots[term_ids])
        return vote_masks


def pattern_matches(texts: pa.Array, patterns: Sequence[str]) -> np.ndarray:
    """Return a boolean text-by-pattern match matrix.

    A single scan with the combined regex prefilters the texts, so only a few are tested against each pattern.
    """
    matches = np.zeros((len(texts), len(patterns)), bool)
    lowercased = pc.ascii_lower(texts)
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(
            lowercased, "|".join(f"(?:{regex})" for regex in patterns)
        )
    )
    for pattern_id, pattern in enumerate(patterns):
        matches[candidate_indices, pattern_id] = pc.match_substring_regex(
            lowercased.take(candidate_indices), pattern
        )
    return matches
