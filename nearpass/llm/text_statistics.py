"""Text quality features for any writing system: character class ratios, word lengths and repetition."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearpass.llm.batches import code_points, distinct_pairs, split_words

CHARACTER_CLASSES = (
    "symbol",
    "letter",
    "capital",
    "digit",
    "sentence_end",
    "punctuation",
    "space",
    "newline",
    "broken",
)
WORD_RATIOS = (
    "long_words",
    "repeated_words",
    "commonest_word",
    "stutters",
    "repeated_pairs",
    "repeated_lines",
)
STATISTICS = (*CHARACTER_CLASSES, *WORD_RATIOS, "log_words", "log_word_length")

# Sentence terminators, and other punctuation common in prose.
_SENTENCE_ENDS = ".?。？"
_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡，、"
_LONG_WORD = 20


def _kind(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "newline" if character == "\n" else "space"
    if category[0] in "LM":
        return "capital" if category == "Lu" else "letter"
    if category[0] == "N":
        return "digit"
    if character in _SENTENCE_ENDS:
        return "sentence_end"
    if character in _PUNCTUATION:
        return "punctuation"
    return "broken" if category in ("Cc", "Co") or character == "�" else "symbol"


# Code points above the Basic Multilingual Plane are clipped to the last entry, which is a symbol.
_CLASS_BY_CODE_POINT = np.array(
    [CHARACTER_CLASSES.index(_kind(chr(code_point))) for code_point in range(0x10000)],
    np.uint8,
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Ratios are square-root transformed to stabilise their variance."""
    num_texts = len(texts)
    num_classes = len(CHARACTER_CLASSES)
    char_codes, lengths = code_points(texts)
    bin_indices = np.repeat(
        np.arange(num_texts) * num_classes, lengths
    ) + _CLASS_BY_CODE_POINT.take(char_codes, mode="clip")
    char_ratios = (
        np.bincount(bin_indices, minlength=num_texts * num_classes).reshape(
            num_texts, num_classes
        )
        / np.maximum(lengths, 1)[:, None]
    )

    words = split_words(texts)
    word_count = np.maximum(words.counts, 1)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    text_word_keys, frequencies = np.unique(
        words.owners << 32 | words.codes, return_counts=True
    )
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, text_word_keys >> 32, frequencies - 1)
    bigram_starts = np.flatnonzero(words.owners[1:] == words.owners[:-1])
    bigram_text_indices = words.owners[bigram_starts]
    first_codes = words.codes[bigram_starts]
    second_codes = words.codes[bigram_starts + 1]

    lines = pc.split_pattern(texts, "\n")
    is_non_empty = pc.binary_length(lines.flatten()).to_numpy() > 0
    line_text_indices = pc.list_parent_indices(lines).to_numpy()[is_non_empty]
    word_ratios = [
        np.bincount(words.owners[word_lengths > _LONG_WORD], minlength=num_texts)
        / word_count,
        (words.counts - np.bincount(text_word_keys >> 32, minlength=num_texts))
        / word_count,
        max_repeats / word_count,
        np.bincount(
            bigram_text_indices[first_codes == second_codes], minlength=num_texts
        )
        / word_count,
        _duplicate_ratio(
            bigram_text_indices, pa.array(first_codes << 32 | second_codes), num_texts
        ),
        _duplicate_ratio(
            line_text_indices, lines.flatten().filter(is_non_empty), num_texts
        ),
    ]
    mean_length = np.bincount(words.owners, word_lengths, num_texts) / word_count
    return np.column_stack(
        [
            np.sqrt(char_ratios),
            *np.sqrt(word_ratios),
            np.log1p(words.counts),
            np.log1p(mean_length),
        ]
    )


def _duplicate_ratio(
    text_indices: np.ndarray, items: pa.Array, num_texts: int
) -> np.ndarray:
    """Return the fraction of each text's items that duplicate an earlier item in that text."""
    deduplicated_text_indices, _ = distinct_pairs(
        text_indices, items.dictionary_encode().indices.to_numpy()
    )
    counts = np.bincount(text_indices, minlength=num_texts)
    return (
        counts - np.bincount(deduplicated_text_indices, minlength=num_texts)
    ) / np.maximum(counts, 1)
