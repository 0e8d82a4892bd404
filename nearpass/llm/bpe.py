"""Byte-level BPE encoding and decoding with a pretrained tokenizer file.

Documents are independent, so encoding and decoding each take one pass with no shuffle. The fixed-size vocabulary
is broadcast. Each batch is split into segments, mostly single words, at boundaries that no token can span. Each
worker keeps a fixed-size cache of token ids per segment, so only cache misses are pre-tokenized and merged.
"""

import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from nearpass.llm.batches import Columns, lengths_to_offsets, with_text_results
from nearpass.llm.columns import with_results
from nearpass.llm.segment_table import SegmentCache

Ranges = list[tuple[int, int]]

_REMEMBERED_PIECES = 100_000
_MAX_CACHED_LENGTH = 64
# With 16-bit token ids, the segment cache takes 48 MB.
_SLOTS = 1 << 20
_LISTS_PER_DECODE = 256
# Sentinel for both ends of a symbol list, and for symbols that were merged into their left neighbour.
_NO_SYMBOL = -1
_LAST_BASIC, _LAST_CODE_POINT = 0xFFFF, 0x10FFFF


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(
    documents: DataFrame, tokenizer_path: str, round_trip: bool = False
) -> DataFrame:
    """Add a column of token ``ids`` and, if ``round_trip`` is set, a column with the ``decoded`` text.

    The ids match the tokenizers library without truncation, padding or added special tokens; a special token
    that appears in the text gets its own id. Null and empty texts have no tokens. Encoding an n-byte word takes
    O(n log n) time at any length. Merges of equal rank are applied left to right. Rows are encoded independently,
    so duplicate rows get identical results and empty input gives empty output.
    """
    tokenizer = _SharedTokenizer(documents.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> Columns:
        ids = tokenizer.codec.encode(texts.to_pylist())
        return (ids, tokenizer.codec.decode(ids)) if round_trip else (ids,)

    output_fields = {"ids": pa.list_(pa.int32())} | (
        {"decoded": pa.string()} if round_trip else {}
    )
    return with_text_results(documents, pa.schema(output_fields), encode)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
    tokenizer = _SharedTokenizer(encoded.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), _LISTS_PER_DECODE):
                yield tokenizer.codec.decode(ids.slice(start, _LISTS_PER_DECODE))

    return with_results(
        encoded,
        encoded,
        decoded=decode(coalesce(col("ids"), F.array()).cast("array<long>")),
    )


def read_tokenizer(path: str) -> dict[str, Any]:
    """Load a tokenizer file into lookup tables for :class:`Codec`, rejecting settings that would change the ids."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported) or (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    ) != ("BPE", "ByteLevel", True):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    vocab = model["vocab"]
    byte_decoder = _build_byte_decoder()
    token_bytes = {
        token_id: bytes(byte_decoder.get(char, 0) for char in token)
        for token, token_id in vocab.items()
    }
    token_bytes |= {token["id"]: token["content"].encode() for token in added_tokens}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    ranks = defaultdict(dict)
    for rank, (left, right) in enumerate(merges):
        ranks[vocab[left]][vocab[right]] = rank
    return {
        "byte_ids": [
            vocab[char] for char in sorted(byte_decoder, key=byte_decoder.get)
        ],
        "ranks": [ranks[left] for left in (*range(max(token_bytes) + 1), _NO_SYMBOL)],
        "merges": [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ],
        "spellings": [
            token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)
        ],
        "special_ids": {token["content"]: token["id"] for token in added_tokens},
        "classes": [
            _unicode_class_ranges(name) for name in (r"\p{L}", r"\p{N}", r"\s")
        ],
    }


class Codec:
    """In-process batch encoder and decoder. Codecs built from the same tables share a segment cache."""

    def __init__(self, tables: dict[str, Any]):
        self._byte_ids = tables["byte_ids"]
        self._ranks = tables["ranks"]
        self._merges = tables["merges"]
        self._spellings = pa.array([*tables["spellings"], b""], pa.binary())
        self._special_ids = tables["special_ids"]
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._special_bytes = re.compile(self._specials.pattern.encode())
        spaces = (
            chr(code_point)
            for low, high in tables["classes"][-1]
            for code_point in range(low, high + 1)
        )
        self._may_begin_space = np.isin(
            np.arange(256), [space.encode()[0] for space in spaces]
        )
        # Character classes beyond the Basic Multilingual Plane are several times slower, so use them only if needed.
        self._basic, self._full = (
            _build_pretokenizer_pattern(tables["classes"], limit)
            for limit in (_LAST_BASIC, _LAST_CODE_POINT)
        )
        self._recent: dict[str, bytes] = {}
        self._id_type = np.min_scalar_type(len(self._spellings)).char
        if "known_segments" not in tables:
            tables["known_segments"] = SegmentCache(_SLOTS, self._id_type)
        self._known_segments = tables["known_segments"]

    def encode(self, texts: list[str]) -> pa.ListArray:
        segments, text_offsets = self._segments([text.encode() for text in texts])
        dict_encoded = segments.dictionary_encode()
        ids = self._known_segments.ids_of(
            dict_encoded.dictionary, self._packed_ids
        ).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
        )
        lists = pa.ListArray.from_arrays(
            lengths_to_offsets(pc.list_value_length(ids).to_numpy()), token_bytes
        )
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(lists, b"").to_pylist()
            ],
            pa.string(),
        )

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges in rank order, using a priority queue over a doubly linked list of symbols."""
        ranks = self._ranks
        merges = self._merges
        size = len(piece) + 2
        symbols = [_NO_SYMBOL, *map(self._byte_ids.__getitem__, piece), _NO_SYMBOL]
        prev_links = list(range(-1, size))
        next_links = list(range(1, size + 1))
        # Entries are encoded as rank * size + position, so ties in rank are broken left to right.
        queue = [
            rank * size + pos
            for pos in range(1, size - 2)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            pos, (left, right, merged) = entry % size, merges[entry // size]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            symbols[pos], symbols[right_pos] = merged, _NO_SYMBOL
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(queue, rank * size + prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(queue, rank * size + pos)
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    def _segments(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable segments; return the segments and each text's offset into them.

        Regardless of context, the pre-tokenizer starts a new piece at a space followed by non-whitespace, and at
        an ASCII non-letter that follows an ASCII letter.
        """
        content = np.frombuffer(b"".join(texts), np.uint8)
        bounds = lengths_to_offsets([len(text) for text in texts])
        lowercased = content | 0x20
        is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[:-2] = (content[:-1] == ord(" ")) & ~self._may_begin_space[
            content[1:]
        ]
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
        # Pre-tokenization stops at a special token or the end of a text, so a space before either is not a boundary.
        for text, start in zip(texts, bounds):
            for special in self._special_bytes.finditer(text):
                is_boundary[
                    start + max(special.start() - 1, 0) : start + special.end()
                ] = False
        is_boundary[bounds - 1] = False
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
        )
        return segments, offsets.searchsorted(bounds)

    def _packed_ids(self, text: str) -> bytes:
        pattern = (
            self._basic
            if text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
            else self._full
        )
        parts = []
        for index, span in enumerate(self._specials.split(text)):
            if index % 2:
                parts.append(array(self._id_type, [self._special_ids[span]]))
            else:
                get_cached = self._recent.get
                parts += [
                    get_cached(piece) or self._learn(piece)
                    for piece in pattern.findall(span)
                ]
        return b"".join(parts)

    def _learn(self, piece: str) -> bytes:
        """Encode a piece and update the piece cache, which speeds up segments too long for the segment cache."""
        packed = array(self._id_type, self.merge(piece.encode())).tobytes()
        if len(self._recent) >= _REMEMBERED_PIECES:
            self._recent.clear()
        if len(piece) <= _MAX_CACHED_LENGTH:
            self._recent[piece] = packed
        return packed


class _SharedTokenizer:
    """Broadcast tokenizer tables. Each task gets its own copy of this object, and therefore its own ``codec``.

    Workers outlive the job, so a piece cache kept beyond the task would take memory from later workloads.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tables = spark.sparkContext.broadcast(read_tokenizer(path))

    @cached_property
    def codec(self) -> Codec:
        return Codec(self._tables.value)


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    invisible = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + invisible.index(byte) if byte in invisible else byte): byte
        for byte in range(256)
    }


@cache
def _unicode_class_ranges(unicode_class: str) -> Ranges:
    """Return a class's code point ranges from the tokenizers library, whose Unicode version differs from Python's."""
    code_points = np.arange(_LAST_CODE_POINT + 1, dtype="<u4")
    alphabet = (
        code_points[(code_points < 0xD800) | (code_points > 0xDFFF)]
        .tobytes()
        .decode("utf-32-le")
    )
    runs = Split(Regex(f"[^{unicode_class}]+"), "removed").pre_tokenize_str(alphabet)
    return [(ord(run[0]), ord(run[-1])) for run, _ in runs]


def _build_pretokenizer_pattern(
    classes: list[Ranges], max_code_point: int
) -> re.Pattern:
    """Compile the byte-level pre-tokenizer regex for texts with code points up to ``max_code_point``."""
    letter, number, space = (
        "".join(
            rf"\U{low:08x}-\U{min(high, max_code_point):08x}"
            for low, high in ranges
            if low <= max_code_point
        )
        for ranges in classes
    )
    words = rf" ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    return re.compile(
        rf"'(?:s|t|re|ve|m|ll|d)|{words}|[{space}]+(?![^{space}])|[{space}]+"
    )
