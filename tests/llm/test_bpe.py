"""Tests for BPE, using the tokenizers library as the reference implementation."""

import gc
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nearpass.llm import bpe
from nearpass.llm.batches import with_text_results
from nearpass.llm.bpe import (
    Codec,
    decode_documents,
    encode_documents,
    read_tokenizer,
    tokenizer_file,
)
from nearpass.llm.queries import TOKENIZER, token_digests
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.tables import make_df, records, collect_sorted_tuples

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x85",
    "\x1c",
    " ",
    "'s",
    "'ll",
    "'S",
    "a",
    "aa",
    "7",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(TOKENIZER))


@pytest.fixture(scope="module")
def codec():
    return Codec(read_tokenizer(tokenizer_file(TOKENIZER)))


@settings(max_examples=500, deadline=None, database=None)
@given(parts=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=12))
def test_encoding_matches_reference_and_round_trips(library, codec, parts):
    text = "".join(parts)
    ids = codec.encode([text])
    assert ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]
    assert codec.decode(ids).to_pylist() == [text]


def test_character_classes_match_reference(library, codec):
    # Pre-tokenization groups an apostrophe with a preceding symbol, but not with a letter or digit.
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in [*range(0xD800), *range(0xE000, 0x34000, 7)]
    )
    assert codec.encode([text]).to_pylist() == [
        library.encode(text, add_special_tokens=False).ids
    ]


def test_encodes_very_long_words_with_small_cache(library, codec, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 20)
    texts = [
        "a" * 100_001,
        "ab" * 30_000,
        " " * 50_000 + "x",
        random_text(0, 2000, 60),
        random_text(1, 2000, 60),
    ]
    assert codec.encode(texts).to_pylist() == [
        enc.ids for enc in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert len(codec._recent) <= 20


def test_cache_slot_collisions_do_not_affect_encoding(library, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 1)
    monkeypatch.setattr(bpe, "_SLOTS", 3)
    codec = Codec(read_tokenizer(tokenizer_file(TOKENIZER)))
    texts = ["\0", "\0\0", "a", "aa", *("é" * length for length in range(9, 14))]
    texts += [
        *("\1" * length for length in range(10, 14)),
        *("a" * length for length in (22, 23, 24, 25, 279)),
    ]
    texts = [
        text for first in texts for second in texts for text in (first, second, first)
    ]
    expected = [
        enc.ids for enc in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode(texts).to_pylist() == expected
    assert [codec.encode([text])[0].as_py() for text in texts] == expected


def test_texts_in_batch_are_encoded_independently(library, codec):
    parts = [
        "",
        " ",
        "\n",
        "\u2003",
        "\u2014",
        "'",
        "s",
        "é",
        "7",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ]
    texts = ["".join(combination) for combination in product(parts, repeat=4)]
    assert codec.encode(texts).to_pylist() == [
        enc.ids for enc in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode([]).to_pylist() == [] and codec.encode(
        ["", ""]
    ).to_pylist() == [[], []]


def test_cached_words_skip_merging(codec, monkeypatch):
    expected = codec.encode(["a word, another word"])
    codec._recent.clear()
    monkeypatch.setattr(codec, "merge", None)
    assert codec.encode(["a word, another word"]) == expected


def test_token_digests_match_reference(spark, library, usual_tables, odd_corpus):
    for corpus_dir in (usual_tables, odd_corpus):
        expected = []
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
            ids = library.encode(row["text"] or "", add_special_tokens=False).ids
            hash_inputs = ",".join(map(str, ids)), library.decode(
                ids, skip_special_tokens=False
            )
            expected.append(
                (
                    row["doc_id"],
                    len(ids),
                    *(sha256(value.encode()).hexdigest() for value in hash_inputs),
                )
            )
        assert [
            tuple(row.values()) for row in records(token_digests(spark, corpus_dir))
        ] == expected


def test_decodes_arbitrary_token_ids(spark, library):
    id_lists = [[], [127], [50256, 15496], [447, 247, 447], [60_000, 0]]
    df = make_df(
        spark, "n long, ids array<int>", enumerate([*id_lists, None, [None, -1, 0]])
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "!",
    ]
    assert collect_sorted_tuples(
        decode_documents(df, tokenizer_file(TOKENIZER)), "n", "decoded"
    ) == list(enumerate(expected))


def test_encoding_preserves_other_columns_and_runs_udf_once(spark):
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, [(1, "Hello")])),
        tokenizer_file(TOKENIZER),
    )
    assert_conflicting_columns_preserved(encoded_df, replaced=["ids"])
    plan = (
        encoded_df.filter("size(ids) > 0")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_workers_release_codecs_after_tasks(spark):
    def count_live_codecs(texts):
        return [[sum(type(obj) is Codec for obj in gc.get_objects())] * len(texts)]

    texts_df = spark.range(32, numPartitions=32).selectExpr("'Hello' AS text")
    encode_documents(texts_df.coalesce(2), tokenizer_file(TOKENIZER)).collect()
    counts_df = with_text_results(
        texts_df, pa.schema({"codecs": pa.int64()}), count_live_codecs
    )
    assert set(collect_sorted_tuples(counts_df, "codecs")) == {(0,)}


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        read_tokenizer(tokenizer_file("word_bpe_49k.json"))
