"""Score texts with a log-bilinear language model trained on every token of the training set.

The network predicts *symbols*: the end-of-text token, each of the most frequent words, and a fixed number of
classes for all other words. Within a class, a word's probability is proportional to its smoothed count, and all
out-of-vocabulary words count as one extra word, so the probabilities sum to one in every context.

Spark counts the full vocabulary. Only a bounded head of frequent words is broadcast; the rest are rare, so they
are joined without hot keys. Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): each task
trains a replica of the network on its partition, and Spark averages the replicas after each shard of the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from nearpass.llm.batches import (
    Columns,
    TokenizedTexts,
    map_partitions,
    lengths_to_offsets,
    split_words,
    sum_over_partitions,
    sanitized_text,
    text_batches,
    with_text_results,
)
from nearpass.llm.log_bilinear import LogBilinear, Trigrams, log_probabilities
from nearpass.operators.rows import named
from nearpass.sources.scratch import materialize_to_parquet

SMOOTHING = 0.1

# Words are never empty, so the empty string can represent the end token. Its symbol also pads the start of a text.
_END, _END_SYMBOL = "", 0
# The first shards are small, so the replicas align their embedding dimensions before most of the training.
_SHARE_BOUNDS = (0, 1, 4, 16)
_COUNTING_CHUNK_BYTES = 4 << 20
_LONGEST_HEAD_WORD = 64
_WORD_COUNT_SCHEMA = pa.schema(
    {"word": pa.string(), "word_class": pa.int32(), "count": pa.int64()}
)
_PARTIAL_SCORE_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "count_score": pa.float64(),
        "context_score": pa.float64(),
        "rare_words": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class ModelShape:
    """Model hyperparameters. ``head_words`` caps the number of broadcast word counts and does not affect scores."""

    common_words: int = 1535
    word_classes: int = 512
    dimensions: int = 16
    epochs: int = 1
    seed: int = 0
    head_words: int = 200_000


@dataclass(frozen=True)
class SymbolVocabulary:
    """The network's symbols in id order: the end token, the word classes, then the common words."""

    word_classes: int
    common_words: pa.Array

    def trigrams(self, words: TokenizedTexts) -> tuple[Trigrams, np.ndarray]:
        """Return the trigram and the text index of each token, including end tokens."""
        rank = pc.index_in(words.vocabulary, self.common_words).fill_null(-1).to_numpy()
        symbol = 1 + np.where(
            rank < 0,
            _word_classes(words.vocabulary, self.word_classes),
            self.word_classes + rank,
        )
        text_indices = np.repeat(np.arange(len(words.counts)), words.counts + 1)
        stream = np.full(len(text_indices) + 2, _END_SYMBOL)
        stream[np.arange(len(words.codes)) + words.owners + 2] = symbol[words.codes]
        previous = stream[1:-1]
        return (
            Trigrams(
                np.where(previous == _END_SYMBOL, _END_SYMBOL, stream[:-2]),
                previous,
                stream[2:],
            ),
            text_indices,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with the number of ``tokens`` and ``distinct_tokens`` in its training data."""

    tokens: int
    distinct_tokens: int
    symbols: SymbolVocabulary
    tables: Broadcast
    rare_counts: DataFrame

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

        Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended; a null or empty
        text has only the end token. ``score`` is the whole text's log10 probability, and ``base_score`` is the same
        under a smoothed unigram model. Rows are scored independently, so ids may be null or duplicated. Other
        columns are ignored, and empty input gives empty output.
        """
        score_batch = partial(_partial_scores, symbols=self.symbols, shared=self.tables)
        scored = with_text_results(
            documents.select("doc_id", "text"), _PARTIAL_SCORE_SCHEMA, score_batch
        ).drop("text")
        rows, _ = materialize_to_parquet(
            scored.withColumn("row", monotonically_increasing_id())
        )
        rare_matches = rows.select("row", explode("rare_words").alias("word")).join(
            self.rare_counts, "word"
        )
        gain = log10(col("count") / SMOOTHING + 1)
        gains = rare_matches.groupBy("row").agg(
            *named(rare_known=count("*"), rare_gain=F.sum(gain))
        )
        count_score = col("count_score") + coalesce("rare_gain", lit(0.0))
        smoothed_total = self.tokens + SMOOTHING * (self.distinct_tokens + 1)
        return rows.join(gains, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            lit(self.tokens).cast("long").alias("train_tokens"),
            (count_score - col("n_tokens") * math.log10(smoothed_total)).alias(
                "base_score"
            ),
            least(count_score + col("context_score"), lit(0.0)).alias("score"),
        )


def fit_language_model(
    documents: DataFrame, shape: ModelShape = ModelShape()
) -> LanguageModel:
    """Count words and train on every row's text. Frequency ties are broken lexicographically; input may be empty."""
    texts = documents.select("doc_id", sanitized_text())
    partial_counts = map_partitions(
        texts.select("text"),
        _WORD_COUNT_SCHEMA,
        partial(_count_words, classes=shape.word_classes),
    )
    counts, vocab_size = materialize_to_parquet(
        partial_counts.groupBy("word", "word_class").agg(F.sum("count").alias("count"))
    )
    is_short = octet_length("word").between(1, _LONGEST_HEAD_WORD)
    common = (
        counts.filter(is_short)
        .orderBy(desc("count"), "word")
        .limit(shape.common_words)
        .toArrow()
    )
    symbols = SymbolVocabulary(shape.word_classes, common["word"].combine_chunks())

    # Smoothed count per symbol. Each class sums all its words plus one unknown; common words are then subtracted.
    masses = np.full(1 + shape.word_classes, SMOOTHING)
    num_tokens = 0
    for word_class, total, num_words in (
        counts.groupBy("word_class").agg(F.sum("count"), count("*")).collect()
    ):
        masses[1 + word_class] += total + SMOOTHING * num_words * (word_class >= 0)
        num_tokens += total
    common_masses = common["count"].to_numpy() + SMOOTHING
    np.subtract.at(masses, 1 + common["word_class"].to_numpy(), common_masses)
    masses = np.concatenate([masses, common_masses])

    network = _train(
        texts,
        symbols,
        LogBilinear.untrained(masses / masses.sum(), shape.dimensions, shape.seed),
        shape,
    )
    in_head = (col("word") == _END) | (
        is_short & _top_count_condition(counts, shape.head_words)
    )
    head = counts.filter(in_head).select("word", "count").toArrow()
    tables = network.scoring_tables() | {"log_masses": np.log(masses), "head": head}
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(tables)
    return LanguageModel(
        num_tokens, vocab_size, symbols, broadcast_tables, counts.filter(~in_head)
    )


def _count_words(batches: Iterator[pa.RecordBatch], classes: int) -> Iterator[Columns]:
    for batch in text_batches(batches, _COUNTING_CHUNK_BYTES):
        words = split_words(batch["text"])
        yield words.vocabulary, _word_classes(words.vocabulary, classes), np.bincount(
            words.codes
        )
        yield [_END], [_END_SYMBOL - 1], [batch.num_rows]


def _word_classes(vocabulary: pa.Array, classes: int) -> np.ndarray:
    """Assign each word a class by hashing its first three bytes, a good proxy for its language and stem."""
    lengths = pc.binary_length(vocabulary).to_numpy()
    content = np.frombuffer(vocabulary.buffers()[2], np.uint8)
    starts = lengths_to_offsets(lengths)[:-1]
    prefix = sum(
        content[starts + np.minimum(pos, lengths - 1)].astype(np.int64) << 8 * pos
        for pos in range(3)
    )
    return (prefix * 2_654_435_761 % 2**32) * classes >> 32


def _top_count_condition(counts: DataFrame, limit: int) -> Column:
    """Build a ``count`` predicate matching at most the top ``limit`` words, using a histogram to avoid a sort."""
    bucket = floor(8 * log2("count"))
    for row in sorted(
        counts.groupBy(bucket.alias("level")).agg(count("*").alias("words")).collect(),
        reverse=True,
    ):
        limit -= row.words
        if limit < 0:
            return bucket > row.level
    return lit(True)


def _train(
    texts: DataFrame, symbols: SymbolVocabulary, network: LogBilinear, shape: ModelShape
) -> LogBilinear:
    for epoch in range(shape.epochs):
        bucket = pmod(xxhash64(lit(epoch), "doc_id"), lit(_SHARE_BOUNDS[-1]))
        for low, high in pairwise(_SHARE_BOUNDS):
            initial_params = network.unigram, network.dimensions, network.state
            train_replica = partial(
                _train_partition,
                symbols=symbols,
                start=initial_params,
                seed=(shape.seed, epoch, low),
            )
            shard = texts.filter(bucket.between(low, high - 1)).select("text")
            weighted_sum = sum_over_partitions(
                shard, network.state.size + 1, train_replica
            )
            if weighted_sum[-1]:
                network = LogBilinear(
                    network.unigram,
                    network.dimensions,
                    weighted_sum[:-1] / weighted_sum[-1],
                )
    return network


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    symbols: SymbolVocabulary,
    start: tuple,
    seed: tuple,
) -> np.ndarray:
    """Train on one partition; return the network state weighted by the token count, with that count appended."""
    network, num_tokens = LogBilinear(*start), 0
    rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
    for batch in text_batches(batches):
        trigrams, text_indices = symbols.trigrams(split_words(batch["text"]))
        network.learn(trigrams, rng)
        num_tokens += len(text_indices)
    return num_tokens * np.append(network.state.astype(float), 1.0)


def _partial_scores(
    texts: pa.Array, symbols: SymbolVocabulary, shared: Broadcast
) -> Columns:
    """Score texts, treating words outside the broadcast head as unknown, and return those words with the scores."""
    tables = shared.value
    words = split_words(texts)
    size = len(texts)
    if "count_of" not in tables:
        tables["count_of"] = dict(zip(*tables["head"].to_pydict().values()))
    head_counts = tables["count_of"]
    counts = np.array(
        [
            head_counts.get(word, 0)
            for word in words.vocabulary.to_numpy(zero_copy_only=False)
        ],
        float,
    )
    is_rare = (counts == 0)[words.codes]
    end_count = head_counts.get(_END, 0)
    num_rare = np.bincount(words.owners[is_rare], minlength=size)
    trigrams, text_indices = symbols.trigrams(words)
    context_scores = (
        log_probabilities(tables, trigrams) - tables["log_masses"][trigrams.target]
    )
    return (
        words.counts + 1,
        words.counts - num_rare + (end_count > 0),
        np.bincount(words.owners, np.log10(counts + SMOOTHING)[words.codes], size)
        + math.log10(end_count + SMOOTHING),
        np.bincount(text_indices, context_scores, size) / math.log(10),
        pa.ListArray.from_arrays(
            lengths_to_offsets(num_rare), words.vocabulary.take(words.codes[is_rare])
        ),
    )
