"""A toxicity classifier trained by weak supervision.

1. Extend the built-in labelling functions with lexicons of toxic words and stems learned from the labelled texts.
2. Apply all labelling functions to every training text, and fit a label model that estimates their reliability.
3. Select the classifier's vocabulary from the posterior labels of all texts. This finds terms that are in no lexicon.
4. Fit a logistic regression on this vocabulary to the posterior labels.

Steps 1 to 3 are Spark aggregations over the whole input. Only step 4 uses a sample, of configurable size.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    least,
    length,
    lit,
    log,
)

from nearpass.llm.batches import (
    Columns,
    TokenizedTexts,
    distinct_pairs,
    map_partitions,
    lengths_to_offsets,
    sanitized_text,
    text_batches,
    with_text_results,
)
from nearpass.llm.corpus import MAX_LABELS, labelled_texts
from nearpass.llm.label_model import LabelModel, fit_label_model
from nearpass.llm.voters import (
    SEED_LEXICONS,
    SEED_PATTERNS,
    STEM_MARK,
    LabellingFunctionSet,
    Terms,
    extract_terms,
    pattern_matches,
)
from nearpass.operators.rows import named
from nearpass.sources.scratch import checkpoint, observe_metrics

# The vote counts have one row per (vote mask, label), so this bounds the data collected to the driver.
MAX_LABELLING_FUNCTIONS = 18

_LEARNED_WORD_LEXICONS = 6
_LEARNED_STEM_LEXICONS = 2
_MIN_PRECISION = 0.6
_MAX_TERM_LENGTH = 64
_NUM_MINHASH_BUCKETS = 62
_COUNTING_CHUNK_BYTES = 2 << 20
# Real terms are never empty, so the empty string is a sentinel counted for every text to give the totals.
_ALL_TEXTS_TERM = ""
_TERM_COUNT_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "texts": pa.int64(),
        "toxic": pa.float64(),
        "families": pa.int64(),
    }
)
_VOTE_MASK_SCHEMA = pa.schema({"ballot": pa.int64(), "label": pa.int32()})
_EXAMPLE_SCHEMA = pa.schema(
    {
        "cues": pa.list_(pa.int32()),
        "summaries": pa.list_(pa.float64()),
        "target": pa.float64(),
    }
)

_CUE_PENALTY, _SUMMARY_PENALTY = 1.0, 0.02
# Summary weights are regularised towards these priors: intercept, any match, multiple matches, log count, dilution.
_PRIOR_SUMMARY_WEIGHTS = np.array([-3.0, 3.0, 1.0, 3.0, 0.0])
_DESCENT_STEPS = 400

TargetFunction = Callable[[pa.RecordBatch, Terms], np.ndarray]


class TextFeatures(NamedTuple):
    """Features for a batch of texts: sparse term and pattern indicators, plus dense summary features.

    Summary weights are shared by all terms and patterns, so one with few examples is treated like an average one.
    """

    owners: np.ndarray
    numbers: np.ndarray
    summaries: np.ndarray


@dataclass(frozen=True)
class LinearClassifier:
    """A logistic regression with one weight per term, pattern and summary feature."""

    terms: pa.Array
    patterns: Sequence[str]
    cue_weights: np.ndarray
    summary_weights: np.ndarray

    def cues(self, texts: pa.Array, terms: Terms) -> TextFeatures:
        term_id_lookup = terms.among(self.terms)
        matches = pattern_matches(texts, self.patterns)
        words = terms.words
        is_matched = (term_id_lookup >= 0).any(axis=0)[words.codes]
        pattern_counts = matches.sum(axis=1)
        matched_text_indices = words.owners[is_matched]
        match_counts = pattern_counts + np.bincount(
            matched_text_indices, minlength=len(texts)
        )
        distinct_counts = pattern_counts + np.bincount(
            distinct_pairs(matched_text_indices, words.codes[is_matched])[0],
            minlength=len(texts),
        )
        # The longer the text, the more likely it is that one or two matches are incidental.
        dilution = (
            (distinct_counts > 0)
            * np.log1p(words.counts)
            / 4
            / np.maximum(distinct_counts, 1)
        )
        summaries = np.column_stack(
            [
                np.ones(len(texts)),
                match_counts > 0,
                match_counts > 1,
                np.log1p(distinct_counts),
                dilution,
            ]
        )

        (term_text_indices, term_ids), (pattern_text_indices, pattern_ids) = (
            terms.occurrences(term_id_lookup),
            np.nonzero(matches),
        )
        pairs = np.concatenate(
            [term_text_indices, pattern_text_indices]
        ), np.concatenate([term_ids, len(self.terms) + pattern_ids])
        return TextFeatures(*distinct_pairs(*pairs), summaries)

    def probabilities(self, features: TextFeatures) -> np.ndarray:
        sparse_logits = np.bincount(
            features.owners, self.cue_weights[features.numbers], len(features.summaries)
        )
        return 0.5 + 0.5 * np.tanh(
            0.5
            * (sparse_logits + (features.summaries * self.summary_weights).sum(axis=1))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The trained ``classifier``, the ``label_model`` that supervised it and the labelling function names (``voters``)."""

    voters: list[str]
    label_model: LabelModel
    classifier: LinearClassifier

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column: the probability (0 to 1) that the document is toxic, based only on its text.

        Texts are matched in full, without truncation. Null and empty texts score like any text with no matches.
        Identical texts get identical scores, and an empty input gives an empty result.
        """
        classifier = self.classifier

        def score_batch(texts: pa.Array) -> Columns:
            return [
                classifier.probabilities(classifier.cues(texts, extract_terms(texts)))
            ]

        return with_text_results(
            documents, pa.schema({"score": pa.float64()}), score_batch
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = SEED_LEXICONS,
    patterns: Mapping[str, str] = SEED_PATTERNS,
    max_terms: int = 4096,
    max_examples: int = 100_000,
    max_labels: int = MAX_LABELS,
) -> ToxicityModel:
    """Train on all ``documents``, treating those with a ``toxic`` value of 0 or 1 in ``labels`` as labelled.

    ``max_terms`` limits the model size: at most that many terms are learned, ranked by evidence with ties broken
    lexicographically. The final regression is fitted to a sample of at most ``max_examples`` texts. Labels are
    sampled if there are more than ``max_labels``, and conflicts are resolved by majority vote. With no labels or
    no documents, the model relies only on the given lexicons and patterns.
    """
    if (
        len(lexicons) + len(patterns) + _LEARNED_WORD_LEXICONS + _LEARNED_STEM_LEXICONS
        > MAX_LABELLING_FUNCTIONS
    ):
        raise ValueError(
            f"there may be {MAX_LABELLING_FUNCTIONS} voters, the learned ones included; merge some lexicons"
        )
    texts = labelled_texts(documents, labels, "toxic", max_labels).select(
        sanitized_text(), "label"
    )
    toxic_terms = _select_toxic_terms(
        texts.dropna(subset="label"),
        lambda batch, _: batch["label"].to_numpy(),
        max_terms,
    )
    labelling_functions = LabellingFunctionSet(
        {**lexicons, **_split_into_lexicons(toxic_terms)}, patterns
    )

    vote_counts = (
        map_partitions(
            texts,
            _VOTE_MASK_SCHEMA,
            partial(_apply_labelling_functions, panel=labelling_functions),
        )
        .groupBy("ballot", "label")
        .count()
    )
    vote_masks, known_labels, counts = (
        column.to_numpy()
        for column in vote_counts.orderBy("ballot", "label").toArrow().columns
    )
    label_model = fit_label_model(
        vote_masks, known_labels.astype(float), counts, len(labelling_functions.names)
    )

    def compute_soft_labels(batch: pa.RecordBatch, terms: Terms) -> np.ndarray:
        batch_labels = batch["label"].to_numpy(zero_copy_only=False).astype(float)
        return np.where(
            np.isnan(batch_labels),
            label_model.posterior(labelling_functions.ballots(batch["text"], terms)),
            batch_labels,
        )

    vocabulary = pa.array(
        sorted(
            {
                *labelling_functions.terms.to_pylist(),
                *_select_toxic_terms(texts, compute_soft_labels, max_terms),
            }
        ),
        pa.string(),
    )
    weights = np.zeros(len(vocabulary) + len(patterns))
    initial_classifier = LinearClassifier(
        vocabulary, list(patterns.values()), weights, _PRIOR_SUMMARY_WEIGHTS
    )
    sample = texts.sample(min(1.0, max_examples / max(1, counts.sum())), seed=0)
    examples = map_partitions(
        sample,
        _EXAMPLE_SCHEMA,
        partial(
            _build_examples, classifier=initial_classifier, targets=compute_soft_labels
        ),
    )
    classifier = _fit_classifier(
        initial_classifier, checkpoint(examples).limit(max_examples).toArrow()
    )
    return ToxicityModel(labelling_functions.names, label_model, classifier)


def _select_toxic_terms(
    texts: DataFrame, targets: TargetFunction, limit: int
) -> list[str]:
    """Select terms that occur mostly in toxic texts, at a rate significantly above chance for the corpus size."""
    partial_counts = map_partitions(
        texts, _TERM_COUNT_SCHEMA, partial(_count_terms, targets=targets)
    )
    aggregations = named(
        texts=F.sum("texts"), toxic=F.sum("toxic"), families=bit_or("families")
    )
    term_counts, totals = observe_metrics(
        partial_counts.groupBy("term").agg(*aggregations),
        texts=F.max("texts"),
        toxic=F.max("toxic"),
    )
    precision = col("toxic") / col("texts")
    candidate_terms = checkpoint(
        term_counts.filter(
            (precision >= _MIN_PRECISION) & length("term").between(1, _MAX_TERM_LENGTH)
        )
    )
    if not totals.get["toxic"]:
        return []
    base_rate = totals.get["toxic"] / (totals.get["texts"] + 1)
    # Duplicates of one toxic text would make all its words look toxic, so cap a term's toxic support at its
    # estimated number of near-duplicate clusters.
    estimated_clusters = -_NUM_MINHASH_BUCKETS * log(
        1 - bit_count("families") / _NUM_MINHASH_BUCKETS
    )
    evidence = least(
        "texts", estimated_clusters / precision
    ) * _bernoulli_kl_divergence(precision, base_rate)
    scored_terms = candidate_terms.filter(precision > base_rate).select(
        "term", evidence.alias("evidence")
    )
    significant_terms = scored_terms.filter(
        col("evidence") >= math.log(10 * totals.get["texts"])
    )
    return [
        row.term
        for row in significant_terms.orderBy(F.round("evidence", 6).desc(), "term")
        .limit(limit)
        .collect()
    ]


def _bernoulli_kl_divergence(p: Column, q: float) -> Column:
    """Return the Kullback-Leibler divergence KL(Bernoulli(p) || Bernoulli(q))."""
    return p * log(p / q) + coalesce((1 - p) * log((1 - p) / (1 - q)), lit(0.0))


def _count_terms(
    batches: Iterator[pa.RecordBatch], targets: TargetFunction
) -> Iterator[Columns]:
    """Yield partial aggregates per term: document frequency, target sum and a bitmask of toxic texts' MinHash buckets."""
    for batch in text_batches(batches, _COUNTING_CHUNK_BYTES):
        terms = extract_terms(batch["text"])
        toxicity = targets(batch, terms)
        encoded_terms = terms.spellings.dictionary_encode()
        text_indices, term_ids = terms.occurrences(
            terms.numbered(encoded_terms.indices)
        )
        is_toxic = toxicity[text_indices] > 0.5
        bucket_masks = np.zeros(len(encoded_terms.dictionary), np.int64)
        np.bitwise_or.at(
            bucket_masks,
            term_ids[is_toxic],
            1 << _minhash_buckets(terms.words)[text_indices[is_toxic]],
        )
        yield encoded_terms.dictionary, np.bincount(term_ids), np.bincount(
            term_ids, toxicity[text_indices]
        ), bucket_masks
        yield [_ALL_TEXTS_TERM], [batch.num_rows], [float(toxicity.sum())], [0]


def _minhash_buckets(words: TokenizedTexts) -> np.ndarray:
    """Bucket each text by the MinHash of its word bigrams. Duplicates and most near-duplicates share a bucket."""
    hashes = words.hashes()
    min_hashes = np.full(len(words.counts), np.iinfo(np.uint64).max)
    has_previous_word = np.diff(words.owners, prepend=-1) == 0
    np.minimum.at(
        min_hashes, words.owners, hashes + 3 * np.roll(hashes, 1) * has_previous_word
    )
    return (min_hashes % _NUM_MINHASH_BUCKETS).astype(np.int64)


def _split_into_lexicons(terms: list[str]) -> dict[str, list[str]]:
    """Distribute terms round-robin across lexicons, so that a text with several terms can get several votes."""
    stems = [term for term in terms if STEM_MARK in term]
    words = [term for term in terms if STEM_MARK not in term]
    groups = ("words", words, _LEARNED_WORD_LEXICONS), (
        "stems",
        stems,
        _LEARNED_STEM_LEXICONS,
    )
    return {
        f"learned_{kind}_{i}": group_terms[i::num_lexicons]
        for kind, group_terms, num_lexicons in groups
        for i in range(num_lexicons)
    }


def _apply_labelling_functions(
    batches: Iterator[pa.RecordBatch], panel: LabellingFunctionSet
) -> Iterator[Columns]:
    for batch in text_batches(batches):
        yield panel.ballots(batch["text"], extract_terms(batch["text"])), batch["label"]


def _build_examples(
    batches: Iterator[pa.RecordBatch],
    classifier: LinearClassifier,
    targets: TargetFunction,
) -> Iterator[Columns]:
    for batch in text_batches(batches):
        terms = extract_terms(batch["text"])
        features = classifier.cues(batch["text"], terms)
        offsets = lengths_to_offsets(
            np.bincount(features.owners, minlength=batch.num_rows)
        )
        feature_ids = pa.ListArray.from_arrays(
            offsets, features.numbers.astype(np.int32)
        )
        yield feature_ids, features.summaries.tolist(), targets(batch, terms)


def _fit_classifier(
    classifier: LinearClassifier, examples: pa.Table
) -> LinearClassifier:
    """Minimise L2-regularised cross-entropy against the soft targets, using full-batch AdaGrad with momentum."""
    feature_ids = examples["cues"].combine_chunks()
    targets = examples["target"].to_numpy()
    summaries = (
        examples["summaries"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_PRIOR_SUMMARY_WEIGHTS))
    )
    features = TextFeatures(
        feature_ids.value_parent_indices().to_numpy(),
        feature_ids.flatten().to_numpy(),
        summaries,
    )
    num_sparse_features = len(classifier.cue_weights)
    squared_gradient_sum = np.ones(num_sparse_features + summaries.shape[1])
    velocity = 0.0
    for _ in range(_DESCENT_STEPS):
        errors = classifier.probabilities(features) - targets
        sparse_gradient = (
            np.bincount(features.numbers, errors[features.owners], num_sparse_features)
            + _CUE_PENALTY * classifier.cue_weights
        )
        summary_gradient = errors @ summaries + _SUMMARY_PENALTY * (
            classifier.summary_weights - _PRIOR_SUMMARY_WEIGHTS
        )
        gradient = np.concatenate([sparse_gradient, summary_gradient])
        squared_gradient_sum += gradient**2
        velocity = 0.9 * velocity - 0.5 * gradient / np.sqrt(squared_gradient_sum)
        classifier = replace(
            classifier,
            cue_weights=classifier.cue_weights + velocity[:num_sparse_features],
            summary_weights=classifier.summary_weights + velocity[num_sparse_features:],
        )
    return classifier
