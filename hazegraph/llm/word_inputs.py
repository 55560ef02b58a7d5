"""Word-level and character-level input features for a text classifier.

Each level has a learned embedding and an *evidence* score: how strongly the word, or its most
predictive character n-gram of each order, is associated with the label in the training set.
Evidence makes a few dozen examples sufficient and generalizes to unseen inflections. Training texts
use leave-one-out evidence, so the network learns how reliable it is on unseen texts.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from hazegraph.llm.arrays import (
    lengths_to_offsets,
    ngram_hashes,
    concat_ranges,
    top_bits,
)
from hazegraph.llm.words import split_words

_NGRAM_ORDERS = (4, 5, 6, 7, 8)
_LEADING, _TRAILING = 4, 2
_WORD_BITS, _CHARACTER_ROWS = 15, 509
_EVIDENCE_BITS = 18

# Assumed probability that a text containing a predictive feature has label 1.
_EVIDENCE_THRESHOLD = 0.9

# Most features are rare, so this many occurrences with label 1 are discounted as noise.
_CHANCE_OCCURRENCES = 2

EVIDENCE_CHANNELS = 1 + len(_NGRAM_ORDERS)
EMBEDDING_ROWS = 2**_WORD_BITS + (_LEADING + _TRAILING) * _CHARACTER_ROWS


class EncodedTexts(NamedTuple):
    """Texts encoded as word IDs, where text i is `tokens[bounds[i]:bounds[i + 1]]`.

    For each distinct word, `embedding_rows` holds its embedding index, then its characters'.
    Each channel holds the feature hashes of the distinct words and the feature count per word.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    embedding_rows: np.ndarray
    channels: list[tuple[np.ndarray, np.ndarray]]


def spell(texts: Sequence[bytes]) -> EncodedTexts:
    """Tokenize the texts and extract features once per distinct word."""
    words = split_words(texts)
    tokens, hashes = pd.factorize(words.hashes())
    word_positions = np.empty(len(hashes), np.int64)
    word_positions[tokens] = np.arange(len(tokens))
    starts = words.starts[word_positions]
    ends = words.ends[word_positions]

    prefix_indices = np.minimum(starts[:, None] + np.arange(_LEADING), ends[:, None])
    suffix_indices = (
        np.maximum(ends[:, None] - np.arange(_TRAILING), starts[:, None]) - 1
    )
    char_buckets = (
        words.symbols[np.hstack((prefix_indices, suffix_indices))] % _CHARACTER_ROWS
    )
    char_rows = (
        2**_WORD_BITS + _CHARACTER_ROWS * np.arange(_LEADING + _TRAILING) + char_buckets
    )
    embedding_rows = np.column_stack((top_bits(hashes, _WORD_BITS), char_rows))

    # A word's n-grams include its surrounding spaces, and short words are zero-padded.
    span_lengths = ends - starts + 2
    offsets = lengths_to_offsets(np.maximum(span_lengths, max(_NGRAM_ORDERS)))
    symbols = np.zeros(offsets[-1], np.uint32)
    symbols[concat_ranges(offsets[:-1], span_lengths)] = words.symbols.take(
        concat_ranges(starts - 1, span_lengths)
    )
    channels = [(hashes, np.ones(len(hashes), np.int64))]
    for order, ngrams in zip(_NGRAM_ORDERS, ngram_hashes(symbols, _NGRAM_ORDERS)):
        counts = np.maximum(span_lengths - order + 1, 1)
        channels.append((ngrams.take(concat_ranges(offsets[:-1], counts)), counts))
    return EncodedTexts(tokens, words.bounds, embedding_rows, channels)


class EvidenceTable(NamedTuple):
    """A fixed-size hash table of evidence scores that keeps the strongest feature per bucket."""

    features: np.ndarray
    strengths: np.ndarray

    def of_words(self, encoded: EncodedTexts) -> np.ndarray:
        """Look up the evidence for each distinct word in each channel."""
        evidence = np.zeros(
            (EVIDENCE_CHANNELS, len(encoded.embedding_rows)), np.float32
        )
        for channel_evidence, (hashes, counts) in zip(evidence, encoded.channels):
            buckets = top_bits(hashes, _EVIDENCE_BITS)
            hits = np.flatnonzero(self.features.take(buckets) == hashes)
            word_ids = np.searchsorted(counts.cumsum(), hits, "right")
            np.maximum.at(channel_evidence, word_ids, self.strengths[buckets[hits]])
        return evidence.T


def fit_evidence(
    encoded: EncodedTexts, labels: np.ndarray
) -> tuple[EvidenceTable, np.ndarray]:
    """Return the evidence table fitted on all texts, and leave-one-text-out evidence per token."""
    base_rate = np.clip(np.average(labels, weights=np.diff(encoded.bounds)), 0.01, 0.7)
    pos_weight, neg_weight = np.log(
        [_EVIDENCE_THRESHOLD / base_rate, (1 - _EVIDENCE_THRESHOLD) / (1 - base_rate)],
        dtype=np.float32,
    )

    def compute_strength(pos_counts: np.ndarray, neg_counts: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of being predictive, clipped at zero and log-scaled."""
        return (
            np.log1p(
                np.maximum(
                    (pos_counts - _CHANCE_OCCURRENCES) * pos_weight
                    + neg_counts * neg_weight,
                    0,
                )
            )
            / 2
        )

    table = EvidenceTable(
        *(np.zeros(2**_EVIDENCE_BITS, dtype) for dtype in (np.uint64, np.float32))
    )
    leave_one_out = np.empty((len(encoded.tokens), EVIDENCE_CHANNELS), np.float32)
    for channel, (hashes, counts) in enumerate(encoded.channels):
        feature_ids, features = pd.factorize(hashes)
        neg_counts, pos_counts = class_counts = np.zeros((2, len(features)), np.float32)
        for doc in _iter_text_features(encoded, feature_ids, counts):
            class_counts[labels[doc.text], doc.features] += doc.weights

        for doc in _iter_text_features(encoded, feature_ids, counts):
            other_counts = class_counts[:, doc.features]
            other_counts[labels[doc.text]] -= doc.weights
            feature_strengths = compute_strength(other_counts[1], other_counts[0])
            word_strengths = np.maximum.reduceat(
                feature_strengths[doc.of_words], doc.word_starts
            )
            start, end = encoded.bounds[doc.text : doc.text + 2]
            leave_one_out[start:end, channel] = word_strengths[doc.tokens]

        strengths = compute_strength(pos_counts, neg_counts)
        buckets = top_bits(features, _EVIDENCE_BITS)
        np.maximum.at(table.strengths, buckets, strengths)
        is_bucket_max = (strengths > 0) & (strengths == table.strengths[buckets])
        table.features[buckets[is_bucket_max]] = features[is_bucket_max]
    return table, leave_one_out


class _TextFeatures(NamedTuple):
    """The distinct `features` of one text and their term frequency `weights`.

    `tokens` holds word IDs local to the text. `of_words` holds each word's indices into `features`,
    starting at that word's offset in `word_starts`.
    """

    text: int
    features: np.ndarray
    weights: np.ndarray
    tokens: np.ndarray
    of_words: np.ndarray
    word_starts: np.ndarray


def _iter_text_features(
    encoded: EncodedTexts, feature_ids: np.ndarray, counts: np.ndarray
) -> Iterator[_TextFeatures]:
    """Yield a channel's features for each text with words, weighted by sublinear term frequency."""
    offsets = lengths_to_offsets(counts)[:-1]
    for text_index in np.flatnonzero(np.diff(encoded.bounds)):
        tokens, word_ids = pd.factorize(
            encoded.tokens[slice(*encoded.bounds[text_index : text_index + 2])]
        )
        sizes = counts[word_ids]
        feature_indices, features = pd.factorize(
            feature_ids[concat_ranges(offsets[word_ids], sizes)]
        )
        frequencies = np.bincount(feature_indices, np.bincount(tokens).repeat(sizes))
        weights = 1 + np.log(frequencies, dtype=np.float32)
        yield _TextFeatures(
            text_index,
            features,
            weights,
            tokens,
            feature_indices,
            lengths_to_offsets(sizes)[:-1],
        )
