"""Language identification for multilingual documents using a mixture model.

Each language has a smoothed distribution over hashed character n-grams. A text is split into short
spans, each assumed to be in one language drawn from the text's own mixture proportions (shares).
Expectation-maximisation (EM) estimates these shares, and a language is selected for a text only if
it raises the log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, TACL 2014).
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.llm.arrays import (
    lengths_to_offsets,
    ngram_hashes,
    concat_ranges,
    top_bits,
)
from hazegraph.llm.corpus import (
    SLICE_BYTES,
    select_id_and_bytes,
    in_fold,
    read_documents,
    share,
    slice_batches,
    text_bytes,
)
from hazegraph.llm.words import split_words

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 3, 5)
_BUCKET_BITS = 16
_SMOOTHING = 0.01
_SPAN_CHARACTERS = 32
_SPANS_PER_BATCH = 1024

# Each character appears in several n-grams, so scale log-likelihoods down to avoid overcounting.
_EVIDENCE_WEIGHT = 0.25

_TOLERANCE = 0.01


class LanguageModel(NamedTuple):
    """Log-probabilities with one row per n-gram bucket and one column per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(docs: DataFrame, max_languages: int = 512) -> LanguageModel:
    """Fit a model from the n-gram counts of all documents with a non-null `lang`.

    The model uses 256 KiB per language, so exceeding `max_languages` raises `ValueError`.
    Duplicate rows are counted each time. Languages whose texts contain no letters are omitted.
    """
    labelled_docs = docs.filter(F.col("lang").isNotNull()).select("lang", text_bytes())
    language_rows = labelled_docs.select("lang").distinct().take(max_languages + 1)
    if len(language_rows) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    languages = sorted(row.lang for row in language_rows)

    count_ngrams = partial(_count_ngrams, languages=languages)
    totals = (
        labelled_docs.mapInArrow(count_ngrams, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
    )
    cells, values = (column.to_numpy() for column in totals.toArrow().columns)
    counts = np.zeros((len(languages), 2**_BUCKET_BITS))
    counts.flat[cells] = values

    observed = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    log_probs = np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING / 2**_BUCKET_BITS)
    return LanguageModel(
        [languages[i] for i in observed], np.ascontiguousarray(log_probs.T, np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 6.0
) -> DataFrame:
    """Return `doc_id`, the primary language `lang_pred`, `score` and `languages` per input row.

    `languages` lists the selected languages and their shares, sorted by descending share and then
    by name. Each additional language costs `penalty * log(1 + number of spans)`. `score` is the
    primary language's share multiplied by its probability assuming the text is monolingual.

    If the text is null or has no letters, or the model has no languages, the result is `und` with
    score 0 and an empty `languages`. Rows are classified independently, regardless of `doc_id`.
    """
    return select_id_and_bytes(docs).mapInArrow(
        partial(
            _identify_batches,
            load_model=share(docs.sparkSession, model),
            penalty=penalty,
        ),
        "doc_id bigint, lang_pred string, score double, "
        "languages array<struct<lang: string, share: double>>",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict languages for all documents, holding out a third of them from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(1, 3)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def _extract_letters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of space-terminated words, its non-padding positions and per-text lengths."""
    words = split_words(texts, digits=False)
    lengths_with_space = words.ends - words.starts + 1
    text_lengths = np.diff(lengths_to_offsets(lengths_with_space)[words.bounds])
    # Zero-pad each text so that n-grams never cross into the next one.
    padded_offsets = lengths_to_offsets(text_lengths + max(_NGRAM_ORDERS))
    positions = concat_ranges(padded_offsets[:-1], text_lengths)
    symbols = np.zeros(padded_offsets[-1], np.uint32)
    symbols[positions] = words.symbols.take(
        concat_ranges(words.starts, lengths_with_space)
    )
    return symbols, positions, text_lengths


def _ngram_buckets(symbols: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
    """Return the hash buckets at `positions` for each n-gram order. Positions must be ascending."""
    hashes_by_order = ngram_hashes(
        symbols[positions[0] : positions[-1] + max(_NGRAM_ORDERS)], _NGRAM_ORDERS
    )
    return [
        top_bits(hashes.take(positions - positions[0]), _BUCKET_BITS)
        for hashes in hashes_by_order
    ]


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    offset_by_lang = {lang: i << _BUCKET_BITS for i, lang in enumerate(languages)}
    counts = np.zeros(len(languages) << _BUCKET_BITS, np.int64)
    for batch in slice_batches(batches):
        symbols, positions, text_lengths = _extract_letters(batch["text"].to_pylist())
        offsets = np.int32(
            [offset_by_lang[lang] for lang in batch["lang"].to_pylist()]
        ).repeat(text_lengths)
        for start in range(0, len(positions), 2 * SLICE_BYTES):
            chunk = slice(start, start + 2 * SLICE_BYTES)
            for buckets in _ngram_buckets(symbols, positions[chunk]):
                np.add.at(counts, offsets[chunk] + buckets, 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})


def _identify_batches(
    batches: Iterable[pa.RecordBatch],
    load_model: Callable[[], LanguageModel],
    penalty: float,
) -> Iterator[pa.RecordBatch]:
    languages, log_probs = load_model()
    labels = pa.array([*languages, UNDETERMINED])
    for batch in slice_batches(batches, 2**22 // max(len(languages), 1)):
        chunk_results = [
            _span_likelihoods(chunk["text"].to_pylist(), log_probs)
            for chunk in slice_batches([batch])
        ]
        span_loglik, span_counts = map(np.concatenate, zip(*chunk_results))
        shares = np.zeros((len(batch), len(languages)))
        primary_idx = np.full(len(batch), len(languages))
        scores = np.zeros(len(batch))
        if span_loglik.size:
            has_spans = span_counts > 0
            shares[has_spans], monolingual_probs = _choose_languages(
                span_loglik, span_counts[has_spans], penalty
            )
            primary_idx[has_spans] = shares[has_spans].argmax(axis=1)
            scores[has_spans] = np.take_along_axis(
                shares[has_spans] * monolingual_probs, primary_idx[has_spans, None], 1
            )[:, 0]

        rows, columns = shares.nonzero()
        columns = columns[np.lexsort((-shares[rows, columns], rows))]
        entries = pa.record_batch(
            {"lang": labels.take(columns), "share": shares[rows, columns]}
        )
        list_offsets = lengths_to_offsets((shares > 0).sum(axis=1)).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(primary_idx),
                "score": scores.clip(0, 1),
                "languages": pa.ListArray.from_arrays(
                    list_offsets, entries.to_struct_array()
                ),
            }
        )


def _span_likelihoods(
    texts: list[bytes], log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood of each span in each language, and the span count per text."""
    symbols, positions, text_lengths = _extract_letters(texts)
    span_counts = -(-text_lengths // _SPAN_CHARACTERS)
    span_starts = lengths_to_offsets(text_lengths)[:-1].repeat(span_counts)
    span_starts += _SPAN_CHARACTERS * concat_ranges(
        np.zeros_like(span_counts), span_counts
    )
    span_offsets = np.append(span_starts, len(positions))
    span_loglik = np.empty((len(span_starts), log_probs.shape[1]))
    for start in range(0, len(span_loglik), _SPANS_PER_BATCH):
        offsets = span_offsets[start : start + _SPANS_PER_BATCH + 1]
        buckets_by_order = _ngram_buckets(symbols, positions[offsets[0] : offsets[-1]])
        char_loglik = sum(
            log_probs.take(buckets, axis=0) for buckets in buckets_by_order
        )
        span_loglik[start : start + _SPANS_PER_BATCH] = np.add.reduceat(
            char_loglik, offsets[:-1] - offsets[0]
        )
    return _EVIDENCE_WEIGHT * span_loglik, span_counts


def _choose_languages(
    span_loglik: np.ndarray, span_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's selected language shares and per-language monolingual probabilities.

    Uses greedy forward selection, starting from the most likely single language. Candidates are
    tried in descending order of their share in the full mixture, until the log-likelihood gain no
    longer exceeds the penalty.
    """
    span_loglik = span_loglik - span_loglik.max(axis=1, keepdims=True)
    likelihoods = np.exp(span_loglik)
    text_loglik = np.add.reduceat(span_loglik, lengths_to_offsets(span_counts)[:-1])
    best_loglik = text_loglik.max(axis=1)
    monolingual_likelihoods = np.exp(text_loglik - best_loglik[:, None])
    shares = np.eye(span_loglik.shape[1])[text_loglik.argmax(axis=1)]

    full_mixture_shares, _ = _estimate_shares(
        likelihoods, span_counts, np.ones(shares.shape, bool)
    )
    active = np.ones(len(span_counts), bool)
    for candidate in np.argsort(
        2 * shares - full_mixture_shares, axis=1, kind="stable"
    ).T[:-1]:
        language_mask = shares > 0
        language_mask[np.arange(len(span_counts)), candidate] = True
        trial_shares, trial_loglik = _estimate_shares(
            likelihoods[active.repeat(span_counts)],
            span_counts[active],
            language_mask[active],
        )
        accepted = trial_loglik - best_loglik[active] > penalty * np.log1p(
            span_counts[active]
        )
        active[active] = accepted
        shares[active], best_loglik[active] = (
            trial_shares[accepted],
            trial_loglik[accepted],
        )
        if not active.any():
            break
    return shares, monolingual_likelihoods / monolingual_likelihoods.sum(
        axis=1, keepdims=True
    )


def _estimate_shares(
    likelihoods: np.ndarray, span_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages in `language_mask`; return each text's shares and log-likelihood.

    Each text stops iterating once its own log-likelihood converges, independently of the others.
    """
    shares = language_mask / language_mask.sum(axis=1, keepdims=True)
    loglik = np.full(len(span_counts), -np.inf)
    active = np.arange(len(span_counts))
    while len(active):
        starts = lengths_to_offsets(span_counts)[:-1]
        joint = likelihoods * shares[active].repeat(span_counts, axis=0)
        evidence = np.einsum("ij->i", joint)
        shares[active] = (
            np.add.reduceat(joint / evidence[:, None], starts) / span_counts[:, None]
        )
        new_loglik = np.add.reduceat(np.log(evidence), starts)
        unconverged = new_loglik - loglik[active] > _TOLERANCE
        loglik[active] = new_loglik
        likelihoods = likelihoods.compress(unconverged.repeat(span_counts), axis=0)
        active = active[unconverged]
        span_counts = span_counts[unconverged]
    return shares, loglik
